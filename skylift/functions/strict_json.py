"""Strict JSON parsing that requires the entire input to be one standard JSON value.

Spark's parsers ignore anything after the first value, so ``{} <html>`` would be accepted. To detect
trailing content, the input is parsed as the first element of an array, followed by a sentinel. The
sentinel is the second element only if the input was exactly one value. Each process generates a
random sentinel so that input data can't spoof it.

Objects are assumed to have no duplicate keys, whose behaviour the standard leaves undefined.
"""

from __future__ import annotations

import secrets
from collections.abc import Mapping

from skylift.functions.sql import let

_END_SENTINEL = f"end_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)


def _wrap_with_sentinel(text: str) -> str:
    return f"""concat('{{"items":[', {text}, ',{{"{_END_SENTINEL}":true}}]}}')"""


def parse_json_object(text: str, fields: Mapping[str, str]) -> str:
    """Parse JSON into a struct of ``fields``; null unless it is an object matching their types.

    Missing fields and JSON nulls both become null. Undeclared fields are ignored.
    """
    fields_ddl = "".join(f"{name}: {data_type}, " for name, data_type in fields.items())
    schema = (
        f"items array<struct<{fields_ddl}{_END_SENTINEL}: boolean>>, corrupt string"
    )
    is_valid = f"frame.corrupt IS NULL AND get(frame.items, 1).{_END_SENTINEL}"
    parsed = (
        f"from_json({_wrap_with_sentinel(text)}, '{schema}', {_STRICT_JSON_OPTIONS})"
    )
    return let("frame", parsed, f"IF({is_valid}, frame.items[0], NULL)")


def is_json_object(text: str) -> str:
    """Check whether the text is a JSON object. Faster than ``is_json``, as fields are skipped."""
    return f"({parse_json_object(text, {})} IS NOT NULL)"


def is_json(text: str) -> str:
    """Check whether the text is a valid JSON value of any type."""
    sentinel = f"try_variant_get(try_parse_json({_wrap_with_sentinel(text)}), '$.items[1].{_END_SENTINEL}', 'boolean')"
    return f"({sentinel} IS NOT NULL)"


def json_type_at(variant: str, path: str) -> str:
    """Return the type at a variant path: object, array, string, number, boolean, null or absent.

    Use variants only for type checks. Spark decodes their strings and keys with the JVM's default
    charset, so on non-UTF-8 executors, extracted strings are corrupted and extracting an object may
    fail.
    """
    scalar = f"try_variant_get({variant}, '{path}')"
    return f"""CASE
        WHEN try_variant_get({variant}, '{path}', 'struct<any: int>') IS NOT NULL THEN 'object'
        WHEN try_variant_get({variant}, '{path}', 'array<int>') IS NOT NULL THEN 'array'
        ELSE CASE coalesce(schema_of_variant({scalar}), 'NONE')
            WHEN 'NONE' THEN 'absent' WHEN 'VOID' THEN 'null' WHEN 'STRING' THEN 'string'
            WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END
        END"""
