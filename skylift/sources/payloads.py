"""Parsing and validation of daily weather records staged as JSON by other runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.dates import parse_iso_date
from skylift.functions.sql import evaluate_once, let
from skylift.functions.strict_json import (
    parse_json_object,
    is_json_object,
    json_type_at,
)
from skylift.schemas import STAGED_RECORDS, WEATHER_DAILY, TableSpec
from skylift.sources.tables import read_table, repartition_if_small
from skylift.sources.warehouse import Warehouse

RECORD_QUARANTINE = TableSpec(
    "record_quarantine", {**STAGED_RECORDS.fields, "problem": "string not null"}
)

# Spark's date parsing is lenient, so dates are read as strings and validated afterwards.
PAYLOAD_SCHEMA = {
    name: "string" if dtype == "date" else dtype
    for name, dtype in WEATHER_DAILY.types.items()
}

_JSON_KIND = {"string": "string", "double": "number", "boolean": "boolean"}


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staged records, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, STAGED_RECORDS), "record_id"
    )


def _typed_value_expr(name: str, dtype: str) -> str:
    """Build SQL that extracts a field from the ``decoded`` struct, or null on a type mismatch."""
    field = f"decoded.{name}"
    if dtype == "string":
        # Spark coerces any JSON value to a string, so check the JSON type of ambiguous values.
        is_plain_text = (
            rf"{field} RLIKE r'^\p{{L}}' AND {field} NOT IN ('true', 'false')"
        )
        is_json_string = (
            f"{json_type_at('try_parse_json(payload)', f'$.{name}')} = 'string'"
        )
        return f"IF({is_plain_text} OR {is_json_string}, {field}, NULL)"
    return parse_iso_date(field) if dtype == "date" else field


def _is_invalid_field_expr(name: str) -> str:
    """Build a SQL predicate that is true if a field of the ``suspect`` variant is invalid."""
    dtype = WEATHER_DAILY.types[name]
    if dtype == "date":
        return (
            parse_iso_date(f"try_variant_get(suspect, '$.{name}', 'string')")
            + " IS NULL"
        )
    allowed = [
        _JSON_KIND[dtype],
        *([] if name in WEATHER_DAILY.required else ["null", "absent"]),
    ]
    return f"{json_type_at('suspect', f'$.{name}')} NOT IN ({', '.join(map(repr, allowed))})"


def _validation_error_expr() -> str:
    """Build SQL that returns the first validation error for an invalid payload."""
    cases = [
        f"WHEN NOT {is_json_object('payload')} THEN 'not_json'",
        *(
            f"WHEN {_is_invalid_field_expr(name)} THEN '{name}'"
            for name in WEATHER_DAILY.columns
        ),
        "ELSE 'not_json'",
    ]
    return let("suspect", "try_parse_json(payload)", f"CASE {' '.join(cases)} END")


def conform_records(staged_df: DataFrame) -> DataFrame:
    """Parse payloads into the weather table's schema, reporting validation errors in ``problem``.

    ``problem`` is ``not_json`` or the name of the first field that has the wrong type or is
    required but missing. For invalid records, all typed columns are null. Only invalid records are
    parsed again to identify the failing field, and only they retain their ``payload``.
    """
    types = WEATHER_DAILY.types
    parsed = parse_json_object("payload", PAYLOAD_SCHEMA)
    fields = ", ".join(
        f"{_typed_value_expr(name, dtype)} AS {name}" for name, dtype in types.items()
    )
    is_valid = " AND ".join(
        f"record.{name} IS NOT NULL" for name in WEATHER_DAILY.required
    )
    return (
        staged_df.select("*", *named(decoded=evaluate_once(parsed)))
        .select("*", *named(record=evaluate_once(f"struct({fields})")))
        .select(
            "*",
            *named(
                problem=evaluate_once(
                    f"IF({is_valid}, NULL, {_validation_error_expr()})"
                )
            ),
        )
        .selectExpr(
            "record_id",
            "load_id",
            "problem",
            *(f"IF(problem IS NULL, record.{name}, NULL) AS {name}" for name in types),
            "IF(problem IS NULL, NULL, payload) AS payload",
        )
    )


def filter_valid_records(conformed_df: DataFrame) -> DataFrame:
    """Return ``record_id`` and the weather table columns for records that passed validation."""
    return conformed_df.filter("problem IS NULL").selectExpr(
        "record_id", *WEATHER_DAILY.columns
    )


def quarantine_records(conformed_df: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine invalid records with their error and payload, skipping IDs already present."""
    invalid_df = conformed_df.filter("problem IS NOT NULL")
    warehouse.table(RECORD_QUARANTINE).append_unseen(invalid_df, ["record_id"])
