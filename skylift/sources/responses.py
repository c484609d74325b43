"""Parsing and validation of raw weather API responses.

A response body contains parallel arrays: ``hourly.time`` and one array per variable. A body that
doesn't match this schema is rejected in full without failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.functions import named
from skylift.functions.dates import extract_date_string, parse_iso_date
from skylift.functions.sql import evaluate_once
from skylift.functions.strict_json import parse_json_object, is_json
from skylift.operators.daily import ADDITIVE_AGGREGATES, aggregate_daily_totals
from skylift.schemas import HOURLY_VARIABLES, WEATHER_RESPONSES, TableSpec
from skylift.sources.tables import read_table, repartition_if_small
from skylift.sources.warehouse import Table, Warehouse, collect_distinct_dates

MIN_ERROR_STATUS = 400

_ARRAY_FIELDS_DDL = ", ".join(
    f"{variable}: array<double>" for variable in HOURLY_VARIABLES
)
BODY_SCHEMA = {"hourly": f"struct<time: array<string>, {_ARRAY_FIELDS_DDL}>"}

RESPONSE_QUARANTINE = TableSpec(
    "response_quarantine",
    {
        **WEATHER_RESPONSES.pick("response_id", "run_id", "city", "fetched_at"),
        "verdict": "string not null",
        "body": "string",
        "date": "date not null",
    },
    by_date=True,
)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw responses, repartitioning if needed so that parsing uses all cores."""
    return repartition_if_small(
        read_table(spark, data_dir, WEATHER_RESPONSES), "response_id"
    )


def _is_explicit_null(path: str) -> str:
    """Build a SQL predicate that distinguishes an explicit JSON null from a missing field.

    Both parse as null, so the body is parsed again in the rare case that either occurs.
    """
    value = f"try_variant_get(try_parse_json(body), '$.{path}')"
    return f"({path} IS NULL AND is_variant_null({value}))"


def validate_responses(responses_df: DataFrame) -> DataFrame:
    """Parse and validate each response, adding its validation status as ``verdict``.

    The status is the first match among no_reply, http_error, bad_json, malformed, empty and ok.
    Only valid (ok) responses have ``hourly`` and ``days``, which holds the date of each hour.
    Only rejected responses retain their ``body``, for the quarantine table.
    """
    success_body = f"IF(http_status < {MIN_ERROR_STATUS}, body, NULL)"
    days_expr = f"transform(decoded.hourly.time, time -> {extract_date_string('time')})"
    malformed_conditions = [
        _is_explicit_null("hourly"),
        *(_is_explicit_null(f"hourly.{name}") for name in ("time", *HOURLY_VARIABLES)),
        *(
            f"array_size(hourly.{name}) < array_size(hourly.time)"
            for name in HOURLY_VARIABLES
        ),
        f"exists(array_distinct(days), day -> {parse_iso_date('day')} IS NULL)",
    ]
    verdict_expr = f"""CASE
        WHEN http_status IS NULL THEN 'no_reply'
        WHEN http_status >= {MIN_ERROR_STATUS} THEN 'http_error'
        WHEN decoded IS NULL THEN IF({is_json("body")}, 'malformed', 'bad_json')
        WHEN {" OR ".join(malformed_conditions)} THEN 'malformed'
        WHEN array_size(hourly.time) > 0 THEN 'ok'
        ELSE 'empty' END"""
    return (
        responses_df.select(
            "*",
            *named(decoded=evaluate_once(parse_json_object(success_body, BODY_SCHEMA))),
        )
        .select("*", "decoded.hourly", *named(days=days_expr))
        .select("*", *named(verdict=evaluate_once(verdict_expr)))
        .select(
            *(name for name in responses_df.columns if name != "body"),
            "verdict",
            *named(
                hourly="IF(verdict = 'ok', hourly, NULL)",
                days="IF(verdict = 'ok', days, NULL)",
                body="IF(verdict = 'ok', NULL, body)",
            ),
        )
    )


def _with_readings(hourly_df: DataFrame) -> DataFrame:
    """Add each variable's value at ``position``.

    Missing arrays yield null, and elements beyond the length of ``time`` are ignored.
    """
    return hourly_df.select(
        "*",
        *named(**{name: f"get(hourly.{name}, position)" for name in HOURLY_VARIABLES}),
    )


def explode_response_hours(responses_df: DataFrame) -> DataFrame:
    """Explode each distinct valid response into one row per hour, with its array ``position``."""
    successful_df = responses_df.filter(f"http_status < {MIN_ERROR_STATUS}")
    # Rows with the same ID are identical. Unlike deduplicating by ID, distinct() avoids sorting bodies.
    deduped_df = successful_df.select(
        "response_id", "city", "http_status", "body"
    ).distinct()
    validated_df = validate_responses(deduped_df)
    hourly_df = _with_readings(
        validated_df.selectExpr("*", "posexplode(hourly.time) AS (position, time)")
    )
    return hourly_df.select(
        "response_id", "position", "city", "time", *HOURLY_VARIABLES
    )


def aggregate_response_days(responses_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute daily totals per distinct response, retaining ``verdict`` and the ``keep`` columns.

    A rejected response yields one row with a null date. ``is_first`` flags one row per response.

    Hourly rows are pre-aggregated within each partition to avoid shuffling them or the bodies.
    As a result, duplicate responses are summed together. Counting the occurrences of each day's
    first hour gives the number of copies, and dividing by that count restores the exact sums.
    """
    validated_df = validate_responses(responses_df)
    hourly_df = _with_readings(
        validated_df.selectExpr("*", "posexplode_outer(days) AS (position, time)")
    )
    is_day_boundary = "NOT (time <=> get(days, position - 1))"
    totals_df = aggregate_daily_totals(
        hourly_df,
        ["response_id", "verdict", *keep],
        _copies=f"count_if({is_day_boundary} AND array_position(days, time) = position + 1)",
        is_first="coalesce(min(position), 0) = 0",
    )
    deduped_sums = {
        name: F.expr(f"try_divide({name}, _copies)") for name in ADDITIVE_AGGREGATES
    }
    return totals_df.withColumns(deduped_sums).drop("_copies")


def find_new_rejects(validated_df: DataFrame, quarantine: Table) -> DataFrame:
    """Return rejected responses not yet quarantined, scanning only their date partitions."""
    rejected_df = validated_df.filter("verdict <> 'ok'").withColumn(
        "date", F.to_date("fetched_at")
    )
    if not quarantine.has_files():
        return rejected_df
    existing_df = quarantine.read(collect_distinct_dates(rejected_df))
    return rejected_df.join(existing_df, ["run_id", "response_id"], "left_anti")


def quarantine_responses(validated_df: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine new rejected responses with their status and body, partitioned by fetch date."""
    quarantine = warehouse.table(RESPONSE_QUARANTINE)
    quarantine.append(find_new_rejects(validated_df, quarantine))
