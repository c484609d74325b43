"""Outcomes and record counts for weather fetches and ingestion runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import named
from skylift.functions.dates import seconds_between
from skylift.functions.strict_json import is_json, is_json_object
from skylift.operators.joins import join_lookup
from skylift.operators.selection import (
    select_locations,
    with_request_context,
    with_run_scope,
    with_selection_summary,
)
from skylift.registry import job
from skylift.schemas import INGEST_RUNS, LOCATIONS
from skylift.session import materialize, run_concurrently
from skylift.sources.fetching import DEFAULT_RETRY, RetryPolicy
from skylift.sources.responses import (
    MIN_ERROR_STATUS,
    read_responses,
    aggregate_response_days,
)
from skylift.sources.tables import read_table
from skylift.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_RUN_MINUTES = 30
IS_FAILED = "outcome IN ('no_cities', 'no_records')"
IS_RECORD = "is_wanted AND temp_max_c IS NOT NULL"


def with_outcome(
    scopes: DataFrame, locations: DataFrame, record_counts: DataFrame
) -> DataFrame:
    """Add each run's city counts, ``records`` count and ``outcome``.

    ``record_counts`` holds the number of ``records`` by run and city. One city with one record is
    enough for a run to succeed; the other cities count as skipped.
    """
    run_totals = record_counts.filter("records > 0").groupBy("run_id")
    run_totals = run_totals.agg(
        *named(delivered="count(DISTINCT city)", records="sum(records)")
    )
    outcome = """CASE
        WHEN selected = 0 THEN 'no_cities' WHEN delivered = 0 THEN 'no_records'
        WHEN dry_run THEN 'dry_run' ELSE 'success' END"""
    return (
        with_selection_summary(scopes, locations)
        .join(run_totals, "run_id", "left")
        .fillna(0, ["delivered", "records"])
        .select("*", *named(skipped="selected - delivered", outcome=outcome))
    )


def log_failed_runs(runs: DataFrame) -> None:
    """Log one error per failure type. ``runs`` must have an ``outcome`` column."""
    failures = (
        runs.filter(IS_FAILED)
        .groupBy("outcome")
        .agg(*named(runs="count(*)", last="max(run_id)"))
    )
    for row in failures.collect():
        logger.error(
            "%d run(s) failed with %s; the last is %d", row.runs, row.outcome, row.last
        )


def evaluate_runs(
    runs: DataFrame,
    locations: DataFrame,
    responses: DataFrame,
    limit_minutes: int = MAX_RUN_MINUTES,
) -> DataFrame:
    """Return each run's outcome, with an alert if it had no records or exceeded the time limit."""
    scopes = with_run_scope(runs)
    response_days = with_request_context(
        aggregate_response_days(responses, keep=["run_id", "city"]), scopes, locations
    )
    record_counts = response_days.filter(IS_RECORD).selectExpr(
        "run_id", "city", "1 AS records"
    )
    finish_times = responses.groupBy("run_id").agg(
        *named(finished_at="max(fetched_at)")
    )
    is_late = f"{seconds_between('scheduled_at', 'finished_at')} > {60 * limit_minutes}"
    return (
        with_outcome(scopes, locations, record_counts)
        .join(finish_times, "run_id", "left")
        .select(
            "run_id",
            "selected",
            "delivered",
            "skipped",
            "outcome",
            "finished_at",
            *named(alert=f"delivered = 0 OR coalesce({is_late}, false)"),
        )
    )


def find_skipped_cities(
    scopes: DataFrame, locations: DataFrame, response_days: DataFrame
) -> DataFrame:
    """Return each run's selected cities that have no records, with the last failure reason.

    ``response_days`` holds the daily response aggregates, enriched by ``with_request_context``.
    """
    response_columns = [
        "run_id",
        "city",
        "fetched_at",
        "response_id",
        "http_status",
        "verdict",
    ]
    by_response = response_days.groupBy(*response_columns)
    reason = f"""CASE
        WHEN verdict <> 'ok' THEN verdict WHEN NOT bool_or(is_wanted) THEN 'out_of_range'
        WHEN NOT bool_or({IS_RECORD}) THEN 'no_temperature' END"""
    fetches = (
        by_response.agg(*named(reason=reason))
        .groupBy("run_id", "city")
        .agg(
            *named(
                tries="count(*)",
                delivered="count(reason) < count(*)",
                last="max(struct(fetched_at, response_id, reason, http_status))",
            )
        )
    )
    selected_cities = select_locations(scopes, locations).select("run_id", "city")
    return (
        selected_cities.join(fetches, ["run_id", "city"], "left")
        .filter("delivered IS NOT TRUE")
        .select(
            "run_id",
            "city",
            *named(
                reason="coalesce(last.reason, 'no_response')",
                tries="coalesce(tries, 0)",
            ),
            "last.response_id",
            "last.http_status",
        )
    )


def get_final_fetch_attempts(
    responses: DataFrame, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Return the final attempt under the retry policy for each run and city.

    Bodies are validated before the shuffle. Spark then applies the attempt limit within each task,
    so a city with a very large number of requests passes only a few rows downstream.
    """
    is_valid_json = f"{is_json_object('body')} OR {is_json('body')}"
    attempt_outcome = f"""CASE
        WHEN http_status >= {MIN_ERROR_STATUS} THEN 'http_error'
        WHEN http_status IS NOT NULL THEN IF({is_valid_json}, 'fetched', 'bad_json') END"""
    attempts = responses.select(
        "run_id",
        "city",
        "fetched_at",
        "response_id",
        "http_status",
        *named(answer=attempt_outcome),
    ).distinct()
    attempt_window = "PARTITION BY run_id, city ORDER BY fetched_at, response_id"
    attempt_struct = "struct(attempts, answer, response_id, http_status)"
    final_attempts = (
        attempts.select("*", *named(attempts=f"row_number() OVER ({attempt_window})"))
        .filter(f"attempts <= {policy.tries}")
        .groupBy("run_id", "city")
        .agg(
            *named(
                last=f"coalesce(min(IF(answer IS NULL, NULL, {attempt_struct})), max({attempt_struct}))"
            )
        )
        .select("run_id", "city", "last.*")
    )
    cumulative_backoffs = [
        sum(map(policy.pause_after, range(1, n))) for n in range(1, policy.tries + 1)
    ]
    return final_attempts.select(
        "run_id",
        "city",
        "attempts",
        *named(
            wait_seconds=f"int(element_at(array({', '.join(map(str, cumulative_backoffs))}), attempts))",
            outcome=f"coalesce(answer, IF(attempts = {policy.tries}, 'gave_up', 'unfinished'))",
        ),
        "response_id",
        "http_status",
    )


def compute_load_counts(responses: DataFrame) -> DataFrame:
    """Count the attempts and the hourly and daily rows received per run and city."""
    response_days = aggregate_response_days(responses, keep=["run_id", "city"])
    return response_days.groupBy("run_id", "city").agg(
        *named(
            tries="count_if(is_first)",
            usable="count_if(is_first AND verdict = 'ok')",
            hourly_rows="coalesce(sum(bigint(readings)), 0)",
            daily_rows="count(temp_max_c)",
            dropped_days="count(date) - count(temp_max_c)",
        )
    )


@job
def run_outcomes(
    spark: SparkSession, data_dir: str, *, limit_minutes: int = MAX_RUN_MINUTES
) -> DataFrame:
    """Report each ingestion run's delivered and skipped city counts, outcome and alert flag."""
    return evaluate_runs(
        read_table(spark, data_dir, INGEST_RUNS),
        read_table(spark, data_dir, LOCATIONS),
        read_responses(spark, data_dir),
        limit_minutes,
    )


@job
def run_skipped_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every city that a run selected but received no records for, with the reason."""
    scopes = with_run_scope(read_table(spark, data_dir, INGEST_RUNS))
    locations = read_table(spark, data_dir, LOCATIONS)
    columns = ["run_id", "city", "fetched_at", "http_status"]
    response_days = with_request_context(
        aggregate_response_days(read_responses(spark, data_dir), columns),
        scopes,
        locations,
    )
    return find_skipped_cities(scopes, locations, response_days)


@job
def fetch_outcomes(
    spark: SparkSession, data_dir: str, *, policy: RetryPolicy = DEFAULT_RETRY
) -> DataFrame:
    """Replay the retry policy over the recorded attempts to determine each city's fetch outcome."""
    return get_final_fetch_attempts(read_responses(spark, data_dir), policy)


@job
def load_audit(
    spark: SparkSession, data_dir: str, *, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write an audit table of hourly and daily row counts per run and city.

    A run that received no daily row with a temperature is logged as failed.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    counts = materialize(compute_load_counts(read_responses(spark, data_dir)))
    # A nightly run covers every city, so a window partitioned by run would be too large.
    run_totals = counts.groupBy("run_id").agg(*named(run_daily_rows="sum(daily_rows)"))
    empty_runs = run_totals.filter("run_daily_rows = 0").selectExpr(
        "run_id", "'no_records' AS outcome"
    )
    audit, _ = run_concurrently(
        spark,
        lambda: warehouse.save(
            "load_audit", join_lookup(counts, run_totals, ["run_id"])
        ),
        lambda: log_failed_runs(empty_runs),
    )
    return audit
