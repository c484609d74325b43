"""Plan and send requests to the weather service."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skylift.clock import LOCAL_ZONE
from skylift.functions import named
from skylift.operators.selection import (
    select_locations,
    find_unknown_cities,
    with_run_scope,
    with_selection_summary,
)
from skylift.plans.ingest.outcomes import log_failed_runs
from skylift.registry import job
from skylift.schemas import HOURLY_VARIABLES, INGEST_RUNS, LOCATIONS, WEATHER_RESPONSES
from skylift.session import materialize
from skylift.sources.fetching import (
    DEFAULT_RETRY,
    REQUESTS_PER_WAVE,
    RetryPolicy,
    get_max_id,
    split_into_waves,
    with_new_ids,
)
from skylift.sources.tables import read_table
from skylift.sources.warehouse import Warehouse
from skylift.sources.weather_service import (
    PARAMETERS,
    Transport,
    fetch_weather,
    https_get,
)

Service = Callable[[DataFrame], DataFrame]
"""A callable that sends planned requests and returns one row per attempt, like ``fetch_weather``."""


def plan_requests(runs: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one request per run and selected location."""
    requests = select_locations(with_run_scope(runs), locations).select(
        "*",
        *named(
            latitude="lat",
            longitude="lon",
            hourly=f"'{','.join(HOURLY_VARIABLES)}'",
            timezone=f"'{LOCAL_ZONE}'",
        ),
    )
    return requests.select("run_id", "run_date", "city", *PARAMETERS)


def land_responses(
    requests: DataFrame,
    warehouse: Warehouse,
    service: Service,
    per_wave: int = REQUESTS_PER_WAVE,
) -> DataFrame:
    """Send the requests, append every attempt to ``weather_responses`` and return the new rows.

    Responses can't be recomputed, so they are written to storage before any shuffle. They land in
    batches of about ``per_wave`` requests, so a lost task or an interruption repeats only part of
    one batch. Requests are already evenly partitioned, so the bodies are written without a shuffle.
    """
    landing_table = warehouse.table(WEATHER_RESPONSES)
    max_id = get_max_id(landing_table.read(), "response_id")
    load_ids = []
    for batch in split_into_waves(requests, ["run_id", "city"], per_wave):
        attempts = with_new_ids(materialize(service(batch)), "response_id", max_id)
        load_ids.append(landing_table.append(attempts, in_place=True))
        max_id = max(
            max_id, get_max_id(landing_table.read_loads(load_ids[-1]), "response_id")
        )
    return landing_table.read_loads(*load_ids)


@job
def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the weather requests that each run has to send: one per selected location.

    A run that selects no location produces no rows and is logged as failed.
    """
    runs = read_table(spark, data_dir, INGEST_RUNS)
    locations = read_table(spark, data_dir, LOCATIONS)
    run_summaries = with_selection_summary(with_run_scope(runs), locations)
    log_failed_runs(
        run_summaries.filter("selected = 0").selectExpr(
            "run_id", "'no_cities' AS outcome"
        )
    )
    return plan_requests(runs, locations).drop("run_date")


@job
def unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names on the runs' city lists that match no configured city."""
    scopes = with_run_scope(read_table(spark, data_dir, INGEST_RUNS))
    return find_unknown_cities(scopes, read_table(spark, data_dir, LOCATIONS))


@job
def live_weather_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: Warehouse | None = None,
    transport: Transport = https_get,
    policy: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
) -> DataFrame:
    """Fetch and land weather responses for every run and city that has no response yet."""
    warehouse = warehouse or Warehouse.scratch(spark)
    runs = read_table(spark, data_dir, INGEST_RUNS)
    requests = plan_requests(runs, read_table(spark, data_dir, LOCATIONS))
    pending = warehouse.table(WEATHER_RESPONSES).unseen(requests, ["run_id", "city"])
    service = partial(
        fetch_weather, transport=transport, policy=policy, connections=connections
    )
    return land_responses(pending, warehouse, service)
