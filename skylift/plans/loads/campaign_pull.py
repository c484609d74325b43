"""The nightly pull that populates the campaign feed and records each source's sync status."""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from skylift.functions import literal, named
from skylift.registry import job
from skylift.schemas import CAMPAIGN_UPDATES, SOURCE_KEY, SYNC_STATUS
from skylift.session import materialize
from skylift.sources.ad_platforms import Connector, pull_results
from skylift.sources.fetching import (
    DEFAULT_RETRY,
    REQUESTS_PER_WAVE,
    RetryPolicy,
    get_max_id,
    split_into_waves,
    with_new_ids,
)
from skylift.sources.warehouse import Warehouse

# Ad platforms can restate a day's metrics for up to four weeks.
RESTATEMENT_WINDOW_DAYS = 28


def _get_last_syncs(checks: DataFrame) -> DataFrame:
    return checks.groupBy(*SOURCE_KEY).agg(*named(last_synced_at="max(last_synced_at)"))


def plan_pulls(
    checks: DataFrame, today: date, days: int = RESTATEMENT_WINDOW_DAYS
) -> DataFrame:
    """Build one request per source and day through yesterday, so large sources span many tasks.

    The range covers the last ``days`` days, or starts at the last successful sync if that is older.
    """
    if days < 1:
        raise ValueError("A pull covers at least one day")
    start_date = f"least({literal(today - timedelta(days))}, date(last_synced_at))"
    request_dates = f"explode(sequence({start_date}, {literal(today - timedelta(1))}))"
    return _get_last_syncs(checks).select(*SOURCE_KEY, *named(date=request_dates))


def build_sync_checks(results: DataFrame, checks: DataFrame) -> DataFrame:
    """Build one check per source, marked connected and synced only if all its requests succeed."""
    requests = results.filter("succeeded IS NOT NULL")
    outcomes = requests.groupBy(*SOURCE_KEY).agg(
        *named(
            checked_at="max(pulled_at)",
            connected="bool_and(succeeded)",
            detail="max(detail)",
        )
    )
    return outcomes.join(_get_last_syncs(checks), SOURCE_KEY, "left").select(
        *outcomes.columns,
        *named(last_synced_at="IF(connected, checked_at, last_synced_at)"),
    )


def land_pulls(
    requests: DataFrame,
    warehouse: Warehouse,
    connector: Connector,
    policy: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
) -> DataFrame:
    """Append results to ``campaign_updates`` and checks to ``sync_status``; return the new checks.

    Results are written in batches. The checks are written last, so a source never appears synced
    while any of its results are missing.
    """
    updates = warehouse.table(CAMPAIGN_UPDATES)
    checks = warehouse.table(SYNC_STATUS)
    max_id = get_max_id(updates.read(), "update_id")
    result_batches = []
    for batch in split_into_waves(requests, [*SOURCE_KEY, "date"], REQUESTS_PER_WAVE):
        result_batches.append(
            materialize(pull_results(batch, connector, policy, connections))
        )
        results = with_new_ids(
            result_batches[-1].filter("succeeded IS NULL"), "update_id", max_id
        )
        max_id = max(
            max_id, get_max_id(updates.read_loads(updates.append(results)), "update_id")
        )
    new_checks = materialize(
        build_sync_checks(reduce(DataFrame.union, result_batches), checks.read())
    )
    checks_with_ids = with_new_ids(
        new_checks, "status_id", get_max_id(checks.read(), "status_id")
    )
    return checks.read_loads(checks.append(checks_with_ids))


@job
def ad_platform_pull(
    spark: SparkSession,
    data_dir: str,
    *,
    connector: Connector,
    today: date,
    days: int = RESTATEMENT_WINDOW_DAYS,
    warehouse: Warehouse | None = None,
    policy: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
) -> DataFrame:
    """Pull recent results from every known source and record which sources failed to sync."""
    warehouse = warehouse or Warehouse.scratch(spark)
    requests = plan_pulls(warehouse.adopt(data_dir, SYNC_STATUS).read(), today, days)
    return land_pulls(requests, warehouse, connector, policy, connections)
