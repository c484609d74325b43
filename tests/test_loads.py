"""Tests for the warehouse state written by the load jobs, including after a crash and restart."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from skylift.plans.ingest.weather_job import RUN_REPORT
from skylift.plans.loads import campaign_pull, maintenance, nightly, weather_loads
from skylift.registry import all_jobs
from skylift.schemas import (
    CAMPAIGN_UPDATES,
    HOURLY_READINGS,
    INGEST_RUNS,
    LOCATIONS,
    STAGED_RECORDS,
    SYNC_STATUS,
    WEATHER_DAILY,
    WEATHER_RESPONSES,
)
from skylift.sources.ad_platforms import pull_request
from skylift.sources.fetching import RetryPolicy
from skylift.sources.payloads import RECORD_QUARANTINE
from skylift.sources.warehouse import Table
from tests.support.compare import assert_matches_sql, values
from tests.support.stops import SimulatedCrash, stopping
from tests.support.tables import (
    DAY,
    NIGHT,
    days_ago,
    make_sync_check,
    frame,
    land_file,
    location,
    make_reading,
    make_response,
    make_run,
    staged,
    update,
    weather,
)

REPORTS = [
    "weekly_weather_summary",
    "best_worst_days",
    "rainy_day_impact",
    "rolling_score_trend",
]


@pytest.mark.parametrize(("step", "call"), [("stage", 2), ("take_in", 2)])
def test_restarted_ingest_writes_each_record_exactly_once(
    spark, awkward_dir, warehouse, step, call
):
    job = all_jobs()["weather_ingest_append"]
    with stopping(Table, step, call=call, afterwards=True), pytest.raises(
        SimulatedCrash
    ):
        job(spark, awkward_dir, warehouse=warehouse)
    job(spark, awkward_dir, warehouse=warehouse)
    weather_df = warehouse.table(WEATHER_DAILY).read()
    assert_matches_sql(weather_df, "weather_ingest_append", awkward_dir)
    assert (
        sum(values(warehouse.table(RUN_REPORT).read(), "records")) == weather_df.count()
    )


@pytest.mark.parametrize("step", [1, -1])
def test_existing_keys_are_preserved_regardless_of_job_order(
    spark, data_dir, warehouse, step
):
    land_file(data_dir, LOCATIONS, [location("Arden"), location("Brook", 1)])
    land_file(data_dir, WEATHER_DAILY, [weather("Old"), weather("Old", days_ago(5))])
    land_file(data_dir, INGEST_RUNS, [make_run()])
    land_file(data_dir, WEATHER_RESPONSES, [make_response()])
    land_file(data_dir, HOURLY_READINGS, [make_reading(city="Brook")])
    land_file(data_dir, STAGED_RECORDS, [staged(1, weather("Cove"))])
    job_names = [
        "weather_ingest_append",
        "backfill_from_readings",
        "upsert_daily_weather",
        "nightly_dashboard_refresh",
    ]
    for name in job_names[::step]:
        result_df = all_jobs()[name](spark, data_dir, warehouse=warehouse)
        if name == "backfill_from_readings":
            assert values(result_df, "city") == ["Brook"]
    cities = values(warehouse.table(WEATHER_DAILY).read(), "city")
    assert sorted(cities) == ["Arden", "Brook", "Cove", "Old", "Old"]


def test_late_records_are_appended_or_rejected_with_reason(spark, data_dir, warehouse):
    batches = [
        [staged(1, weather("Arden")), staged(2, None, load_id=2)],
        [staged(3, weather("Brook")), staged(4, weather("Cove"), load_id=2)],
        [staged(5, weather("Dale")), staged(6, weather(lat="north"))],
    ]
    for records in batches:
        land_file(data_dir, STAGED_RECORDS, records)
        loaded_df = weather_loads.validated_append_load(
            spark, data_dir, warehouse=warehouse
        )
    assert sorted(values(loaded_df, "city")) == ["Arden", "Brook"]
    rejected_df = (
        warehouse.table(weather_loads.REJECTED_LOADS).read().orderBy("record_id")
    )
    assert values(rejected_df, "record_id", "problem", "reason") == [
        (2, "not_json", "invalid_record"),
        (4, None, "refused_earlier"),
        (5, None, "invalid_record"),
        (6, "lat", "invalid_record"),
    ]


def test_compaction_rebuilds_from_source_in_populated_warehouse(
    spark, data_dir, warehouse
):
    existing_table = warehouse.table(WEATHER_DAILY)
    existing_table.append(frame(spark, WEATHER_DAILY, [weather("Brook")] * 2))
    for score, run_date in ((1.0, days_ago(1)), (9.0, DAY)):
        land_file(
            data_dir, WEATHER_DAILY, [weather(score=score, pipeline_run_date=run_date)]
        )
        compacted_df = maintenance.compact_daily_table(
            spark, data_dir, warehouse=warehouse
        )
        assert values(compacted_df, "weather_marketing_score") == [score]
    assert existing_table.read().count() == 2


def test_extreme_outlier_does_not_block_reports(spark, data_dir, warehouse):
    outlier = weather("Brook", temp_mean_c=1e20, temp_max_c=1e300)
    land_file(data_dir, STAGED_RECORDS, [staged(1, weather()), staged(2, outlier)])
    summary_df = nightly.refresh_and_publish_reports(
        spark, data_dir, warehouse=warehouse
    )
    avg_temp_by_city = dict(values(summary_df, "city", "avg_temp_c"))
    assert avg_temp_by_city == {"Arden": 23, "Brook": pytest.approx(1e20)}


def test_one_invalid_record_rejects_entire_load(spark, data_dir, warehouse, caplog):
    caplog.set_level("INFO", "skylift")
    land_file(data_dir, WEATHER_DAILY, [weather()])
    records = [
        staged(1, weather()),
        staged(2, weather("Brook"), load_id=2),
        staged(3, weather(lat=None), load_id=2),
    ]
    land_file(data_dir, STAGED_RECORDS, records)
    for _ in range(2):
        loaded_df = weather_loads.validated_append_load(
            spark, data_dir, warehouse=warehouse
        )
        assert values(loaded_df, "city") == ["Arden", "Arden"]
    rejected_df = (
        warehouse.table(weather_loads.REJECTED_LOADS).read().orderBy("record_id")
    )
    assert values(rejected_df, "problem", "payload") == [
        (None, records[1]["payload"]),
        ("lat", records[2]["payload"]),
    ]
    assert "1 rows loaded, 1 loads refused" in caplog.text


def test_view_is_refreshed_only_after_both_merges(spark, data_dir, warehouse):
    land_file(data_dir, CAMPAIGN_UPDATES, [update(1, conversions=5)])
    nightly.nightly_dashboard_refresh(spark, data_dir, warehouse=warehouse)
    land_file(data_dir, CAMPAIGN_UPDATES, [update(2, hours_later=24, conversions=8)])
    with stopping(Table, "merge", call=2), pytest.raises(SimulatedCrash):
        nightly.nightly_dashboard_refresh(spark, data_dir, warehouse=warehouse)
    assert values(
        spark.table(f"{warehouse.database}.channel_weather"), "conversions"
    ) == [5]


def test_published_reports_are_deduplicated_and_overwritten(spark, data_dir, warehouse):
    land_file(data_dir, STAGED_RECORDS, [staged(1, weather("Brook")), staged(2, None)])
    for _ in range(2):
        warehouse.table(WEATHER_DAILY).append(
            frame(spark, WEATHER_DAILY, [weather()] * 2)
        )
        nightly.refresh_and_publish_reports(spark, data_dir, warehouse=warehouse)
    for report in REPORTS:
        cities = values(spark.table(f"{warehouse.database}.{report}"), "city")
        assert sorted(cities) == ["Arden", "Brook"]
    assert values(warehouse.table(RECORD_QUARANTINE).read(), "record_id") == [2]


def test_backfill_quarantines_invalid_dates_and_unknown_cities(
    spark, data_dir, warehouse
):
    land_file(data_dir, LOCATIONS, [location()])
    for batch in (
        [make_reading(), make_reading(None), make_reading(city="arden")],
        [make_reading("soon")],
        [],
    ):
        land_file(data_dir, HOURLY_READINGS, batch)
        assert (
            maintenance.backfill_from_readings(
                spark, data_dir, warehouse=warehouse
            ).count()
            == 1
        )
    quarantine_df = warehouse.table(maintenance.READING_QUARANTINE).read()
    assert sorted(values(quarantine_df, "problem")) == [
        "no_date",
        "no_date",
        "unknown_city",
    ]


@pytest.mark.parametrize(
    "cities", [["Arden"], ["Arden", "Brook", "Brook"], ["Arden", "Brook", "Cove"]]
)
def test_verify_keys_detects_missing_duplicate_and_unexpected_keys(spark, cities):
    source_df = frame(
        spark, WEATHER_DAILY, [weather("Arden"), weather("Arden"), weather("Brook")]
    )
    with pytest.raises(maintenance.KeyValidationError):
        maintenance.verify_keys(
            source_df, frame(spark, WEATHER_DAILY, list(map(weather, cities)))
        )


def test_pull_backfills_from_last_successful_sync(spark):
    checks = [
        make_sync_check(1),
        make_sync_check(2, -24 * 9, channel="email"),
        make_sync_check(3, 0, False, channel="push"),
    ]
    requests_df = campaign_pull.plan_pulls(
        frame(spark, SYNC_STATUS, checks), NIGHT.date(), days=2
    )
    day_counts_df = requests_df.groupBy("channel").count()
    assert dict(values(day_counts_df, "channel", "count")) == {
        "search": 2,
        "email": 9,
        "push": 2,
    }


def test_source_failure_is_recorded_and_does_not_block_other_sources(
    spark, data_dir, warehouse
):
    def fake_connector(request, timeout_seconds):
        # Simulated behavior: email fails authentication; search succeeds on the second attempt.
        if request["channel"] == "email":
            raise PermissionError("sign in again")
        if request.setdefault("first_try", True):
            request["first_try"] = False
            raise ConnectionError
        yield {"campaign_id": 7, "spend": Decimal("1.50"), "clicks": 3}

    land_file(
        data_dir, SYNC_STATUS, [make_sync_check(1), make_sync_check(2, channel="email")]
    )
    sync_status_df = campaign_pull.ad_platform_pull(
        spark,
        data_dir,
        connector=fake_connector,
        today=DAY + timedelta(1),
        days=1,
        warehouse=warehouse,
        policy=RetryPolicy(backoff_seconds=0),
        connections=2,
    )
    email, search = sync_status_df.orderBy("channel").collect()
    assert (email.connected, email.last_synced_at) == (False, NIGHT)
    assert email.detail == "PermissionError: sign in again"
    assert (search.connected, search.last_synced_at) == (True, search.checked_at)
    assert len({1, 2, email.status_id, search.status_id}) == 4
    updates_df = warehouse.table(CAMPAIGN_UPDATES).read()
    assert values(updates_df, "campaign_id", "date", "spend") == [
        (7, DAY, Decimal("1.50"))
    ]


# Synthetic responses: HTML instead of JSON, and records that do not match the schema.
@pytest.mark.parametrize(
    "answer",
    [
        "<html>",
        "[7]",
        '[{"clicks": 3}]',
        '[{"campaign_id": 7, "clicks": "many"}]',
        '[{"campaign_id": 7, "clicks": 1.5}]',
        '[{"campaign_id": 100000000000000000000}]',
    ],
)
def test_malformed_response_is_reported_as_source_failure(answer):
    request = {"brand": "Acme", "channel": "search", "date": DAY}
    (outcome,) = pull_request(request, lambda *_: json.loads(answer), RetryPolicy())
    assert outcome["succeeded"] is False
    assert outcome["detail"]
