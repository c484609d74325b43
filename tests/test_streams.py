"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import os
from datetime import timedelta
from pathlib import Path

import pytest

from skylift import schemas
from skylift.registry import all_jobs
from skylift.sources.responses import RESPONSE_QUARANTINE
from skylift.sources.warehouse import Table
from skylift.streaming.campaign_streams import stream_focus_signal
from skylift.streaming.health_streams import (
    stream_connection_outages,
    stream_fetch_health,
)
from skylift.streaming.weather_streams import incremental_weather_refresh
from tests.support.compare import values
from tests.support.stops import stopping
from tests.support.tables import (
    DAY,
    INPUT_TABLES,
    NIGHT,
    days_ago,
    body,
    make_campaign,
    make_sync_check,
    land_file,
    location,
    make_reading,
    make_response,
    update,
)

FEEDS = {
    "incremental_weather_refresh": [schemas.WEATHER_RESPONSES],
    "stream_daily_weather": [schemas.HOURLY_READINGS],
    "stream_channel_totals": [schemas.CAMPAIGN_UPDATES],
    "stream_focus_signal": [schemas.CAMPAIGN_UPDATES],
    "stream_campaign_weather": [schemas.CAMPAIGN_UPDATES, schemas.STAGED_RECORDS],
    "stream_connection_outages": [schemas.SYNC_STATUS],
    "stream_fetch_health": [schemas.WEATHER_RESPONSES],
}


def test_out_of_order_response_does_not_overwrite_newer_response(
    spark, data_dir, warehouse
):
    def run_refresh():
        return incremental_weather_refresh(spark, data_dir, warehouse=warehouse)

    land_file(data_dir, schemas.LOCATIONS, [location()])
    failed = make_response(3, http_status=None)
    older = make_response(
        2, fetched_at=NIGHT - timedelta(seconds=1), body=body(temperature_2m=[5])
    )
    for response in (make_response(1), older):
        land_file(data_dir, schemas.WEATHER_RESPONSES, [response, failed])
        assert values(run_refresh(), "temp_mean_c") == [23.0]
    assert values(warehouse.table(RESPONSE_QUARANTINE).read(), "verdict") == [
        "no_reply"
    ]
    with stopping(Table, "merge"):
        assert run_refresh().count() == 1


def test_late_checks_split_extend_and_close_outages(spark, data_dir, warehouse):
    def process_checks(*checks):
        land_file(data_dir, schemas.SYNC_STATUS, checks)
        outages_df = stream_connection_outages(spark, data_dir, warehouse=warehouse)
        return sorted(
            values(outages_df, "first_status_id", "failed_checks", "ended_at")
        )

    split_at = NIGHT + timedelta(hours=36)
    closed_at = NIGHT + timedelta(hours=96)
    assert process_checks(*(make_sync_check(n, 24 * n, False) for n in (1, 2, 3))) == [
        (1, 3, None)
    ]
    assert process_checks(make_sync_check(4, 36)) == [(1, 1, split_at), (2, 2, None)]
    assert process_checks(make_sync_check(5, 96)) == [
        (1, 1, split_at),
        (2, 2, closed_at),
    ]
    assert process_checks(make_sync_check(6, 0, False), make_sync_check(4, 36)) == [
        (2, 2, closed_at),
        (6, 2, split_at),
    ]


def test_files_are_processed_regardless_of_modification_time(
    spark, data_dir, warehouse
):
    recent_mtime = (
        land_file(data_dir, schemas.WEATHER_RESPONSES, [make_response(1)])
        .stat()
        .st_mtime
    )
    stream_fetch_health(spark, data_dir, warehouse=warehouse)
    old_mtime = recent_mtime - timedelta(days=400).total_seconds()
    os.utime(
        land_file(data_dir, schemas.WEATHER_RESPONSES, [make_response(2)]),
        (old_mtime, old_mtime),
    )
    assert values(
        stream_fetch_health(spark, data_dir, warehouse=warehouse), "tries"
    ) == [2]


@pytest.mark.parametrize(
    ("name", "early", "late"),
    [
        (
            "stream_daily_weather",
            [make_reading(f"{days_ago(9)}T12:00"), make_reading()],
            make_reading(),
        ),
        ("stream_focus_signal", [update(1, day=days_ago(9)), update(2)], update(3, 1)),
        (
            "stream_connection_outages",
            [
                make_sync_check(1, -240, False),
                make_sync_check(2, -230),
                make_sync_check(3, -24, False),
            ],
            make_sync_check(4, -23, False),
        ),
    ],
)
def test_micro_batch_writes_only_affected_date_partition(
    spark, data_dir, warehouse, name, early, late
):
    def run_and_list_files(rows) -> set[Path]:
        land_file(data_dir, FEEDS[name][0], rows)
        all_jobs()[name](spark, data_dir, warehouse=warehouse)
        return set(warehouse_dir.glob("*.parquet/date=*/*.parquet"))

    warehouse_dir = Path(warehouse.location.removeprefix("file:"))
    changed_files = run_and_list_files(early) ^ run_and_list_files([late])
    assert {path.parent.name for path in changed_files} == {f"date={DAY}"}
    assert not list(warehouse_dir.glob("_checkpoints/*/state"))


def test_callouts_update_from_daily_aggregates_without_rereading_history(
    spark, data_dir, warehouse
):
    def compute_deviations():
        callouts_df = stream_focus_signal(
            spark, data_dir, as_of=DAY, warehouse=warehouse
        )
        return values(callouts_df, "deviation")

    history_file = land_file(
        data_dir,
        schemas.CAMPAIGN_DAILY,
        [make_campaign(day=days_ago(7), conversions=10)],
    )
    assert compute_deviations() == []
    history_file.write_bytes(
        land_file(data_dir, schemas.CAMPAIGN_DAILY, []).read_bytes()
    )
    land_file(data_dir, schemas.CAMPAIGN_UPDATES, [update(1, conversions=15)])
    assert compute_deviations() == [0.5]
