"""Tests for warehouse table constraints, idempotent loads and crash recovery."""

from __future__ import annotations

from pathlib import Path

import pytest

from skylift.operators.channels import with_cost_per_conversion
from skylift.schemas import CAMPAIGN_DAILY, CITY_DAY_KEY, WEATHER_DAILY
from skylift.sources.folders import Folder
from skylift.sources.tables import read_table
from skylift.sources.warehouse import MAX_OPEN_FILES, Table, Warehouse
from tests.support.compare import sorted_values, values
from tests.support.plans import get_physical_plan, settings, written_frames
from tests.support.stops import SimulatedCrash, stopping
from tests.support.tables import (
    DAY,
    NIGHT,
    days_ago,
    make_campaign,
    frame,
    land_file,
    weather,
)

STORED_ROWS = [
    weather("Arden", days_ago(1), 1),
    weather("Arden", DAY, 2),
    *[weather("Brook", DAY, 3)] * 2,
]


@pytest.fixture
def rows(spark):
    return lambda *records: frame(spark, WEATHER_DAILY, records)


@pytest.fixture
def table(warehouse, rows):
    table = warehouse.table(WEATHER_DAILY)
    table.seed(rows(*STORED_ROWS))
    return table


def scores(table: Table) -> list[float]:
    return sorted(values(table.read(), "weather_marketing_score"))


def local_path(folder: Folder) -> Path:
    return Path(str(folder).removeprefix("file:"))


def test_append_preserves_existing_rows_and_read_loads_returns_only_new_rows(
    table, rows
):
    appended_df = table.read_loads(
        table.append(rows(STORED_ROWS[1], weather("Cove", days_ago(9), 4)))
    )
    assert sorted(values(appended_df, "weather_marketing_score")) == [2, 4]
    assert scores(table) == [1, 2, 2, 3, 3, 4]
    assert table.read_loads(table.append(rows())).isEmpty()


def test_null_in_required_column_fails_entire_write(table, rows):
    with pytest.raises(Exception, match="weather_daily.temp_mean_c is required"):
        table.overwrite(rows(weather("Cove"), weather(temp_mean_c=None)))
    assert scores(table) == [1, 2, 3, 3]


def test_overwrite_replaces_only_partitions_present_in_input(table, rows):
    table.overwrite(rows())
    assert scores(table) == [1, 2, 3, 3]
    table.overwrite(rows(weather("Arden", DAY, 9)))
    assert scores(table) == [1, 9]


def test_merge_preserves_unmatched_keys_and_unaffected_partition_files(table, rows):
    original_file = (
        table.read([days_ago(1)]).selectExpr("input_file_name() AS path").first()
    )
    for _ in range(2):
        assert table.merge(rows(weather("Arden", DAY, 9)), CITY_DAY_KEY) == [DAY]
        assert scores(table) == [1, 3, 3, 9]
    assert (
        table.read([days_ago(1)]).selectExpr("input_file_name() AS path").first()
        == original_file
    )
    assert not list(local_path(table.work).glob("stage_*"))


def test_merge_interrupted_after_partition_drop_recovers_without_data_loss(
    warehouse, table, rows, tmp_path
):
    no_success_markers = settings(
        table.spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    )
    with no_success_markers, stopping(Table, "overwrite"), pytest.raises(
        SimulatedCrash
    ):
        table.merge(rows(weather("Arden", DAY, 9)), CITY_DAY_KEY)
    (local_path(table.folder) / f"date={DAY}").rename(tmp_path / "lost")

    assert scores(warehouse.table(WEATHER_DAILY)) == [1, 3, 3, 9]
    table.merge(rows(weather("Arden", DAY, 7)), CITY_DAY_KEY)
    assert scores(warehouse.table(WEATHER_DAILY)) == [1, 3, 3, 7]


def test_recovering_interrupted_merge_does_not_revert_later_merge(
    warehouse, table, rows
):
    with stopping(Table, "overwrite"), pytest.raises(SimulatedCrash):
        table.merge(rows(weather("Arden", DAY, 9)), CITY_DAY_KEY)
    table.merge(rows(weather("Brook", DAY, 7)), CITY_DAY_KEY)
    assert scores(warehouse.table(WEATHER_DAILY)) == [1, 7, 9]


def test_seed_runs_only_once_unless_interrupted(warehouse, rows):
    table = warehouse.table(WEATHER_DAILY)
    with stopping(Table, "stage", afterwards=True), pytest.raises(SimulatedCrash):
        table.seed(rows(STORED_ROWS[1]))
    table.seed(rows(*STORED_ROWS))
    table.seed(rows(weather("Cove")))
    assert scores(table) == [1, 2, 3, 3]


def test_seed_preserves_previously_appended_rows(warehouse, rows):
    table = warehouse.table(WEATHER_DAILY)
    table.append(rows(weather("Cove", DAY, 4)))
    table.seed(rows(*STORED_ROWS))
    assert scores(table) == [1, 2, 3, 3, 4]


def test_adopt_avoids_shuffle_and_preserves_nulls_and_duplicates(
    spark, data_dir, warehouse
):
    land_file(
        data_dir,
        CAMPAIGN_DAILY,
        [make_campaign(), make_campaign(day=days_ago(1), city=None, spend=None)] * 2,
    )
    land_file(
        data_dir,
        CAMPAIGN_DAILY,
        [make_campaign(day=days_ago(n), city="") for n in range(MAX_OPEN_FILES)],
    )
    with written_frames(spark) as written_dfs:
        table = warehouse.adopt(data_dir, CAMPAIGN_DAILY)
    assert sorted_values(table.read()) == sorted_values(
        read_table(spark, data_dir, CAMPAIGN_DAILY)
    )

    (copied_df,), max_writers_key = (
        written_dfs,
        "spark.sql.maxConcurrentOutputFileWriters",
    )
    assert "Exchange" not in get_physical_plan(copied_df)
    assert int(copied_df.sparkSession.conf.get(max_writers_key)) > MAX_OPEN_FILES
    assert spark.conf.get(max_writers_key, None) is None


def test_adopt_writes_one_file_per_partition_when_source_files_span_many_dates(
    data_dir, warehouse
):
    campaign_rows = [make_campaign(day=days_ago(n)) for n in range(MAX_OPEN_FILES + 1)]
    for _ in range(3):
        land_file(data_dir, CAMPAIGN_DAILY, campaign_rows)
    stored_df = warehouse.adopt(data_dir, CAMPAIGN_DAILY).read()
    assert (stored_df.count(), len(stored_df.inputFiles())) == (
        3 * len(campaign_rows),
        len(campaign_rows),
    )


@pytest.mark.parametrize("key", ["campaign_id", "date"])
def test_adopt_rejects_entire_load_on_null_key(data_dir, warehouse, key):
    land_file(data_dir, CAMPAIGN_DAILY, [make_campaign(), make_campaign(**{key: None})])
    with pytest.raises(Exception, match=f"campaign_daily.{key} is required"):
        warehouse.adopt(data_dir, CAMPAIGN_DAILY)
    assert warehouse.table(CAMPAIGN_DAILY).read().isEmpty()


def test_adopt_creates_empty_table_from_empty_source(data_dir, warehouse):
    assert not warehouse.adopt(data_dir, CAMPAIGN_DAILY).has_files()


def test_adopt_from_own_location_does_not_duplicate_rows(warehouse, rows):
    warehouse.table(WEATHER_DAILY).append(rows(*STORED_ROWS))
    assert scores(warehouse.adopt(warehouse.location, WEATHER_DAILY)) == [1, 2, 3, 3]


@pytest.mark.parametrize(
    ("owner", "step", "call", "loaded"),
    [
        (Folder, "touch", 1, False),
        (Table, "take_in", 1, True),
        (Table, "take_in", 2, True),
    ],
)
def test_commit_is_atomic_across_tables(
    spark, warehouse, rows, owner, step, call, loaded
):
    campaigns_df = frame(spark, CAMPAIGN_DAILY, [make_campaign()])
    dfs_by_spec = {WEATHER_DAILY: rows(weather()), CAMPAIGN_DAILY: campaigns_df}
    appends = {warehouse.table(spec): df for spec, df in dfs_by_spec.items()}
    with stopping(owner, step, call=call), pytest.raises(SimulatedCrash):
        warehouse.commit(appends)
    assert [warehouse.table(spec).read().count() for spec in [*dfs_by_spec] * 2] == [
        loaded
    ] * 4


def test_clear_empties_partitions_and_replace_overwrites_entire_table(table, rows):
    table.clear([DAY])
    assert scores(table) == [1]
    table.replace(rows(weather("Cove", days_ago(9), 4)))
    assert scores(table) == [4]


def test_warehouse_location_is_readable_from_new_database_and_as_data_dir(
    spark, warehouse, table
):
    reopened = Warehouse(spark, warehouse.location, f"{warehouse.database}_again")
    assert scores(reopened.table(WEATHER_DAILY)) == [1, 2, 3, 3]
    assert (
        read_table(spark, warehouse.location, WEATHER_DAILY)
        .exceptAll(table.read())
        .isEmpty()
    )


def test_rejects_unpartitioned_table_directory(spark, data_dir, warehouse):
    with pytest.raises(ValueError, match="another layout"):
        Warehouse(spark, data_dir, f"{warehouse.database}_raw").table(WEATHER_DAILY)


def test_rejects_existing_table_not_created_by_library(warehouse, rows, tmp_path):
    writer = (
        rows(*STORED_ROWS)
        .write.partitionBy("date")
        .option("path", str(tmp_path / "foreign"))
    )
    writer.saveAsTable(f"{warehouse.database}.weather_daily")
    with pytest.raises(ValueError, match="wasn't created by this library"):
        warehouse.table(WEATHER_DAILY)


def test_rejects_conflicting_database_location_and_invalid_name(
    spark, warehouse, table, tmp_path
):
    with pytest.raises(ValueError, match="already lies in"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.database)
    with pytest.raises(ValueError, match="Not a database name"):
        Warehouse(spark, str(tmp_path), "a; DROP DATABASE b")


def test_view_reflects_last_successful_publish(spark, warehouse):
    def build_totals(brand: str):
        return with_cost_per_conversion(
            frame(spark, CAMPAIGN_DAILY, [make_campaign(brand=brand)])
        )

    warehouse.publish("totals", build_totals("Old"))
    warehouse.publish("totals", build_totals("New"), NIGHT)
    with pytest.raises(Exception, match="broken"):
        warehouse.publish(
            "totals", build_totals("Newer").filter("raise_error('broken') IS NULL")
        )

    view_df = spark.table(f"{warehouse.database}.totals")
    assert values(view_df, "brand", "refreshed_at") == [("New", NIGHT)]
    assert view_df.schema["cost_per_conversion"].metadata["derived"] is True
