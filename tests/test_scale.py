"""Tests for query plan properties that only matter on large or skewed data."""

from __future__ import annotations

import inspect
import re
from random import Random

import pytest

from skylift.functions import named
from skylift.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, join_lookup
from skylift.operators.local_weather import with_weather
from skylift.operators.slices import (
    range_partition_into_slices,
    with_lookback_rows,
    with_next_marked_row,
    with_global_position,
    with_slice,
)
from skylift.plans.impact.comparisons import aggregate_by_temperature
from skylift.plans.weather.reports import summarize_week
from skylift.registry import all_jobs
from skylift.schemas import WEATHER_DAILY, WEATHER_RESPONSES
from skylift.session import TUNING_SETTINGS, materialize
from skylift.sources.responses import aggregate_response_days
from skylift.sources.tables import (
    read_campaigns_and_weather,
    read_table,
    repartition_if_small,
)
from tests.support.compare import records, sorted_values, values
from tests.support.plans import (
    UNSCALABLE_OPERATORS,
    get_executed_plan,
    get_physical_plan,
    settings,
    measure_shuffle_bytes,
)
from tests.support.tables import DAY, days_ago, frame, weather

pytestmark = pytest.mark.usefixtures("like_large_data")

READ_ONLY_JOBS = [
    name
    for name, job in all_jobs().items()
    if "warehouse" not in inspect.signature(job).parameters
]

LOW_SKEW_THRESHOLD_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_cartesian_joins_and_row_wise_python_udfs(spark, awkward_dir, name):
    plan = get_physical_plan(all_jobs()[name](spark, awkward_dir))
    assert not UNSCALABLE_OPERATORS.search(plan)


def test_skew_join_applies_to_aggregated_lookup_table(spark):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 > 0, 0, id) AS key", "md5(string(id)) AS filler"
    )
    lookup_df = spark.range(1000).groupBy(*named(key="id % 500")).count()
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(lookup_df, "key", "left")
        )
        assert "skew=true" in get_executed_plan(
            join_lookup(skewed_df, lookup_df, ["key"])
        )
        assert "skew=true" in get_executed_plan(
            join_lookup(skewed_df, lookup_df, ["key"], "left_anti")
        )


def test_skewed_city_date_key_is_split_in_untuned_session(spark):
    untuned_spark = spark.newSession()
    for key in TUNING_SETTINGS:
        untuned_spark.conf.unset(key)
    untuned_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    weather_row = weather()
    skewed_df = untuned_spark.range(3_000_000, numPartitions=16).selectExpr(
        f"IF(id % 3 > 0, '{weather_row['city']}', string(id)) AS city",
        f"DATE '{weather_row['date']}' AS date",
        *(f"xxhash64(id, {i}) AS measure_{i}" for i in range(6)),
    )
    joined_df = with_weather(
        skewed_df, frame(untuned_spark, WEATHER_DAILY, [weather_row])
    )
    by_partition = joined_df.groupBy(*named(task="spark_partition_id()"))
    partition_stats = records(
        by_partition.agg(*named(size="count(*)", all_columns="max(hash(*))"))
    )
    assert sum(row["size"] for row in partition_stats) == 3_000_000
    assert max(row["size"] for row in partition_stats) < 1_500_000


def test_join_lookup_preserves_session_skew_settings(spark):
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        join_lookup(spark.range(9), spark.range(3), ["id"])
        assert {
            key: spark.conf.get(key) for key in LOW_SKEW_THRESHOLD_SETTINGS
        } == LOW_SKEW_THRESHOLD_SETTINGS


def test_broadcasts_only_within_row_count_threshold(spark):
    def get_join_plan(row_count: int) -> str:
        return get_physical_plan(
            join_lookup(
                spark.range(9), broadcast_if_small(spark.range(3), row_count), ["id"]
            )
        )

    assert "Broadcast" in get_join_plan(MAX_BROADCAST_ROWS)
    assert "Broadcast" not in get_join_plan(MAX_BROADCAST_ROWS + 1)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, warehouse):
    single_day_df = frame(
        spark, WEATHER_DAILY, [weather(lon=n) for n in range(8)]
    ).repartition(8, "lon")
    skewed_df = single_day_df.drop("lat").selectExpr(
        "*", "explode(sequence(1, 5000)) AS lat"
    )
    table = warehouse.table(WEATHER_DAILY)
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        table.append(skewed_df)
    assert len(table.read().inputFiles()) > 1


def test_weekly_summary_scans_once_with_partition_pruning(warehouse):
    plan = get_physical_plan(summarize_week(warehouse.table(WEATHER_DAILY).read(), DAY))
    assert plan.count("FileScan") == 1
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2026-06-23", plan)


@pytest.mark.parametrize(
    "name",
    [
        "focus_weather_context",
        "market_dips_with_weather",
        "score_trend_direction",
        "six_week_high",
    ],
)
def test_date_filters_are_pushed_down_to_every_scan(spark, awkward_dir, name):
    plan = get_physical_plan(all_jobs()[name](spark, awkward_dir))
    assert plan.count("GreaterThanOrEqual(date,") == plan.count("FileScan") > 0


@pytest.mark.parametrize(
    ("name", "limits"),
    [("best_worst_days", 2), ("fetch_outcomes", 1), ("weather_ingest_dry_run", 1)],
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name, limits):
    plan = get_physical_plan(all_jobs()[name](spark, awkward_dir))
    assert len(re.findall(r"WindowGroupLimit .*, Partial", plan)) == limits


def test_response_bodies_are_parsed_once_and_never_shuffled(spark, awkward_dir):
    responses_df = read_table(spark, awkward_dir, WEATHER_RESPONSES)
    plan = get_physical_plan(
        aggregate_response_days(responses_df, ["city"]).filter(
            "verdict = 'ok' AND date IS NOT NULL"
        )
    )
    assert plan.count("from_json") == plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("from_json")


def test_flatten_hourly_pushes_down_filter_and_avoids_sort(spark, awkward_dir):
    plan = get_physical_plan(all_jobs()["flatten_hourly"](spark, awkward_dir))
    assert "LessThan(http_status,400)" in plan
    assert "Sort" not in plan
    assert plan.count("Exchange") == 1


def test_weather_join_distributes_null_city_rows_across_partitions(spark):
    columns = "id AS campaign_id", "string(NULL) AS city", f"DATE '{DAY}' AS date"
    nationwide_df = spark.range(800).selectExpr(*columns)
    joined_df = with_weather(
        materialize(nationwide_df), frame(spark, WEATHER_DAILY, [weather()])
    )
    partition_sizes = values(
        joined_df.groupBy(*named(task="spark_partition_id()")).count(), "count"
    )
    assert sum(partition_sizes) == 800
    assert max(partition_sizes) < 200


def test_weather_join_by_month_matches_join_by_day(spark, awkward_dir):
    input_dfs = read_campaigns_and_weather(spark, awkward_dir)
    by_day_df = with_weather(*input_dfs)
    by_month_df = with_weather(*input_dfs, by_month=True)
    assert sorted(by_month_df.dtypes) == sorted(by_day_df.dtypes)
    assert sorted_values(by_month_df.select(*by_day_df.columns)) == sorted_values(
        by_day_df
    )
    with pytest.raises(ValueError, match="left join"):
        with_weather(*input_dfs, "inner", by_month=True)


def test_temperature_segments_shuffle_campaigns_once_and_split_skewed_city(spark):
    campaigns_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id div 30 AS campaign_id",
        "string(id div 600) AS brand",
        "'search' AS channel",
        "IF(id div 30 % 2 = 0, 'Arden', string(id div 30)) AS city",
        f"date_sub(DATE '{DAY}', int(id % 30)) AS date",
        "CAST(hash(id) / 100 AS DECIMAL(18, 2)) AS spend",
        *(
            f"hash(id, '{metric}') AS {metric}"
            for metric in ("impressions", "clicks", "conversions")
        ),
    )
    weather_df = frame(
        spark, WEATHER_DAILY, [weather(day=days_ago(n)) for n in range(30)]
    )
    baseline_bytes = measure_shuffle_bytes(
        spark, lambda: with_weather(campaigns_df, weather_df)
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: aggregate_by_temperature(campaigns_df, weather_df)
        )
        < 1.1 * baseline_bytes
    )
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        assert "skew=true" in get_executed_plan(
            aggregate_by_temperature(campaigns_df, weather_df)
        )


def test_only_small_scans_are_repartitioned(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert "Exchange" not in get_physical_plan(
        repartition_if_small(spark.range(99, numPartitions=parallelism), "id")
    )
    assert (
        repartition_if_small(
            spark.range(99, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_range_partitioning_distributes_skewed_key_across_slices(spark):
    skewed_df = spark.range(24_000, numPartitions=16).selectExpr(
        "IF(id % 3 > 0, 12000, id) AS key"
    )
    slice_sizes = values(
        range_partition_into_slices(skewed_df, ["key"]).groupBy("slice").count(),
        "count",
    )
    assert sum(slice_sizes) == 24_000
    assert max(slice_sizes) < 24_000 / 4


def test_with_slice_follows_key_order_and_distributes_skewed_key(spark, tmp_path):
    skewed_df = spark.range(24_000, numPartitions=16).selectExpr(
        "IF(id % 3 > 0, 12000, id) AS key"
    )
    skewed_df.write.parquet(str(tmp_path / "rows"))
    sliced_df = with_slice(
        spark.read.parquet(str(tmp_path / "rows")), ["key"], slices=8
    )
    slice_ids, keys = zip(*sorted(values(sliced_df, "slice", "key")))
    assert list(keys) == sorted(keys)
    assert max(map(slice_ids.count, range(8))) < 24_000 / 4


def test_rolling_trend_shuffles_table_once_without_materializing(spark, awkward_dir):
    plan = get_physical_plan(all_jobs()["rolling_score_trend"](spark, awkward_dir))
    full_table_plan, _, lookback_plan = plan.partition("Generate")
    assert full_table_plan.count("Exchange") == 1
    assert re.search(r"WindowGroupLimit .*, Partial", lookback_plan)
    assert "ExistingRDD" not in plan


@pytest.mark.parametrize("size", [1, 12, 200])
def test_sliced_windows_match_unsliced_windows(spark, size):
    rng = Random(size)
    input_rows = sorted(
        (rng.choice("aaabc"), n, rng.random() < 0.1) for n in range(size)
    )
    df = spark.createDataFrame(
        rng.sample(input_rows, size), "key string, n int, marked boolean"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        sliced_df = range_partition_into_slices(df, ["key", "n"])

    assert values(
        with_global_position(sliced_df).orderBy("key", "n"), "position"
    ) == list(range(size))

    window_expr = "collect_list(n) OVER (PARTITION BY slice, key ORDER BY ordinal ROWS 3 PRECEDING)"
    windowed_df = (
        with_lookback_rows(sliced_df, 3)
        .select("*", *named(recent=window_expr))
        .filter("NOT is_lead_in")
    )
    for row in records(windowed_df):
        running_values = [
            n for key, n, _ in input_rows if key == row["key"] and n <= row["n"]
        ]
        assert row["recent"] == running_values[-4:]

    next_marked_df = with_next_marked_row(sliced_df, ["key"], "marked", "n")
    for row in records(next_marked_df.select("key", "n", "next_mark.value")):
        marked_values = (
            n
            for key, n, marked in input_rows
            if marked and key == row["key"] and n >= row["n"]
        )
        assert row["value"] == next(marked_values, None)
