"""Tests for the CLI and Spark session helpers."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from skylift.cli import build_parser, main
from skylift.clock import local_now
from skylift.registry import all_jobs
from skylift.schemas import STAGED_RECORDS, WEATHER_DAILY
from skylift.session import (
    TUNING_SETTINGS,
    build_session,
    run_concurrently,
    get_checkpoint_dir,
)
from tests.support.compare import values
from tests.support.plans import settings
from tests.support.tables import land_file, staged, weather


def test_every_job_is_listed_in_help_and_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    help_text = build_parser().format_help()
    assert not [
        name
        for name in all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ]


def test_date_defaults_use_system_clock():
    date_before = local_now().date()
    args = build_parser().parse_args(
        ["dashboard_channel_view", "--data-dir", "anywhere"]
    )
    assert date_before <= args.now.date() <= local_now().date()
    assert (args.now.date() - args.as_of).days == 1


def test_options_are_passed_to_job(spark, data_dir, tmp_path):
    land_file(data_dir, WEATHER_DAILY, [weather(temp_mean_c=30.0)])
    output_path = str(tmp_path / "out")
    options = [
        "--data-dir",
        data_dir,
        "--points-per-degree",
        "2",
        "--output",
        output_path,
    ]
    assert main(["rescore_what_if", *options]) == 0
    assert values(spark.read.parquet(output_path), "new_score") == [6.0]


def test_report_reads_output_of_load_job(data_dir, warehouse, capsys):
    land_file(data_dir, STAGED_RECORDS, [staged(1, weather("Brook"))])
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--database",
        warehouse.database,
    ]
    assert main(["upsert_daily_weather", "--data-dir", data_dir, *warehouse_args]) == 0
    capsys.readouterr()
    main(
        [
            "weekly_weather_summary",
            "--data-dir",
            warehouse.location,
            "--today",
            "2026-07-01",
        ]
    )
    assert "Brook" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_run_without_cities_exits_with_error(data_dir):
    assert (
        main(
            [
                "live_weather_ingest",
                "--data-dir",
                data_dir,
                "--cities",
                "X",
                "--dry-run",
            ]
        )
        == 1
    )


def test_tuning_defaults_apply_unless_overridden_by_user(spark):
    conf_key = "spark.sql.adaptive.skewJoin.skewedPartitionFactor"
    assert spark.conf.get(conf_key) == TUNING_SETTINGS[conf_key]
    with settings(spark, {conf_key: "9"}):
        assert build_session().conf.get(conf_key) == "9"


def test_cluster_requires_explicit_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_dir(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
