"""Test hourly-to-daily aggregation and the four reports against ten days of hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from skylift.functions import literal, named
from skylift.operators.daily import aggregate_daily_totals, build_daily_scores
from skylift.plans.weather import reports
from skylift.schemas import DAILY_SIGNALS, HOURLY_READINGS, HOURLY_VARIABLES
from skylift.session import materialize
from tests.support.compare import records, values
from tests.support.tables import frame, make_reading

# Hourly temperature, precipitation, wind speed and humidity, keyed by day in May.
HOURS = {
    1: ([22, 24], [0, 0], [10, 20], [50, 60]),
    2: ([14.99], [2], [20], [40]),
    3: ([15, 15], [1, 1.01], [30, 10], [40, 41]),
    4: ([25, None], [None, None], [None, None], [None, None]),
    5: ([32], [12], [25], [80]),
    6: ([45], [6], [60], [10]),
    7: ([None], [3], [10], [50]),
    8: ([-2, 0], [0, 0], [5, 5], [70, 70]),
    9: ([23.75], [0], [0], [50]),
    10: ([10, 10.25], [0, 0], [0, 0], [1, 2]),
}
TODAY = date(2026, 5, 10)


@pytest.fixture(scope="module")
def days(spark):
    rows = [
        make_reading(
            f"2026-05-{day:02}T00:00",
            **dict(zip(HOURLY_VARIABLES, hourly_values, strict=True)),
        )
        for day, series in HOURS.items()
        for hourly_values in zip(*series, strict=True)
    ]
    scored_df = build_daily_scores(
        aggregate_daily_totals(frame(spark, HOURLY_READINGS, rows), ["city"])
    )
    return materialize(scored_df.select("*", *named(pipeline_run_date=literal(TODAY))))


def test_daily_records(days):
    measures = (
        "temp_mean_c",
        "total_precipitation_mm",
        "max_windspeed_kmh",
        "mean_humidity_pct",
    )
    assert values(days.orderBy("date"), *measures, *DAILY_SIGNALS) == [
        (23.0, 0.0, 20.0, 55.0, "Mild", False, 10.0),
        (14.99, 2.0, 20.0, 40.0, "Cold", False, 4.0),
        (15.0, 2.01, 30.0, 40.5, "Mild", True, 3.49),
        (25.0, 0.0, 0.0, 0.0, "Warm", False, 9.0),
        (32.0, 12.0, 25.0, 80.0, "Hot", True, 0.25),
        (45.0, 6.0, 60.0, 10.0, "Hot", True, 0.0),
        (-1.0, 0.0, 5.0, 70.0, "Cold", False, 0.0),
        (23.75, 0.0, 0.0, 50.0, "Mild", False, 9.62),
        (10.12, 0.0, 0.0, 1.5, "Cold", False, 3.56),
    ]


def test_weekly_summary_covers_eight_dates_and_breaks_ties_by_name(days):
    (summary,) = records(reports.summarize_week(days, TODAY))
    expected = ["Arden", date(2026, 5, 3), TODAY, 21.4, 45, 20, 3, 3.7, "Cold"]
    assert list(summary.values()) == expected


@pytest.mark.parametrize(
    ("last_day", "best", "worst"),
    [(10, [1, 9, 4], [5, 6, 8]), (4, [1, 4, 2], [3]), (2, [1, 2], [])],
)
def test_best_label_takes_precedence_over_worst(days, last_day, best, worst):
    extremes_df = reports.find_extreme_days(days.filter(f"day(date) <= {last_day}"))
    expected = [*(("Best", day) for day in best), *(("Worst", day) for day in worst)]
    assert [
        (day_type, day.day) for day_type, day in values(extremes_df, "day_type", "date")
    ] == expected


def test_rainy_and_dry_days(days):
    assert [
        list(row.values())[1:]
        for row in records(reports.compare_rainy_and_dry_days(days))
    ] == [
        [False, 6, 16.0, 0.3, 6.03],
        [True, 3, 30.7, 6.7, 1.25],
    ]


@pytest.mark.usefixtures("like_large_data")
def test_rolling_score_window_spans_missing_day(days):
    rolling_scores = values(reports.compute_score_trend(days), "rolling_3d_avg_score")
    assert rolling_scores == [10.0, 7.0, 5.83, 5.5, 4.25, 3.08, 0.08, 3.21, 4.39]


@pytest.mark.usefixtures("like_large_data")
@pytest.mark.parametrize(
    ("report", "order"),
    [
        (
            reports.weekly_weather_summary,
            lambda r: (-r["avg_marketing_score"], r["city"]),
        ),
        (
            reports.best_worst_days,
            lambda r: (r["city"], r["day_type"], -r["weather_marketing_score"]),
        ),
        (reports.rainy_day_impact, lambda r: (r["city"], r["is_rainy_day"])),
        (reports.rolling_score_trend, lambda r: (r["city"], r["date"])),
    ],
)
def test_report_rows_are_sorted(spark, awkward_dir, report, order):
    sort_keys = [order(row) for row in records(report(spark, awkward_dir))]
    assert sort_keys == sorted(sort_keys)
