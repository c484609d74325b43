"""Tests for the weather impact jobs, with hand-computed results for ties, nulls and date bounds."""

from __future__ import annotations

from decimal import Decimal

from tests.support.tables import DAY, days_ago, make_campaign, location, weather


def make_rainy_weather(*args: object, **overrides: object) -> dict:
    return weather(*args, is_rainy_day=True, **overrides)


def test_campaign_rows_join_latest_weather_on_exact_city_match(worked):
    weather_rows = [
        weather(score=9, pipeline_run_date=days_ago(1)),
        weather(score=3),
        weather(score=4),
    ]
    cities = ["Arden", "Arden", "arden", None]
    rows = [
        *(make_campaign(city=city) for city in cities),
        make_campaign(day=days_ago(1)),
    ]
    columns = "city date weather_marketing_score"
    assert worked(
        "weather_campaign_join",
        columns,
        weather_daily=weather_rows,
        campaign_daily=rows,
    ) == [
        ("Arden", days_ago(1), None),
        ("Arden", DAY, 4),
        ("Arden", DAY, 4),
        ("arden", DAY, None),
        (None, DAY, None),
    ]


def test_correlation_requires_two_observations_and_nonzero_variance(worked):
    weather_rows = [weather(day=days_ago(n), score=n) for n in range(3)]
    counts = {
        "falls": [5, 3, 1],
        "flat": [2, 2, 2],
        "lone": [4, None],
        "mixed": [1, 3, 2],
    }
    rows = [
        make_campaign(c, days_ago(n), conversions=x)
        for c in counts
        for n, x in enumerate(counts[c])
    ]
    rows.append(make_campaign("nowhere", city=None))
    job_name = "weather_performance_correlation"
    columns = "channel observations correlation"
    assert worked(
        job_name, columns, weather_daily=weather_rows, campaign_daily=rows
    ) == [
        ("falls", 3, -1),
        ("flat", 3, None),
        ("lone", 1, None),
        ("mixed", 3, 0.5),
        ("nowhere", 0, None),
    ]


def test_lift_skips_null_metrics_and_requires_rainy_and_dry_days(worked):
    rows = [
        *[make_campaign(conversions=5)] * 2,
        make_campaign(clicks=None),
        make_campaign(day=days_ago(1), conversions=20),
        make_campaign("social", days_ago(1)),
    ]
    weather_rows = [make_rainy_weather(), weather(day=days_ago(1))]
    columns = "channel rainy_clicks rainy_rate dry_rate rate_ratio"
    assert worked(
        "rain_performance_lift",
        columns,
        weather_daily=weather_rows,
        campaign_daily=rows,
    ) == [
        ("search", 200, 0.05, 0.2, 0.25),
        ("social", 0, None, 0.1, None),
    ]


def test_rows_without_weather_are_grouped_into_unknown_segment(worked):
    rows = [
        *[make_campaign(spend="0.25", conversions=10)] * 3,
        make_campaign(city=None, spend=None, conversions=10),
        make_campaign(day=days_ago(1), spend=None, conversions=None),
    ]
    job_name = "temperature_segment_performance"
    columns = "segment market_days cost_per_conversion conversion_share"
    assert worked(
        job_name, columns, weather_daily=[weather()], campaign_daily=rows
    ) == [
        ("Mild", 1, Decimal("0.03"), 0.75),
        ("Unknown", 2, None, 0.25),
    ]


def test_market_day_distinct_count_handles_duplicates_and_nulls(worked):
    next_month = days_ago(-1)
    weather_rows = [
        weather(feels_like_category="Cold", pipeline_run_date=days_ago(1)),
        *[weather()] * 2,
        weather(day=next_month),
        weather(day=days_ago(365), feels_like_category="Hot"),
        weather(day=days_ago(2), feels_like_category=None),
        weather(day=None),
        weather(None),
        weather("Brook"),
    ]
    market_days = [
        ("Arden", day)
        for day in (DAY, next_month, days_ago(365), days_ago(1), days_ago(2), None)
    ]
    market_days += [("Brook", DAY), ("arden", DAY), (None, DAY), (None, None)]
    rows = [
        make_campaign(city=city, day=day, campaign_id=n)
        for city, day in market_days
        for n in (1, 1, 2)
    ]
    rows.append(make_campaign(brand=None, campaign_id=None))
    job_name = "temperature_segment_performance"
    columns = "brand segment market_days conversions"
    assert set(
        worked(job_name, columns, weather_daily=weather_rows, campaign_daily=rows)
    ) == {
        ("Acme", "Hot", 1, 30),
        ("Acme", "Mild", 3, 90),
        ("Acme", "Unknown", 6, 180),
        (None, "Mild", 1, 10),
    }


def test_best_day_ranking_breaks_ties_by_earliest_date(worked):
    city_offsets = [("Arden", n) for n in range(7)] + [("Brook", n) for n in range(4)]
    weather_rows = [weather(city, days_ago(n), 5) for city, n in city_offsets]
    rows = [
        make_campaign(day=days_ago(n), city=city, conversions=n)
        for city, n in [*city_offsets, ("Brook", 9)]
    ]
    job_name = "best_worst_day_performance"
    columns = "city day_type day_count conversions"
    assert worked(
        job_name, columns, weather_daily=weather_rows, campaign_daily=rows
    ) == [
        ("Arden", "Best", 3, 6 + 5 + 4),
        ("Arden", "Other", 1, 3),
        ("Arden", "Worst", 3, 2 + 1 + 0),
        ("Brook", "Best", 3, 3 + 2 + 1),
        ("Brook", "Worst", 1, 0),
    ]


def test_market_dip_requires_drop_of_more_than_one_percent(worked):
    current_conversions = {"Arden": 98, "Brook": 99, "Cove": None, "Dale": 0}
    rows = [
        make_campaign(day=days_ago(6), city=city, conversions=count)
        for city, count in current_conversions.items()
    ]
    rows += [
        make_campaign(day=days_ago(n), city=city, conversions=100)
        for city in current_conversions
        for n in (13, 14)
    ]
    weather_rows = [
        weather(day=days_ago(n), score=score)
        for n, score in ((0, 0.15), (7, 0.1), (8, 0.2))
    ]
    columns = "city change_pct avg_score weather_worse"
    assert worked(
        "market_dips_with_weather",
        columns,
        weather_daily=weather_rows,
        campaign_daily=rows,
    ) == [
        ("Arden", -2, 0.15, False),
        ("Dale", -100, None, None),
    ]


def test_focus_weather_baseline_averages_over_rows_not_weeks(worked):
    rows = [make_campaign(day=days_ago(n)) for n in (0, 7, 7, 7, 34, 35)]
    weather_rows = [
        weather(score=8),
        make_rainy_weather("Arden", days_ago(7), 2),
        *(weather(day=days_ago(n)) for n in (34, 35)),
    ]
    columns = "deviation avg_score rainy_share baseline_avg_score baseline_rainy_share"
    assert worked(
        "focus_weather_context",
        columns,
        weather_daily=weather_rows,
        campaign_daily=rows,
    ) == [(-0.5, 8, 0, 4, 0.75)]


def test_lag_is_measured_in_calendar_days(worked):
    weather_rows = [
        weather(day=days_ago(2), score=1),
        weather(day=days_ago(3), score=9),
    ]
    rows = [
        make_campaign(conversions=5),
        make_campaign(day=days_ago(1)),
        make_campaign(day=days_ago(2), clicks=0),
    ]
    columns = "measure lag_days observations correlation"
    correlations = worked(
        "lagged_weather_correlation",
        columns,
        weather_daily=weather_rows,
        campaign_daily=rows,
    )
    assert [row[1:] for row in correlations[:3]] == [
        (1, 1, None),
        (2, 2, None),
        (3, 1, None),
    ]
    assert [row[1:] for row in correlations[6:]] == [
        (1, 1, None),
        (2, 2, 1),
        (3, 1, None),
    ]


def test_match_coverage_assigns_one_reason_per_row(worked):
    cities = [None, "Arden", "Arden", "Brook", "arden", " ARDEN ", "arden", "Cove"]
    tables = {
        "campaign_daily": [make_campaign(city=city) for city in cities],
        "weather_daily": [weather()] * 2,
        "locations": [location("Arden"), location("ArDen"), location("Brook")],
    }
    assert worked("weather_match_coverage", "reason cities row_share", **tables) == [
        ("matched", 1, 0.25),
        ("missing_day", 1, 0.125),
        ("misspelled_city", 2, 0.375),
        ("no_city", 0, 0.125),
        ("unknown_city", 1, 0.125),
    ]


def test_city_name_repair_is_suggested_only_for_unique_match(worked):
    tables = {
        "campaign_daily": [
            make_campaign(city=c) for c in ("Arden", "arden", "brook ", "Cove", None)
        ],
        "locations": [location("Arden"), location("ARDEN"), location("Brook")],
    }
    assert worked("city_name_repairs", "city configured_city candidates", **tables) == [
        ("arden", None, 2),
        ("brook ", "Brook", 1),
    ]
