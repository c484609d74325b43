"""Test weather history reports against hand-computed results for ties, gaps and date boundaries."""

from __future__ import annotations

from tests.support.tables import DAY, days_ago, weather


def test_rank_days_breaks_ties_by_date_and_uses_latest_records(worked):
    rows = [
        weather(score=5),
        weather(day=days_ago(1), score=5),
        weather(day=days_ago(2), score=1),
    ]
    rows.append(weather(day=days_ago(2), score=9, pipeline_run_date=days_ago(2)))
    assert worked("rank_days", "date rank_best rank_worst", weather_daily=rows) == [
        (days_ago(2), 3, 1),
        (days_ago(1), 1, 3),
        (DAY, 2, 2),
    ]


def test_markets_with_the_same_rounded_score_share_a_rank(worked):
    scores = {
        "Arden": {-1: 0, 0: 5.0, 6: 5.01, 7: 1},
        "Brook": {3: 5.01, 14: 2},
        "Cove": {3: 4, 13: 9},
    }
    rows = [
        weather(city, days_ago(n), score)
        for city in scores
        for n, score in scores[city].items()
    ]
    columns = "weeks_ago city avg_marketing_score market_rank places_gained"
    assert worked("weekly_summary_history", columns, weather_daily=rows) == [
        (0, "Arden", 5.01, 1, 1),
        (0, "Brook", 5.01, 1, None),
        (0, "Cove", 4, 3, -2),
        (1, "Arden", 1, 2, None),
        (1, "Cove", 9, 1, None),
        (2, "Brook", 2, 1, None),
    ]


def test_slope_accounts_for_date_gaps_and_is_exactly_zero_for_flat_trend(worked):
    scores = {
        "Arden": {30: 9, 29: 1, 0: 3.9},
        "Brook": {2: 0.1, 1: 0.7, 0: 0.1},
        "Cove": {0: 5, -1: 9},
        "Dale": {4: 3, 0: 2},
    }
    rows = [
        weather(city, days_ago(n), score)
        for city in scores
        for n, score in scores[city].items()
    ]
    assert worked(
        "score_trend_direction", "city slope direction", weather_daily=rows
    ) == [
        ("Arden", 0.1, "improving"),
        ("Brook", 0, "steady"),
        ("Cove", None, None),
        ("Dale", -0.25, "worsening"),
    ]


def test_dry_or_missing_day_ends_rainy_spell(worked):
    rainy_fields = {
        "is_rainy_day": True,
        "total_precipitation_mm": 2.1,
        "pipeline_run_date": days_ago(1),
    }
    rows = [
        *(
            weather(day=days_ago(n), score=n, **rainy_fields)
            for n in (0, 2, 3, 3, 4, 5)
        ),
        weather(day=days_ago(4)),
    ]
    assert worked("rainy_spells", weather_daily=rows) == [
        ("Arden", days_ago(5), days_ago(5), 1, 2.1, 5),
        ("Arden", days_ago(3), days_ago(2), 2, 4.2, 2.5),
        ("Arden", DAY, DAY, 1, 2.1, 0),
    ]
