"""Tests for table and run audits, with hand-computed results for ties, nulls and date boundaries."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support.tables import (
    DAY,
    NIGHT,
    days_ago,
    make_campaign,
    make_sync_check,
    location,
    make_reading,
    make_response,
    make_run,
    update,
    weather,
)


def test_inflation_audit_distinguishes_duplicates_from_conflicts(worked):
    rain_values = {"total_precipitation_mm": 2.1, "is_rainy_day": True}
    rows = [
        *[weather(**rain_values)] * 3,
        weather(day=days_ago(1), pipeline_run_date=days_ago(1), **rain_values),
    ]
    rows.append(weather(day=days_ago(1)))
    assert worked("append_inflation_audit", weather_daily=rows) == [
        ("Arden", 5, 2, 3, 1, 8.4, 2.1, 4, 1)
    ]


def test_each_provisional_version_is_compared_with_final_version(worked):
    rows = [
        weather(
            day=days_ago(1), score=4, pipeline_run_date=days_ago(2), is_rainy_day=True
        ),
        *(
            weather(day=days_ago(1), temp_mean_c=t, pipeline_run_date=days_ago(1))
            for t in (1.0, 21.5)
        ),
        weather(day=days_ago(1)),
        weather("Brook"),
    ]
    assert worked("provisional_day_revisions", weather_daily=rows) == [
        ("Arden", -1, 1, 0, 6, 1, 0),
        ("Arden", 0, 1, 1.5, 0, 0, 0),
    ]


def test_complete_day_requires_all_variables_for_every_hour(worked):
    other_variables = {
        "precipitation": 0.0,
        "windspeed_10m": 1.0,
        "relativehumidity_2m": 50.0,
    }
    rows = [
        make_reading(f"{days_ago(1)} {hour:02}:00:00", **other_variables)
        for hour in range(24)
    ]
    rows += [
        make_reading(),
        make_reading(received_at=NIGHT + timedelta(1)),
        make_reading(f"{DAY}T24:00"),
    ]
    rows += [
        make_reading(f"{DAY}T13:00", temperature_2m=None),
        make_reading(str(DAY)),
        make_reading(None),
    ]
    assert worked("hourly_completeness", hourly_readings=rows) == [
        ("Arden", days_ago(1), 24, 1, 24, 24, 24, 24, 24, True),
        ("Arden", DAY, 3, 2, 2, 1, 0, 0, 0, False),
    ]


def test_stored_signals_are_validated_at_thresholds(worked):
    rows = [
        weather(score=8, total_precipitation_mm=2.0),
        weather(score=9, temp_mean_c=25.0, pipeline_run_date=days_ago(3)),
        weather(score=9, total_precipitation_mm=2.01, pipeline_run_date=days_ago(2)),
    ]
    assert worked("stored_signal_audit", weather_daily=rows) == [
        ("Arden", 3, 1, 1, 1, 1.01, days_ago(2))
    ]


@pytest.mark.parametrize(
    ("run_dates", "expected"),
    [
        ([], (None, None, True)),
        ([DAY, days_ago(3)], (DAY, 1, True)),
        ([days_ago(-1)], (days_ago(-1), 0, False)),
    ],
)
def test_table_is_stale_unless_loaded_today(worked, run_dates, expected):
    rows = [
        weather(day=days_ago(-5), pipeline_run_date=run_date) for run_date in run_dates
    ]
    assert worked("table_staleness_check", weather_daily=rows) == [expected]


def test_city_staleness_assigns_first_matching_status(worked):
    rows = [
        weather("Arden", days_ago(4)),
        weather("Arden", days_ago(2), pipeline_run_date=days_ago(2)),
    ]
    rows += [weather(city, pipeline_run_date=days_ago(1)) for city in ("Brook", "Dale")]
    cities = [location(city) for city in ("Arden", "Brook", "Cove")]
    assert worked("city_staleness", weather_daily=rows, locations=cities) == [
        ("Arden", DAY, days_ago(2), 0, "fresh"),
        ("Brook", days_ago(1), DAY, 1, "stale"),
        ("Cove", None, None, None, "never_loaded"),
        ("Dale", days_ago(1), DAY, 1, "retired"),
    ]


def test_missing_ranges_include_leading_and_trailing_gaps(worked):
    start_date = date(2026, 3, 1)
    stored_dates = [
        start_date - timedelta(9),
        start_date + timedelta(1),
        days_ago(2),
        days_ago(2),
        days_ago(1),
        days_ago(-3),
    ]
    tables = {
        "weather_daily": [weather("Cove"), *(weather(day=day) for day in stored_dates)],
        "locations": [location("Arden"), location("Brook")],
    }
    assert worked(
        "missing_day_ranges", "city start_date end_date missing_days", **tables
    ) == [
        ("Arden", start_date, start_date, 1),
        ("Arden", date(2026, 3, 3), days_ago(3), 117),
        ("Arden", DAY, DAY, 1),
        ("Brook", start_date, DAY, 122),
    ]


def test_unknown_cities_preserves_positions_and_duplicates(worked):
    runs = [
        make_run(1, cities=" Arden\t,arden, arden,"),
        make_run(2, cities=""),
        make_run(3),
    ]
    assert worked("unknown_cities", ingest_runs=runs, locations=[location()]) == [
        (1, 2, "arden"),
        (1, 3, "arden"),
        (1, 4, ""),
    ]


def test_run_alerts_only_when_over_thirty_minutes_or_without_records(worked):
    deadline = NIGHT + timedelta(minutes=30)
    tables = {
        "locations": [location("Arden"), location("Brook")],
        "ingest_runs": [
            make_run(1),
            make_run(2, dry_run=True),
            make_run(3, lookback_days=0),
            make_run(4, cities="X"),
        ],
        "weather_responses": [
            make_response(1, fetched_at=deadline),
            make_response(2, run_id=2, fetched_at=deadline + timedelta(microseconds=1)),
            make_response(3, run_id=3),
        ],
    }
    assert worked(
        "run_outcomes", "run_id selected delivered outcome alert", **tables
    ) == [
        (1, 2, 1, "success", False),
        (2, 2, 1, "dry_run", True),
        (3, 2, 0, "no_records", True),
        (4, 0, 0, "no_cities", True),
    ]


def test_restatement_baseline_includes_stored_duplicates(worked):
    stored_rows = [
        *[make_campaign(day=days_ago(2))] * 2,
        make_campaign(day=days_ago(1), conversions=None),
        make_campaign(),
    ]
    updates = [
        update(1, day=days_ago(2)),
        update(2, day=days_ago(1), conversions=0),
        update(3, day=days_ago(-1)),
    ]
    updates += [update(4, conversions=99), update(5)]
    tables = {"campaign_daily": stored_rows, "campaign_updates": updates}
    assert worked("campaign_restatement_audit", **tables) == [
        ("Acme", "search", 1, 2, 1, -100, -10, days_ago(2))
    ]


def test_repeat_audit_counts_only_exact_duplicates(worked):
    rows = [*[make_campaign(city=None)] * 3, make_campaign(city=None, clicks=7)]
    assert worked("campaign_repeat_audit", campaign_daily=rows) == [
        ("Acme", "search", 4, 2, 200, 20, 100)
    ]


def test_gap_of_exactly_24_hours_is_not_a_freshness_breach(worked):
    checks = [
        make_sync_check(n, hours) for n, hours in enumerate((-69.5, -44, -44, -20, 8))
    ]
    checks.append(make_sync_check(9, 0, False, channel="email"))
    assert worked("freshness_breaches", sync_status=checks) == [
        ("Acme", "email", 0, 0, None, None),
        ("Acme", "search", 3, 2, 1.5 + 3, 3),
    ]
