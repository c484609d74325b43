"""Edge cases of the dashboard rules, with hand-computed expected values."""

from __future__ import annotations

from datetime import date

from skylift.operators.channels import (
    select_focus_channels,
    weekly_totals,
    with_baseline,
)
from skylift.plans.dashboard import channels, focus, freshness, highs, periods
from skylift.schemas import CAMPAIGN_DAILY, DASHBOARD_REQUESTS, SYNC_STATUS
from tests.support.compare import values
from tests.support.tables import (
    DAY,
    NIGHT,
    days_ago,
    make_campaign,
    make_sync_check,
    frame,
    land_file,
)


def make_weekly_campaigns(
    channel: str, *conversions: int | None, **overrides: object
) -> list[dict]:
    """Build one campaign row per week, most recent week first."""
    return [
        make_campaign(channel, days_ago(7 * week), conversions=count, **overrides)
        for week, count in enumerate(conversions)
    ]


def test_baseline_skips_missing_weeks_without_extending_window(spark):
    campaigns = frame(
        spark,
        CAMPAIGN_DAILY,
        make_weekly_campaigns("search", 30, None, 10, None, 20, 1000),
    )
    latest = with_baseline(weekly_totals(campaigns, DAY)).filter("weeks_ago = 0")
    assert values(latest, "baseline_weeks", "baseline", "deviation") == [(2, 15.0, 1.0)]


def test_focus_selection_breaks_only_exact_ties_by_channel_name(spark):
    large_count = 10**16
    rows = [
        *make_weekly_campaigns("b", 4, 3, brand="Tied"),
        *make_weekly_campaigns("a", 2, 3, 3, 3, brand="Tied"),
        *make_weekly_campaigns("a", 1, large_count, brand="Close"),
        *make_weekly_campaigns("b", 1, large_count + 1, brand="Close"),
        *make_weekly_campaigns("a", 5, 0, brand="No baseline"),
    ]
    focus_channels = select_focus_channels(frame(spark, CAMPAIGN_DAILY, rows), DAY)
    assert dict(values(focus_channels, "brand", "channel")) == {
        "Tied": "a",
        "Close": "b",
    }


def test_equal_cost_is_flagged_as_high_despite_floating_point_error(spark):
    assert 0.3 / 3 < 0.1 / 1
    rows = [
        make_campaign(spend="0.30", conversions=3),
        make_campaign(spend="0.10", conversions=1, day=days_ago(35)),
    ]
    flagged = highs.flag_recent_highs(frame(spark, CAMPAIGN_DAILY, rows), DAY)
    assert values(flagged, "weeks_compared", "is_high") == [(1, True), (1, True)]


def test_channel_efficiency_compares_against_other_paid_channels(spark):
    rows = [
        *make_weekly_campaigns("a", 10),
        *make_weekly_campaigns("b", 10, spend="300"),
        *make_weekly_campaigns("mail", 50, spend=None),
    ]
    efficiency = channels.compute_channel_efficiency(
        frame(spark, CAMPAIGN_DAILY, rows), DAY
    ).orderBy("channel")
    assert values(efficiency, "rate_rank", "peer_cost", "cost_multiple") == [
        (2, 30.0, 3.0),
        (2, 10.0, 1 / 3),
        (1, 20.0, None),
    ]


def test_exactly_24_hours_is_fresh_and_disconnected_takes_precedence(spark):
    checks = [
        make_sync_check(1, -24, channel="fresh"),
        make_sync_check(2, -24.001, channel="stale"),
        make_sync_check(3, channel="disconnected"),
        make_sync_check(4, connected=False, channel="disconnected"),
    ]
    campaigns = frame(spark, CAMPAIGN_DAILY, [make_campaign("unknown")])
    statuses = freshness.compute_source_freshness(
        campaigns, frame(spark, SYNC_STATUS, checks), NIGHT
    )
    assert dict(values(statuses, "channel", "status")) == {
        name: name for name in freshness.STATUSES
    }


def test_period_totals_handle_extreme_bounds_and_ranges_without_data(spark):
    bounds = [
        (date.min, date.max),
        (days_ago(9), days_ago(1)),
        (days_ago(10), days_ago(10)),
        (days_ago(-1), date.max),
    ]
    requests = [
        dict(
            request_id=n,
            brand="Acme",
            range_tab="custom",
            custom_start=start,
            custom_end=end,
        )
        for n, (start, end) in enumerate(bounds)
    ]
    campaigns = frame(
        spark,
        CAMPAIGN_DAILY,
        [make_campaign(day=days_ago(10), spend=None), make_campaign()],
    )
    requested_periods = periods.with_period(frame(spark, DASHBOARD_REQUESTS, requests))
    totals = periods.compute_period_totals(requested_periods, campaigns).orderBy(
        "request_id"
    )
    assert values(totals, "request_id", "spend", "conversions") == [
        (0, 100, 20),
        (2, None, 10),
    ]
    assert totals.schema["cost_per_conversion"].metadata["derived"] is True


def test_dashboard_channels_and_focus_signal_are_published_as_views(
    spark, data_dir, warehouse
):
    land_file(
        data_dir,
        CAMPAIGN_DAILY,
        make_weekly_campaigns("search", 1, 12, 10)
        + make_weekly_campaigns("push", 1, 1, brand="Bolt"),
    )
    channels.dashboard_channel_view(
        spark, data_dir, as_of=days_ago(7), now=NIGHT, warehouse=warehouse
    )
    focus.focus_signal(spark, data_dir, as_of=days_ago(7), warehouse=warehouse)
    channel_view = spark.table(f"{warehouse.database}.dashboard_channels").filter(
        "brand = 'Acme'"
    )
    assert values(channel_view, "change_pct", "trend", "refreshed_at") == [
        (20.0, "up", NIGHT)
    ]
    assert channel_view.schema["cost_per_conversion"].metadata["derived"] is True
    focus_view = spark.table(f"{warehouse.database}.focus_signal")
    assert values(focus_view, "brand", "direction") == [("Acme", "over")]


def request(
    request_id: int, day: date = DAY, tab: str | None = None, **overrides: object
) -> dict:
    return {
        "request_id": request_id,
        "brand": "Acme",
        "viewed_on": day,
        "range_tab": tab,
        **overrides,
    }


def test_change_of_exactly_one_percent_is_flat(worked):
    rows = [
        make_campaign(
            day=days_ago(6), spend="101", impressions=1011, clicks=5, conversions=None
        ),
        make_campaign(day=days_ago(7), clicks=0),
        make_campaign(day=days_ago(14)),
    ]
    assert worked(
        "week_over_week_trend", "metric change_pct trend", campaign_daily=rows
    ) == [
        ("clicks", None, None),
        ("conversions", None, None),
        ("cost_per_conversion", None, None),
        ("impressions", 1.1, "up"),
        ("spend", 1, "flat"),
    ]


def test_backtest_compares_next_week_against_same_baseline(worked):
    rows = [
        *make_weekly_campaigns("search", 15, 20, 20, 10),
        *make_weekly_campaigns("search", None, 5, 10, brand="Bolt"),
    ]
    columns = "brand weeks_ago deviation next_deviation persisted"
    assert worked("focus_signal_backtest", columns, campaign_daily=rows) == [
        ("Acme", 1, round(1 / 3, 9), 0, False),
        ("Acme", 2, 1, 1, True),
        ("Bolt", 1, -0.5, None, None),
    ]


def test_cost_focus_signal_averages_weekly_costs_and_ignores_unpaid_channels(worked):
    rows = [
        *make_weekly_campaigns("search", 5, 10, 0, 20, None, 5, 1),
        *make_weekly_campaigns("social", 5, 10, 20),
    ]
    rows += make_weekly_campaigns("email", 1, 1000, spend=None)
    assert worked("cost_focus_signal", campaign_daily=rows) == [
        ("Acme", "search", 20, 7.5, round(5 / 3, 9), True)
    ]


def test_trailing_totals_are_null_for_empty_window_and_end_after_30_days(worked):
    rows = [
        make_campaign(day=days_ago(40), conversions=1),
        make_campaign(day=days_ago(34), conversions=2),
    ]
    columns = "as_of conversions_7d conversions_30d"
    totals = worked("trailing_period_totals", columns, campaign_daily=rows)
    assert len(totals) == 36
    assert [totals[40 - n] for n in (40, 34, 33, 27, 11, 10, 5)] == [
        (days_ago(40), 1, 1),
        (days_ago(34), 3, 3),
        (days_ago(33), 2, 3),
        (days_ago(27), None, 3),
        (days_ago(11), None, 3),
        (days_ago(10), None, 2),
        (days_ago(5), None, 2),
    ]


def test_brand_switcher_counts_channels_by_status(worked):
    checks = [make_sync_check(1, -17), make_sync_check(2, -17.01, channel="social")]
    checks += [
        make_sync_check(3, 0, False, channel="email"),
        make_sync_check(4, brand="Bolt"),
    ]
    tables = {"sync_status": checks, "campaign_daily": [make_campaign("video")]}
    count_columns = (
        f"{status}_channels" for status in ("fresh", "stale", "disconnected", "unknown")
    )
    columns = " ".join(["brand", *count_columns, "needs_warning"])
    assert worked("brand_switcher", columns, **tables) == [
        ("Acme", 1, 1, 1, 1, True),
        ("Bolt", 1, 0, 0, 0, False),
    ]


def test_focus_funnel_context_reports_conversion_change_with_flat_spend(worked):
    rows = [
        make_campaign(spend="99", clicks=None, conversions=30),
        *make_weekly_campaigns("search", None, 10, 20)[1:],
    ]
    columns = "spend_change_pct spend_trend clicks_change_pct conversions_change_pct"
    assert worked("focus_funnel_context", columns, campaign_daily=rows) == [
        (-1, "flat", None, 100)
    ]


def test_period_view_keeps_disconnected_channels_and_uses_point_in_time_status(worked):
    tables = {
        "dashboard_requests": [
            request(1, days_ago(-1), "30d"),
            request(2, DAY, "custom", custom_start=days_ago(1), custom_end=days_ago(1)),
            request(3, DAY, "custom", custom_start=DAY, custom_end=days_ago(1)),
        ],
        "campaign_daily": [
            make_campaign(day=days_ago(1), conversions=15),
            make_campaign(day=days_ago(8)),
        ],
        "sync_status": [
            make_sync_check(1, -900, False, channel="email"),
            make_sync_check(2, 7),
            make_sync_check(3, 7.01, False),
        ],
    }
    columns = "request_id channel conversions change_pct status"
    assert worked("dashboard_period_view", columns, **tables) == [
        (1, "email", None, None, "disconnected"),
        (1, "search", 25, 50, "fresh"),
        (2, "email", None, None, "disconnected"),
        (2, "search", 15, 50, "unknown"),
    ]


def test_usage_report_counts_each_view_under_most_severe_warning(worked):
    views = [(7, None), (5, "30d"), (4, "custom"), (4, "30D"), (0, "7d"), (-1, "7d")]
    tables = {
        "dashboard_requests": [
            request(n, days_ago(days), tab) for n, (days, tab) in enumerate(views)
        ],
        "sync_status": [
            *[make_sync_check(1, -6 * 24)] * 2,
            make_sync_check(2, -24, False, channel="email"),
        ],
    }
    assert worked("dashboard_usage_report", **tables) == [
        ("Acme", 0, 4, 3, 2, 1, 1, 0, 1, 2),
        ("Acme", 1, 1, 1, 1, 0, 0, 1, 0, 0),
    ]
