"""Generators for small random tables with a high density of edge cases.

Values are drawn from short lists, so ties, duplicates, nulls, zeros, gaps and boundary values often
occur together. All names, response bodies and error messages are synthetic, and some are
intentionally malformed.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import tables
from tests.support.tables import NIGHT, days_ago

CONFIGURED_CITIES = [
    "Arden",
    "arden",
    "Élan",
    "Ωmega",
    "Port, Old",
    "𝔸ster",
    "Ｚed",
    "Quiet",
]
CITIES = ["Arden", "Arden", *CONFIGURED_CITIES[:-1], "Retired", "élan ", "ARDEN", ""]
BRANDS = ["Acme", "Acme", "acme", "Café, Ltd.", "Bolt", "Crux", "Dune"]
CHANNELS = ["email", "search", "Search", "ｖideo", "𝕧ideo"]
CITY_LISTS = [
    None,
    "",
    " ",
    "Arden",
    "Arden,\tÉlan\u00a0, arden,Arden,",
    "Nowhere",
    "Port, Old,Ωmega",
]
READINGS = {
    "temperature_2m": [
        None,
        -0.01,
        0.0,
        10,
        10.25,
        14.99,
        15,
        23.75,
        25,
        32,
        2.67,
        2.68,
        44.5,
    ],
    "precipitation": [None, 0, 0, 0, 0.1, 0.2, 1, 1.01, 2, 7.5],
    "windspeed_10m": [None, None, 0, 20, 20.1, 33.3, 250],
    "relativehumidity_2m": [None, None, 0, 1, 40, 41, 99.99],
}
DELAYS = [0, 1799, 1800, 1801, -7201]
DELAY_ODDS = [9, 9, 9, 1, 3]
MALFORMED_PAYLOADS = [
    None,
    "",
    "  ",
    "[]",
    "null",
    "7",
    "{}",
    "<html>down</html>",
    '{"hourly":',
    "{} x",
]


def _random_times(rng: Random) -> list[str]:
    day_offsets = rng.sample([-1, 0, 1, 2, 6, 7, 8], rng.randint(1, 3))
    hours = range(rng.randint(0, 7))
    return [
        f"{days_ago(rng.choice(day_offsets))}T0{rng.randint(0, 3)}:00" for _ in hours
    ]


def _random_body(rng: Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(
            [*MALFORMED_PAYLOADS, '{"hourly":null}', '{"hourly":[]}', '{"hourly":{}}']
        )
    times = _random_times(rng)
    hourly = {"time": times}
    for name, choices in READINGS.items():
        if rng.random() < 0.9:
            hourly[name] = rng.choices(choices, k=len(times) + rng.choice([0, 0, 0, 2]))
    if rng.random() < 0.2:
        name = rng.choice(list(hourly))
        invalid_value = rng.choice(["1.5", True, [], {}, "2026-02-30T00:00"])
        hourly[name] = rng.choice(
            [None, 5, hourly[name][1:], [*hourly[name], invalid_value]]
        )
    payload = {"note": [{"hourly": None}], "hourly": hourly}
    return json.dumps(payload, indent=rng.choice([None, 1]))


def _random_response(rng: Random, response_id: int) -> dict:
    status = rng.choice([200, 200, 200, 200, 200, 399, 400, 503, None, None, None])
    return tables.make_response(
        response_id,
        run_id=rng.choice([1, 1, 2, *range(3, 16)]),
        run_date=days_ago(rng.randint(-1, 1)),
        city=rng.choice(CITIES),
        attempt=rng.randint(1, 3),
        fetched_at=NIGHT + timedelta(seconds=rng.choices(DELAYS, DELAY_ODDS)[0]),
        failure=None if status else rng.choice(["timeout", "connection", None]),
        http_status=status,
        body=_random_body(rng),
    )


def _random_reading(rng: Random) -> dict:
    day = days_ago(rng.randint(0, 4))
    malformed_times = [
        None,
        "",
        "pending",
        "2026-02-30T01:00",
        "2026-6-30T01:00",
        f"{day}",
        f"{day}T24:00",
    ]
    valid_time = f"{day}{rng.choice('TTT ')}{rng.randint(0, 23):02}:00"
    return tables.make_reading(
        rng.choice(malformed_times) if rng.random() < 0.15 else valid_time,
        city=rng.choice(CITIES),
        received_at=NIGHT + timedelta(days=rng.randint(0, 2)),
        **{name: rng.choice(choices) for name, choices in READINGS.items()},
    )


def _random_weather(rng: Random, day_offsets: list[int]) -> dict:
    use_rare_city = rng.random() < 0.06
    return tables.weather(
        f"Hamlet {rng.randint(1, 9)}" if use_rare_city else rng.choice(CITIES),
        days_ago(rng.choice(day_offsets)),
        rng.choice([0.0, 0.01, 4.35, 4.36, 10.0]),
        lat=rng.choice([10.0, 10.0, 10.5]),
        temp_max_c=rng.choice([None, -0.05, 30.25]),
        temp_min_c=rng.choice([None, -3.0]),
        temp_mean_c=rng.choice([-4.15, -0.04, 17.99, 23.05, 28.01, 49.0]),
        total_precipitation_mm=rng.choice([0.0, 0.05, 2.0, 8.25]),
        max_windspeed_kmh=rng.choice([None, 0.0, 20.1, 61.0]),
        mean_humidity_pct=rng.choice([None, 0.0, 35.5, 80.0]),
        feels_like_category=rng.choice(["Cold", "Mild", "Warm", "Hot"]),
        is_rainy_day=rng.random() < 0.6,
        pipeline_run_date=days_ago(rng.choice([0, 1, 1, 3])),
    )


def _random_staged_record(rng: Random, record_id: int) -> dict:
    record = _random_weather(rng, [-4, -2, -1, 0, 2, 3])
    if rng.random() < 0.25:
        name = rng.choice(list(record))
        record[name] = rng.choice(
            [None, 7, "7", True, "true", [], {}, "2026-06-31", "2026-6-1"]
        )
    if rng.random() < 0.1:
        del record[rng.choice(list(record))]
    payload = (
        rng.choice(MALFORMED_PAYLOADS)
        if rng.random() < 0.08
        else {"note": [1], **record}
    )
    return tables.staged(record_id, payload, load_id=rng.randint(1, 60))


def _random_brand(rng: Random) -> str:
    return f"Tiny {rng.randint(1, 9)}" if rng.random() < 0.05 else rng.choice(BRANDS)


def _random_campaign(rng: Random, day_offsets: list[int]) -> dict:
    channel = rng.choice(CHANNELS)
    spend = rng.choice([None, "0", "0.01", "-20", "20", "99", "100", "101"])
    return {
        "channel": channel,
        "day": days_ago(rng.choice(day_offsets)),
        "spend": None if channel == "email" else spend,
        "campaign_id": rng.randint(1, 25),
        "brand": _random_brand(rng),
        "city": rng.choice([None, "Quiet", "Hamlet 1", *CITIES]),
        "impressions": rng.choice([None, 0, 99, 100, 101]),
        "clicks": rng.choice([None, 0, 2, 4, 100, 100]),
        "conversions": rng.choice([None, 0, 1, 2, 2, 99, 100]),
    }


def _random_sync_check(rng: Random, status_id: int) -> dict:
    # 09:00 is exactly 24 hours before now; 8 March is a DST transition in the test session's time zone.
    sync_times = [
        datetime(2026, 6, 30, 9),
        datetime(2026, 6, 29, 9),
        datetime(2026, 3, 8, 2, 30),
    ]
    synced_at = rng.choice(sync_times) + timedelta(
        seconds=rng.choice([0, 0, -0.5, -9e4, -9e4, 9e4])
    )
    return tables.make_sync_check(
        status_id,
        rng.choice([0, 0, -1, -24, -25, -48]),
        rng.random() < 0.5,
        brand=rng.choice([*BRANDS[:-1], "Unseen"]),
        channel=rng.choice(CHANNELS),
        last_synced_at=rng.choice([None, synced_at]),
        detail=rng.choice([None, "token expired", "line one\nline two"]),
    )


def _random_request(rng: Random, request_id: int) -> dict:
    bounds = [None, *(days_ago(days) for days in (-400, -1, 0, 5, 8, 20, 41, 400))]
    return {
        "request_id": request_id,
        "brand": rng.choice([*BRANDS, "Tiny 1", "Unseen"]),
        "viewed_on": days_ago(rng.randint(-35, 90)),
        "range_tab": rng.choice(
            [None, "7d", "30d", "30D", "custom", "custom", "custom"]
        ),
        "custom_start": rng.choice(bounds),
        "custom_end": rng.choice(bounds),
    }


def _random_run(rng: Random, run_id: int) -> dict:
    return tables.make_run(
        run_id,
        cities=CITY_LISTS[(run_id - 1) % len(CITY_LISTS)],
        lookback_days=None if run_id < 3 else rng.choice([None, -1, 0, 1, 2, 30]),
        dry_run=run_id % 2 == 0,
    )


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = Random(seed)

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = [*rows, *rng.choices(rows, k=len(rows) // 5), *[rows[0]] * 20]
        return rng.sample(all_rows, len(all_rows))

    weather_day_offsets = [-1, 0, 1, 2, 3, 5, 6, 7, 8, 13, 14, 29, 30, 121]
    campaign_day_offsets = [-1, 0, 1, 5, 6, 7, 8, 13, 14, 27, 30, 34, 35, 41, 42, 80]
    updates = [
        tables.update(
            n, rng.randint(0, 2), **_random_campaign(rng, [-5, -4, -1, 0, 1, 7, 30])
        )
        for n in range(200)
    ]
    return {
        "locations": [
            tables.location(city, n % 3, lat=n + 0.5)
            for n, city in enumerate(CONFIGURED_CITIES)
        ],
        "ingest_runs": [_random_run(rng, n) for n in (*range(1, 15), 99)],
        "weather_responses": add_duplicates(
            [_random_response(rng, n) for n in range(400)]
        ),
        "hourly_readings": add_duplicates([_random_reading(rng) for _ in range(300)]),
        "weather_daily": add_duplicates(
            [_random_weather(rng, weather_day_offsets) for _ in range(450)]
        ),
        "staged_records": [_random_staged_record(rng, n) for n in range(200)],
        "campaign_daily": add_duplicates(
            [
                tables.make_campaign(**_random_campaign(rng, campaign_day_offsets))
                for _ in range(500)
            ]
        ),
        "campaign_updates": add_duplicates(updates),
        "sync_status": add_duplicates([_random_sync_check(rng, n) for n in range(200)]),
        "dashboard_requests": [_random_request(rng, n) for n in range(150)],
    }


def write_edge_case_tables(data_dir: Path, seed: int) -> None:
    """Write every input table as three Parquet files."""
    rows_by_table = generate_edge_case_rows(seed)
    for table in tables.INPUT_TABLES:
        for part in range(3):
            tables.land_file(data_dir, table, rows_by_table[table.name][part::3])
