"""Tests for decoding API responses and staged records. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date
from random import Random
from types import NoneType

from skylift.operators.daily import build_daily_scores
from skylift.schemas import (
    HOURLY_VARIABLES,
    STAGED_RECORDS,
    WEATHER_DAILY,
    WEATHER_RESPONSES,
)
from skylift.sources.payloads import conform_records
from skylift.sources.responses import (
    validate_responses,
    aggregate_response_days,
    explode_response_hours,
)
from tests.support.compare import records, values
from tests.support.tables import (
    DAY,
    days_ago,
    body,
    frame,
    make_response,
    staged,
    weather,
)

TWO_HOURS = [f"{DAY}T00:00", f"{DAY}T01:00"]


def test_validation_assigns_expected_verdict_to_each_response(spark):
    bodies = {
        "ok": [
            *(body(), body(precipitation=[None, 3])),
            '{"x": 1, "hourly": {"time": ["2026-06-30"]}}',
        ],
        "empty": ["{}", '{"hourly": {}}', body([]), '{"Hourly": 5}'],
        "bad_json": [
            *(None, "", " ", "<html>"),
            *(body()[:-1], body() + "x", body().replace("23.0", "NaN")),
        ],
        "malformed": [
            *(
                "[]",
                "null",
                f"[{body()}]",
                '{"hourly": null}',
                '{"hourly": {"time": null}}',
            ),
            *(
                '{"hourly": ""}',
                '{"hourly": {"precipitation": 5}}',
                body([], precipitation=None),
            ),
            *(
                body(precipitation=[invalid])
                for invalid in ("1.5", "NaN", "", True, [1], {})
            ),
            *(
                body([time])
                for time in (None, 20260630, "2026-06-31T00:00", "2026-06-3", ["2026"])
            ),
            body(TWO_HOURS, precipitation=[1]),
            body(precipitation=[1, "surplus"]),
        ],
    }
    cases = [
        (verdict, {"body": text}) for verdict, texts in bodies.items() for text in texts
    ]
    cases += [("no_reply", {"http_status": None}), ("http_error", {"http_status": 400})]
    rows = [make_response(n, **overrides) for n, (_, overrides) in enumerate(cases)]
    validated = validate_responses(frame(spark, WEATHER_RESPONSES, rows)).orderBy(
        "response_id"
    )
    assert (
        list(
            zip(
                values(validated, "verdict"),
                (overrides for _, overrides in cases),
                strict=True,
            )
        )
        == cases
    )


def test_payload_cannot_spoof_end_of_text_sentinel(spark):
    spoofed = body() + ',{"__end_of_text__":true}]} <html>'
    benign = body().replace("{", '{"__end_of_text__": "no", ', 1)
    rows = [make_response(1, body=spoofed), make_response(2, body=benign)]
    validated = validate_responses(frame(spark, WEATHER_RESPONSES, rows)).orderBy(
        "response_id"
    )
    assert values(validated, "verdict") == ["bad_json", "ok"]
    record = staged(1, {**weather(), "__end_of_text__": "no"})
    assert values(
        conform_records(frame(spark, STAGED_RECORDS, [record])), "problem"
    ) == [None]


def test_hourly_arrays_align_with_timestamps(spark):
    text = body(TWO_HOURS, temperature_2m=[None, 7], precipitation=[1e-1, 2, 3])
    hours = explode_response_hours(
        frame(spark, WEATHER_RESPONSES, [make_response(body=text)] * 2)
    )
    columns = ["position", "time", "temperature_2m", "precipitation", "windspeed_10m"]
    assert values(hours, *columns) == [
        (0, TWO_HOURS[0], None, 0.1, None),
        (1, TWO_HOURS[1], 7.0, 2.0, None),
    ]


def test_deduplicates_responses_but_not_repeated_hours(spark):
    times = [f"{DAY}T00:00", f"{days_ago(1)}T00:00", f"{DAY}T00:00"]
    duplicates = [make_response(body=body(times, precipitation=[0.1, 5, 0.2]))] * 7
    daily_scores = build_daily_scores(
        aggregate_response_days(
            frame(spark, WEATHER_RESPONSES, duplicates).repartition(3), []
        )
    )
    assert values(
        daily_scores.orderBy("date"), "readings", "total_precipitation_mm", "is_first"
    ) == [
        (1, 5.0, False),
        (2, 0.3, True),
    ]


def test_extreme_values_do_not_fail_job(spark):
    texts = [body(temperature_2m=[1e300]), body().replace("23.0", "1e999"), body()]
    rows = [make_response(n, body=text) for n, text in enumerate(texts)]
    daily_scores = build_daily_scores(
        aggregate_response_days(frame(spark, WEATHER_RESPONSES, rows), [])
    )
    assert values(daily_scores.orderBy("response_id"), "weather_marketing_score") == [
        0.0,
        0.0,
        10.0,
    ]


def test_valid_record_values_are_preserved(spark):
    record = weather(
        ' "Élan"\n', lat=12, temp_min_c=-0.0, temp_max_c=None, note={"city": 5}
    )
    del record["mean_humidity_pct"]
    (row,) = records(conform_records(frame(spark, STAGED_RECORDS, [staged(1, record)])))
    assert row["problem"] is None
    assert all(row[name] == record.get(name) for name in WEATHER_DAILY.columns)
    assert str(row["temp_min_c"]) == "-0.0"


def test_strings_resembling_other_types_are_not_coerced(spark):
    cities = ["7", "true", "null", "[1]", "{}", "", "Месокалиск"]
    rows = [staged(n, weather(city)) for n, city in enumerate(cities)]
    conformed = conform_records(frame(spark, STAGED_RECORDS, rows)).orderBy("record_id")
    assert values(conformed, "city") == cities


def test_reports_first_invalid_field(spark):
    valid = json.dumps(weather(), default=str)
    non_objects = [None, "", "[]", f"[{valid}]", valid[:-1], valid + ",", "null"]
    cases = [
        *(("not_json", text) for text in non_objects),
        ("city", "{}"),
        *(
            ("city", weather(city))
            for city in (7, -1.5, True, False, ["Arden"], {"é": 1, "ü": 2})
        ),
        ("city", valid.replace('"Arden"', "1e999")),
        ("lat", weather(lat=None, é=1, ü=2)),
        ("date", weather(date="2026-06-31", lat="north")),
        ("date", weather(date="2026-06-30T00:00")),
        ("lat", weather(lat="10.0")),
        ("lon", weather(lon=True)),
        ("temp_max_c", weather(temp_max_c="")),
        ("temp_mean_c", weather(temp_mean_c=None)),
        ("feels_like_category", weather(feels_like_category=["Mild"])),
        ("is_rainy_day", weather(is_rainy_day=0)),
        ("pipeline_run_date", weather(pipeline_run_date=20260630)),
    ]
    rows = [staged(n, payload) for n, (_, payload) in enumerate(cases)]
    conformed = records(
        conform_records(frame(spark, STAGED_RECORDS, rows)).orderBy("record_id")
    )
    assert [row["problem"] for row in conformed] == [problem for problem, _ in cases]
    assert all(row[name] is None for row in conformed for name in WEATHER_DAILY.columns)


def generate_mutations(text: str, count: int) -> list[str]:
    """Generate fuzzed copies of the text, using distinct replacements to avoid duplicate keys."""
    rng = Random(count)
    replacements = [
        '"7"',
        "7",
        "1e2",
        "null",
        "true",
        "[]",
        "[7]",
        '{"é":1,"ü":[]}',
        '""',
        "",
        *",]}",
    ]
    tokens = re.findall(r'"[^"]*"|\[[^][]*\]|[\w.-]+|\S', text)

    def mutate() -> str:
        parts = list(rng.choice([tokens, tokens, text]))
        for replacement in rng.sample(replacements, rng.randint(1, 2)):
            parts[rng.randrange(len(parts))] = replacement
        return "".join(parts)

    return [mutate() for _ in range(count)]


def is_date(value: object) -> bool:
    try:
        return date.fromisoformat(value).isoformat() == value
    except (TypeError, ValueError):
        return False


def reference_verdict(text: str) -> str:
    try:
        document = json.loads(text)
    except ValueError:
        return "bad_json"
    hourly = document.get("hourly", {}) if isinstance(document, dict) else None
    times = hourly.get("time", []) if isinstance(hourly, dict) else None
    if not isinstance(times, list) or not all(
        type(t) is str and is_date(t[:10]) for t in times
    ):
        return "malformed"
    for array in (hourly[name] for name in HOURLY_VARIABLES if name in hourly):
        if not isinstance(array, list) or len(array) < len(times):
            return "malformed"
        if any(type(value) not in (int, float, NoneType) for value in array):
            return "malformed"
    return "ok" if times else "empty"


def reference_problem(text: str) -> str | None:
    try:
        record = {**json.loads(text)}
    except (TypeError, ValueError):
        return "not_json"
    python_types = {"string": [str], "double": [int, float], "boolean": [bool]}
    for name, dtype in WEATHER_DAILY.types.items():
        value = record.get(name)
        matches_type = (
            is_date(value) if dtype == "date" else type(value) in python_types[dtype]
        )
        if not matches_type and (value is not None or name in WEATHER_DAILY.required):
            return name
    return None


def test_fuzzed_response_verdicts_match_python_reference(spark):
    texts = generate_mutations(
        body(TWO_HOURS, precipitation=[None, 0.5], other={"time": 1}), 5000
    )
    rows = [make_response(n, body=text) for n, text in enumerate(texts)]
    verdicts = values(
        validate_responses(frame(spark, WEATHER_RESPONSES, rows)), "verdict"
    )
    assert set(verdicts) == {"ok", "empty", "malformed", "bad_json"}
    for text, verdict in zip(texts, verdicts, strict=True):
        assert verdict == reference_verdict(text), text


def test_fuzzed_record_problems_match_python_reference(spark):
    texts = generate_mutations(json.dumps(weather(), default=str), 5000)
    rows = [staged(n, text) for n, text in enumerate(texts)]
    problems = values(conform_records(frame(spark, STAGED_RECORDS, rows)), "problem")
    assert set(problems) == {None, "not_json", *WEATHER_DAILY.columns}
    for text, problem in zip(texts, problems, strict=True):
        assert problem == reference_problem(text), text
