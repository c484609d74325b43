"""Tests for the SQL expression builders, using Python's arithmetic and parsers as the reference."""

from __future__ import annotations

import json
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from random import Random

import pytest

from skylift.functions import literal, named
from skylift.functions.dates import parse_iso_date, extract_local_hour, seconds_between
from skylift.functions.metrics import cost_per_conversion, trend
from skylift.functions.numeric import (
    correlation,
    ratio_sort_key,
    round_binary,
    round_half_away,
)
from skylift.functions.strict_json import parse_json_object, is_json
from skylift.functions.text import split_names
from skylift.functions.weather import (
    DEFAULT_SCORE_RULE,
    ScoreRule,
    is_rainy,
    temperature_category,
)
from tests.support.compare import values


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression: str, schema: str, inputs) -> list:
        rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
        return values(
            spark.createDataFrame(rows, schema).select(*named(out=expression)), "out"
        )

    return evaluate_expression


@pytest.fixture
def assert_maps(evaluate):
    def assert_cases(expression: str, schema: str, cases: dict) -> None:
        assert (
            dict(zip(cases, evaluate(expression, schema, cases), strict=True)) == cases
        )

    return assert_cases


def test_binary_rounding_matches_python_on_ties(evaluate):
    rng = Random(1)
    ties = [n / 1000 for n in range(-20_005, 60_000, 10)]
    means = [
        rng.randint(-9000, 90_000) / 100 / rng.randint(1, 24) for _ in range(20_000)
    ]
    cases = ties + means
    assert evaluate(round_binary("x"), "x double", cases) == [
        round(x, 2) for x in cases
    ]


def test_rounding_normalizes_negative_zero(evaluate):
    assert str(evaluate(round_binary("x"), "x double", [-0.001])) == "[0.0]"
    assert str(evaluate(round_half_away("x", places=1), "x long", [-4])) == "[0.0]"


@pytest.mark.parametrize("places", [0, 1, 2])
def test_report_rounding_is_half_away_from_zero(evaluate, places):
    cases = [(total, count) for total in range(-320, 320) for count in (1, 2, 3, 8)]
    step = Decimal(1).scaleb(-places)
    expected = [
        float((Decimal(t) / (100 * n)).quantize(step, ROUND_HALF_UP)) for t, n in cases
    ]
    assert (
        evaluate(round_half_away("t", "n", places=places), "t long, n long", cases)
        == expected
    )


def test_ratio_sort_key_orders_beyond_double_precision(evaluate):
    big = 10**17
    cases = [
        (big - 1, big),
        (big - 2, big - 1),
        (1, 3),
        (2, 6),
        (0, 5),
        (7, 2),
        (1 - big, big),
    ]
    assert cases[0][0] / cases[0][1] == cases[1][0] / cases[1][1]
    keys = dict(
        zip(
            cases,
            evaluate(ratio_sort_key("a", "b"), "a long, b long", cases),
            strict=True,
        )
    )
    assert sorted(cases, key=keys.get) == sorted(
        cases, key=lambda case: Fraction(*case)
    )
    assert keys[1, 3] == keys[2, 6]


def test_correlation_of_constant_column_is_null_across_partitions(spark):
    df = spark.range(1000, numPartitions=7).selectExpr("0.1D AS x", "id AS y")
    assert values(df.agg(*named(r=correlation("x", "y"))), "r") == [None]


def test_parse_iso_date_returns_null_for_invalid_dates(assert_maps):
    invalid = [
        "2026-02-29",
        "2026-6-01",
        "2026",
        "2026-06-01T",
        "2026-06-01\n",
        "0000-01-01",
        "",
    ]
    cases = {"2024-02-29": date(2024, 2, 29), None: None, **dict.fromkeys(invalid)}
    assert_maps(parse_iso_date("x"), "x string", cases)


def test_extract_local_hour_accepts_only_00_to_23(assert_maps):
    suffixes = {"T00:00": 0, " 23": 23, "T24": None, "T7:": None}
    cases = {f"2026-06-01{suffix}": hour for suffix, hour in suffixes.items()}
    assert_maps(extract_local_hour("x"), "x string", cases)


def test_seconds_between_ignores_session_dst_transition(evaluate):
    duration = seconds_between(
        "TIMESTAMP_NTZ '2026-03-08 00:00'", "TIMESTAMP_NTZ '2026-03-09 00:00'"
    )
    assert evaluate(duration, "x int", [0]) == [86_400]


def test_split_names_trims_unicode_whitespace_and_keeps_empty_names(assert_maps):
    cases = {"\ta b ,\u00a0c\u3000,": ["a b", "c", ""], " ": [""], "": None, None: None}
    assert_maps(split_names("x"), "x string", cases)


def test_strict_json_matches_python_parser(evaluate):
    # Synthetic inputs: valid JSON, its prefixes and single-character deletions, and edge cases.
    valid = '{"a": [1.5e3, null, -0.5], "b": {"c": "\\u00e9\\"", "d": [true]}}'
    texts = [valid[:end] for end in range(len(valid) + 1)]
    texts += [valid[:index] + valid[index + 1 :] for index in range(len(valid))]
    texts += [
        valid + suffix
        for suffix in (" \n", " x", "]", "}", ",", ",{}", ",{}]}", valid, "]}")
    ]
    texts += [
        "{'a': [1]}",
        '{"a": [NaN]}',
        '{"b": Infinity}',
        '{"a": [01]}',
        '{"a": [1,]}',
    ]
    texts += ['{"b": "\t"}', "\ufeff{}", "null", "7", '"text"', "[{}]", "/**/{}", "1,2"]

    def try_parse(text: str) -> list:
        try:
            return [json.loads(text, parse_constant=int)]
        except ValueError:
            return []

    json_flags = evaluate(is_json("x"), "x string", texts)
    object_flags = evaluate(
        f"{parse_json_object('x', {'a': 'array<double>'})} IS NOT NULL",
        "x string",
        texts,
    )
    for text, text_is_json, text_is_object in zip(
        texts, json_flags, object_flags, strict=True
    ):
        assert text_is_json == bool(try_parse(text)), text
        assert text_is_object == any(
            isinstance(value, dict) for value in try_parse(text)
        ), text


def test_temperature_category_and_rain_flag_boundaries(assert_maps):
    bands = {
        14.99: "Cold",
        15.0: "Mild",
        24.99: "Mild",
        25.0: "Warm",
        32.0: "Hot",
        None: None,
    }
    assert_maps(temperature_category("x"), "x double", bands)
    assert_maps(is_rainy("x"), "x double", {2.0: False, 2.01: True})


def test_score_rules(assert_maps):
    schema = "t double, p double, w double"
    default_cases = {
        (23.0, None, None): 10,
        (27.0, 1.0, 40.0): 6,
        (23.0, 80.0, 0.0): 5,
        (50.0, 9.0, 99.0): 0,
    }
    assert_maps(DEFAULT_SCORE_RULE.score("t", "p", "w"), schema, default_cases)
    lenient = ScoreRule(ideal_from_c=18, ideal_to_c=28, points_per_mm=0.5)
    assert_maps(
        lenient.score("t", "p", "w"), schema, {(28.0, 2.0, 0.0): 9, (16.0, 0.0, 0.0): 9}
    )
    with pytest.raises(ValueError, match="ends before"):
        ScoreRule(ideal_from_c=30)


def test_cost_per_conversion_rounds_half_away_from_zero(assert_maps):
    cases = {
        (Decimal("4210"), 241): Decimal("17.47"),
        (Decimal("0.05"), 2): Decimal("0.03"),
        (Decimal("-0.05"), 2): Decimal("-0.03"),
        (Decimal("100"), 0): None,
        (None, 310): None,
    }
    assert_maps(cost_per_conversion(), "spend decimal(28,2), conversions long", cases)


def test_exactly_one_percent_is_flat(assert_maps):
    big = 10**18
    cases = {
        (101, 100): "flat",
        (99, 100): "flat",
        (big + big // 100 + 1, big): "up",
        (98, 100): "down",
        (-200, -100): "up",
        (5, 0): None,
        (None, 5): None,
    }
    assert_maps(trend("a", "b"), "a long, b long", cases)


def test_literal_rejects_sql_injection():
    with pytest.raises(ArithmeticError):
        literal("1) OR (1")
