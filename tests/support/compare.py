"""Helpers for comparing job output with reference SQL results or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from skylift.registry import load_reference_sql


def run_sql(sql: str, data_dir: str | Path) -> list[dict]:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/**/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, preserving row order."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns in row order as tuples, or as scalars for a single column."""
    projected_rows = [tuple(row[name] for name in columns) for row in records(df)]
    return [row[0] for row in projected_rows] if len(columns) == 1 else projected_rows


def sorted_values(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last, with doubles rounded to nine places."""
    rounded_rows = [
        tuple(
            round(value, 9) if isinstance(value, float) else value
            for value in row.values()
        )
        for row in records(df)
    ]
    return sorted(
        rounded_rows, key=lambda row: [(value is None, value) for value in row]
    )


def _sort_rows(rows: Iterable[dict], columns: Sequence[str]) -> list[dict]:
    def sort_key(value: object) -> tuple:
        return value is None, round(value, 7) if isinstance(value, float) else value

    return sorted(rows, key=lambda row: [sort_key(row[name]) for name in columns])


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not expected:
        return
    assert set(actual[0]) == set(expected[0])
    # Sort by non-float columns first so that floating-point error rarely affects row order.
    float_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)
    for actual_row, expected_row in zip(
        _sort_rows(actual, columns), _sort_rows(expected, columns), strict=True
    ):
        mismatched_columns = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n  got    {actual_row}\n  wanted {expected_row}"


def assert_matches_sql(df: DataFrame, job_name: str, data_dir: str | Path) -> None:
    assert_same_rows(records(df), run_sql(load_reference_sql(job_name), data_dir))
