"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

# Names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "score",
    "label",
    "words",
    "spans",
    "findings",
    "redacted",
    "n_words",
    "item_ids",
    "kept",
    "target",
    "size",
    "digest",
    "doc",
    "length",
    "piece",
    "count",
    "draw",
    "lang_pred",
    "rows",
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic random text made of three-syllable words."""
    syllables = [consonant + vowel for consonant in "bdgklmnprst" for vowel in "aeiou"]
    word_ids = Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(
        "".join(syllables[n // 55**pos % 55] for pos in range(3)) for n in word_ids
    )


LONG_TEXT = generate_text(99, 100_000)

# Nulls, empty and blank text, multibyte characters, a very long text and word, and duplicate rows.
EDGE_CASE_ROWS: list[Row] = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, "É 字 😀 x\0y"),
    (905, LONG_TEXT),
    (906, "z" * 30_000),
    *[(907, generate_text(98, 40))] * 2,
    (None, generate_text(97, 40)),
    (None, None),
]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist(
        [{"doc_id": n, "text": text} for n, text in rows], schema
    )
    standard_cols = {
        "lang": F.lit(None).cast("string"),
        "source": F.lit("test"),
        "n_chars": F.length("text"),
    }
    extra_cols = dict.fromkeys(CLASHING_COLUMNS, F.lit("mine"))
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(standard_cols | extra_cols)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows into a deterministic, null-safe order for comparison."""
    return sorted(map(tuple, rows), key=repr)
