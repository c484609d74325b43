"""Corpus table readers, holdout splits, and bounded sampling for model training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylift.operators.joins import broadcast_if_small
from skylift.schemas import TableSpec
from skylift.sources.tables import read_table, repartition_if_small

DOCUMENTS = TableSpec(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = TableSpec("labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"})


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning if needed to use every core."""
    return repartition_if_small(read_table(spark, data_dir, DOCUMENTS), "doc_id")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training. Item IDs may be of any type."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/benchmark.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``doc_id`` and ``label`` for labelled documents outside the holdout fold."""
    labels = read_table(spark, data_dir, LABELS).filter(~held_out())
    return labels.select("doc_id", F.col(label_column).alias("label"))


def held_out(folds: int = 5, fold: int = 0) -> Column:
    """Flag documents in the holdout fold by the CRC-32 of ``doc_id``. Null IDs are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True)
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest key hashes, or all rows if there are fewer.

    The sample is independent of partitioning. Rows are pre-filtered within each partition, so
    little more than the sample itself is shuffled.
    """
    fraction = (max_rows + 6 * math.sqrt(max_rows) + 20) / max(df.count(), 1)
    uniform_hash = F.shiftrightunsigned(F.xxhash64(*key_columns), 11) / float(1 << 53)
    return df.filter(uniform_hash < fraction).orderBy(uniform_hash).limit(max_rows)


def resolve_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per labelled document, ignoring values other than 0 and 1."""
    resolved = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    return resolved.join(docs.select("doc_id"), "doc_id", "left_semi")


def sample_texts(docs: DataFrame, ids: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows of ``ids`` (unique on ``doc_id``) and join in their text."""
    sampled_ids = broadcast_if_small(bounded_sample(ids, max_rows, "doc_id"), max_rows)
    return docs.select("doc_id", "text").join(sampled_ids, "doc_id")


def build_prediction_report(scored: DataFrame, threshold: float) -> DataFrame:
    """Report each document's holdout flag, score and prediction (1 if ``score >= threshold``)."""
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)
