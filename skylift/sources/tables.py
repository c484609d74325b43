"""Batch and streaming readers that apply each input table's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylift.schemas import CAMPAIGN_DAILY, WEATHER_DAILY, TableSpec
from skylift.sources.folders import Folder


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return a table's path: a single Parquet file or a directory, optionally date-partitioned."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """Read a table with its declared schema and column order."""
    df = spark.read.schema(spec.ddl).parquet(table_path(data_dir, spec))
    return df.selectExpr(*spec.columns)


def read_campaigns_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the daily campaign and daily weather tables."""
    return read_table(spark, data_dir, CAMPAIGN_DAILY), read_table(
        spark, data_dir, WEATHER_DAILY
    )


def read_feed(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a file stream, using its path as the landing directory."""
    path = table_path(data_dir, spec)
    if Folder(spark, path).is_file():
        # The file stream source only accepts a single file as a glob pattern.
        parent, name = path.rsplit("/", 1)
        path = f"{parent}/{{{name}}}"
    # By default, Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.schema(spec.ddl).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if the DataFrame has fewer partitions than there are cores.

    JSON compresses so well that a single partition can take seconds to parse. Large inputs already
    have enough partitions and are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
