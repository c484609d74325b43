"""Parquet output tables registered in the Spark catalog, with loads that are safe to retry.

Parquet has no transactions, so a table must have only one writer at a time.
"""

from __future__ import annotations

import contextlib
import logging
import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from skylift.clock import local_now
from skylift.functions import literal, named
from skylift.functions.dates import on_dates
from skylift.operators.joins import broadcast_if_small, join_lookup
from skylift.operators.versions import upsert_by_key
from skylift.schemas import TableSpec
from skylift.session import (
    materialize,
    run_concurrently,
    get_checkpoint_dir,
    with_isolated_settings,
)
from skylift.sources.folders import Folder
from skylift.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "skylift"

# In a shuffle-free (``in_place``) write, each task keeps one file open per date to avoid a sort.
MAX_OPEN_FILES = 100

# Spark falls back to sorting as soon as this limit is reached.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES + 1)
}

# By default, Parquet buffers megabytes per open file. zstd offsets the size cost of small pages.
_SMALL_BUFFER_OPTIONS = {
    "parquet.page.size": 16 * 1024,
    "parquet.dictionary.page.size": 4 * 1024,
    "compression": "zstd",
}

# Small row groups limit write buffering and keep a task's single output file splittable.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 1024 * 1024}

_TABLE_COMMENT = "Maintained by skylift"
_LOAD_PREFIX = "load_"
_UNNAMED = "unnamed"


def collect_distinct_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct dates. The result is bounded by date range, not row count."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def _has_few_dates_per_task(df: DataFrame) -> bool:
    by_task = df.groupBy(*named(task="spark_partition_id()"))
    date_counts_df = by_task.agg(*named(dates="count(DISTINCT date)"))
    return date_counts_df.filter(f"dates > {MAX_OPEN_FILES}").isEmpty()


def _quote_sql_string(text: object) -> str:
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Table:
    """A warehouse table. Open it with ``Warehouse.table``, and reopen it after a failed write."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.name = f"{warehouse.database}.{spec.name}"
        self.folder = Folder(self.spark, table_path(warehouse.location, spec))
        # Keep staged data and markers outside the table directory so they survive an overwrite.
        self.work = Folder(self.spark, f"{warehouse.location}/_work/{spec.name}")

    def was_written(self) -> bool:
        """Return whether any job has written to the table. Has no side effects."""
        return self.has_files() or self.work.exists()

    def open(self) -> Table:
        """Create the table if missing, refresh its metadata and recover interrupted writes."""
        self._register()
        self._recover()
        return self

    def _register(self) -> None:
        """Register the table in the catalog, or verify that the existing one is safe to load."""
        if self.folder.is_file() or (
            self.spec.by_date and self.folder.holds("*.parquet")
        ):
            raise ValueError(
                f"{self.folder} has another layout; load into a new warehouse"
            )
        if not self.spark.catalog.tableExists(self.name):
            partitioning = "PARTITIONED BY (date)" if self.spec.by_date else ""
            self.spark.sql(
                f"CREATE TABLE {self.name} ({self.spec.ddl}) USING parquet {partitioning}"
                " OPTIONS (partitionOverwriteMode 'dynamic')"
                f" LOCATION {_quote_sql_string(self.folder)} COMMENT '{_TABLE_COMMENT}'"
            )
        elif self.spark.catalog.getTable(self.name).description != _TABLE_COMMENT:
            # Without dynamic partition overwrite, overwriting one date would drop all others.
            raise ValueError(
                f"{self.name} wasn't created by this library; choose another database"
            )

    def _recover(self) -> None:
        """Sync the catalog with writes from other sessions and complete interrupted loads."""
        for load_id in self.work.entries(f"{_LOAD_PREFIX}*"):
            if self.warehouse.is_committed(load_id):
                self.take_in(load_id)
        if self.folder.exists():
            if self.spec.by_date:
                self.spark.sql(f"REPAIR TABLE {self.name} SYNC PARTITIONS")
            self.spark.catalog.refreshTable(self.name)
        self._finish_rewrites()

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the table, optionally pruned to the given date partitions."""
        df = self.spark.table(self.name).selectExpr(*self.spec.columns)
        return df if dates is None else df.filter(on_dates(dates))

    def read_loads(self, *load_ids: str) -> DataFrame:
        """Read only the files added by the given loads. Excludes partitions rewritten since."""
        df = self.spark.table(self.name)
        load_id_expr = "substring_index(_metadata.file_name, '-', 1)"
        loads_df = df.filter(
            f"{load_id_expr} IN ({', '.join(map(_quote_sql_string, load_ids))})"
        )
        return loads_df.selectExpr(*self.spec.columns)

    def has_files(self) -> bool:
        return self.folder.holds("[!_.]*")

    def unseen(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not already in the table."""
        if not self.has_files():
            return df
        return join_lookup(df, self.read().select(*key_cols), key_cols, "left_anti")

    def unseen_few(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Like ``unseen``, but the anti join shuffles only keys. Use for wide rows if few are new."""
        if not self.has_files():
            return df
        keys_df = materialize(self.unseen(df.select(*key_cols).distinct(), key_cols))
        return join_lookup(
            df, broadcast_if_small(keys_df, keys_df.count()), key_cols, "left_semi"
        )

    def append(self, df: DataFrame, *, in_place: bool = False) -> str:
        """Append rows in an all-or-nothing load, preserving existing rows. Returns the load ID."""
        return self.warehouse.commit({self: df}, in_place=in_place)

    def stage(self, df: DataFrame, staging_dir: Folder, in_place: bool = False) -> None:
        """Write a load to a staging directory using the table's partition layout.

        Use ``in_place`` for data read from storage in evenly sized partitions. It skips the
        shuffle unless a task contains too many distinct dates.
        """
        partition_cols = ["date"] if self.spec.by_date else []
        writer = self._writer_in_place(df) if in_place else self._packed(df).write
        writer.partitionBy(*partition_cols).parquet(str(staging_dir / "rows"))

    def take_in(self, load_id: str) -> None:
        """Move a committed load's files into the table, prefixed with its ID if it is unnamed."""
        pattern = "date=*/*.parquet" if self.spec.by_date else "*.parquet"
        prefix = f"{load_id}-" if load_id.startswith(_LOAD_PREFIX + _UNNAMED) else ""
        source_dir = self.work / load_id / "rows"
        subdirs = (
            source_dir.move_into(self.folder, pattern, prefix)
            if source_dir.exists()
            else set()
        )
        if self.spec.by_date and subdirs is None:
            self.spark.sql(f"REPAIR TABLE {self.name}")
        elif self.spec.by_date and subdirs:
            partitions = (
                f"PARTITION (date = '{name.removeprefix('date=')}')" for name in subdirs
            )
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(partitions)}"
            )
        self.spark.catalog.refreshTable(self.name)

    def append_unseen(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append only rows with new keys, making reruns idempotent."""
        self.append(self.unseen(df, key_cols))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the date partitions present in ``df``, or the whole table if unpartitioned.

        Use this for data that can be recomputed without this table; otherwise use ``rewrite``.
        """
        output_df = self._packed(df) if self.spec.by_date else self._checked(df)
        self._insert(output_df, overwrite=True)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table, dropping any partitions not present in ``df``."""
        partition_cols = ["date"] if self.spec.by_date else []
        writer = self._packed(df).write.option("partitionOverwriteMode", "static")
        writer.parquet(str(self.folder), "overwrite", partition_cols)
        self._recover()

    def seed(self, df: DataFrame, *, in_place: bool = True) -> None:
        """Run a one-time historical backfill, preserving rows already loaded by other jobs.

        Disable ``in_place`` if the data is computed rather than read from storage; see ``stage``.
        """
        self.warehouse.commit_once(
            f"history_of_{self.spec.name}", {self: df}, in_place=in_place
        )

    def merge(self, batch_df: DataFrame, key_cols: Sequence[str]) -> list[date] | None:
        """Upsert a batch into the table by key.

        For date-partitioned tables, the key must include ``date``, and only the batch's dates are
        rewritten and returned. The batch is read several times, so materialize it first.
        """
        self._finish_rewrites()
        dates = collect_distinct_dates(batch_df) if self.spec.by_date else None
        if dates == []:
            return dates
        if self.has_files():
            self.rewrite(upsert_by_key(self.read(dates), batch_df, key_cols))
        else:
            self.overwrite(batch_df)
        logger.info(
            "%s: merged a batch into %s dates",
            self.name,
            len(dates) if dates else "all",
        )
        return dates

    def clear(self, dates: Sequence[date]) -> None:
        """Truncate date partitions. Dynamic overwrite can't, as it skips dates with no input."""
        null_values = ", ".join(["NULL"] * (len(self.spec.columns) - 1))
        for day in dates:
            partition = f"{self.name} PARTITION (date = '{day.isoformat()}')"
            self.spark.sql(
                f"INSERT OVERWRITE {partition} SELECT {null_values} WHERE false"
            )
        self.spark.catalog.refreshTable(self.name)

    def rewrite(self, df: DataFrame) -> None:
        """Safely overwrite with data derived from this table.

        Spark deletes the old files before moving the new ones in, so a failure in between would
        cause data loss. The data is therefore fully staged first, and an interrupted overwrite is
        completed the next time the table is opened.
        """
        with self.work.staged(self._checked(df)) as staged_df:
            self.overwrite(staged_df)

    def _finish_rewrites(self) -> None:
        for staged_df in self.work.abandoned_stages():
            logger.warning("%s: finishing a rewrite that was cut short", self.name)
            self.overwrite(staged_df)

    def _checked(self, df: DataFrame) -> DataFrame:
        """Enforce the declared schema. A null in a required column fails the whole write."""

        def build_cast_expr(name: str, dtype: str) -> str:
            expr = f"CAST({name} AS {dtype})"
            if name in self.spec.required:
                expr = f"coalesce({expr}, raise_error('{self.spec.name}.{name} is required'))"
            return f"{expr} AS {name}"

        return df.selectExpr(
            *(build_cast_expr(*field) for field in self.spec.types.items())
        )

    def _packed(self, df: DataFrame) -> DataFrame:
        """Enforce the schema and rebalance: one file per small partition, several if skewed."""
        return self._checked(df).hint(
            "rebalance", *(["date"] if self.spec.by_date else [])
        )

    def _writer_in_place(self, df: DataFrame) -> DataFrameWriter:
        validated_df = self._checked(df)
        if not self.spec.by_date:
            return validated_df.write.options(**_SMALL_ROW_GROUP_OPTIONS)
        if _has_few_dates_per_task(df):
            return with_isolated_settings(
                validated_df, _CONCURRENT_WRITER_SETTINGS
            ).write.options(**_SMALL_BUFFER_OPTIONS)
        return self._packed(df).write

    def _insert(self, df: DataFrame, *, overwrite: bool) -> None:
        ordered_cols = self.spark.table(self.name).columns
        df.selectExpr(*ordered_cols).write.insertInto(self.name, overwrite)
        self.spark.catalog.refreshTable(self.name)


class Warehouse:
    """A catalog database and its storage directory, both created if missing.

    The layout matches an input data directory, so reports can read the loaded tables directly.
    """

    def __init__(
        self, spark: SparkSession, location: str, database: str = DEFAULT_DATABASE
    ) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
            raise ValueError(f"Not a database name: {database!r}")
        self.spark = spark
        self.database = database
        self.location = str(Folder(spark, location))
        self._load_log = Folder(spark, f"{self.location}/_work/committed_loads")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_sql_string(self.location)}"
        )
        # Tables resolve by name, so a same-named database elsewhere would silently get the writes.
        catalog_location = str(
            Folder(spark, unquote(spark.catalog.getDatabase(database).locationUri))
        )
        if catalog_location != self.location:
            raise ValueError(f"Database {database} already lies in {catalog_location}")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the checkpoint directory, isolated from real tables."""
        database = f"skylift_{uuid.uuid4().hex[:16]}"
        return cls(spark, f"{get_checkpoint_dir(spark)}/{database}", database)

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it if missing."""
        return Table(self, spec).open()

    def adopt(self, data_dir: str, spec: TableSpec) -> Table:
        """Open a table, seeding it once from the table of the same name in ``data_dir``."""
        table = self.table(spec)
        if str(Folder(self.spark, data_dir)) != self.location:
            table.seed(read_table(self.spark, data_dir, spec))
        return table

    def commit(
        self, appends: Mapping[Table, DataFrame], *, in_place: bool = False
    ) -> str:
        """Append to multiple tables in one all-or-nothing load and return the load ID.

        The data is staged, committed with a single marker file, then moved into the tables. If the
        move is interrupted, each table's remaining files are moved the next time it is opened.
        """
        return self._commit(appends, _UNNAMED, in_place)

    def commit_once(
        self, name: str, appends: Mapping[Table, DataFrame], *, in_place: bool = False
    ) -> None:
        """Commit a named load unless already committed. ``name`` must be a valid file name."""
        if not self._load_log.holds(f"{name}/*"):
            self._commit(appends, name, in_place)

    def is_committed(self, load_id: str) -> bool:
        return self._marker(load_id).exists()

    def _marker(self, load_id: str) -> Folder:
        return self._load_log / "/".join(
            load_id.removeprefix(_LOAD_PREFIX).rsplit("_", 1)
        )

    def _commit(
        self, appends: Mapping[Table, DataFrame], name: str, in_place: bool
    ) -> str:
        load_id = f"{_LOAD_PREFIX}{name}_{uuid.uuid4().hex}"
        with contextlib.ExitStack() as stack:
            writes = []
            for table, df in appends.items():
                staging_dir = stack.enter_context(table.work.temporary(load_id))
                writes.append(partial(table.stage, df, staging_dir, in_place))
            run_concurrently(self.spark, *writes)
            self._marker(load_id).touch()
            for table in appends:
                table.take_in(load_id)
        return load_id

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report table with ``df`` and return a DataFrame that reads from it."""
        table = self.table(TableSpec(name, dict(df.dtypes)))
        table.overwrite(df)
        return table.read()

    def publish(
        self, view: str, df: DataFrame, now: datetime | None = None
    ) -> DataFrame:
        """Publish brand data as a view with ``refreshed_at``; return the view without that column.

        Each call writes a new snapshot and repoints the view only once the write completes, so
        readers never see a partial result. Snapshot files are sorted by brand, which enables
        Parquet page skipping when filtering by brand.
        """
        now = now or local_now()
        path = f"{self.location}/{view}_snapshots/{now:%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
        snapshot_df = df.selectExpr("*", f"{literal(now)} AS refreshed_at")
        snapshot_df.sortWithinPartitions("brand").write.parquet(path)
        name = f"{self.database}.{view}"
        escaped_path = path.replace("`", "``")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{escaped_path}`"
        )
        return self.spark.table(name).drop("refreshed_at")

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint path, colocated with the tables to share their lifecycle."""
        return f"{self.location}/_checkpoints/{stream_name}"
