"""Helpers for running streaming queries over all currently available data."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from skylift.session import materialize
from skylift.sources.warehouse import Table, Warehouse, collect_distinct_dates


def process_pending_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[DataFrame, str], object],
) -> int:
    """Call ``handler`` on each pending micro-batch of stream ``name`` and return the batch count.

    An interrupted batch is replayed under the same name, so ``handler`` must be idempotent. Each
    batch is bound to the warehouse's session rather than the stream's cloned session, because the
    former has an up-to-date view of the tables and has adaptive query execution enabled.
    """
    spark = warehouse.spark
    view_name = f"{name}_{uuid.uuid4().hex}"
    completed_batch_ids = []

    def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            handler(spark.table(f"global_temp.{view_name}"), f"{name}_{batch_id}")
        finally:
            spark.catalog.dropGlobalTempView(view_name)
        completed_batch_ids.append(batch_id)

    query = (
        stream_df.writeStream.foreachBatch(dispatch_batch)
        .outputMode("update")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return len(completed_batch_ids)


def merge_into_history(
    history: Table, batch_df: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
) -> list[date]:
    """Merge a batch into a history table and return the affected dates.

    ``deduplicate`` drops duplicate or superseded rows, so each record is stored only once.
    """
    batch_df = materialize(deduplicate(batch_df))
    dates = collect_distinct_dates(batch_df)
    if history.has_files():
        history.rewrite(deduplicate(history.read(dates).unionByName(batch_df)))
    else:
        history.append(batch_df)
    return dates
