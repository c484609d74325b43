"""Helpers for calling remote services from Spark tasks: retries, batching and ID generation."""

from __future__ import annotations

import itertools
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skylift.session import materialize, ship_module_to_executors

Record = dict[str, Any]

REQUESTS_PER_WAVE = 200_000

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with linear backoff. Only attempts that get no response are retried."""

    tries: int = 3
    timeout_seconds: float = 15
    backoff_seconds: float = 2

    def pause_after(self, attempt: int) -> float:
        return self.backoff_seconds * attempt

    def attempts(self) -> Iterator[int]:
        """Yield attempt numbers from 1, sleeping between them. The caller stops on a response."""
        for attempt in range(1, self.tries + 1):
            yield attempt
            if attempt < self.tries:
                time.sleep(self.pause_after(attempt))


DEFAULT_RETRY = RetryPolicy()


def map_requests(
    requests: DataFrame,
    fetch: Callable[[Record], Iterable[Record]],
    schema: str,
    *,
    key: list[str],
    connections: int | None = None,
) -> DataFrame:
    """Apply ``fetch`` to each request and return the resulting rows with the given schema.

    Requests are partitioned by ``key`` across ``connections`` tasks (default: one per core) to
    limit load on the service. Results are emitted in small batches regardless of response size.
    Every action on the result calls the service again, so write or materialize it once.
    """
    num_partitions = (
        connections or requests.sparkSession.sparkContext.defaultParallelism
    )
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = (request for batch in batches for request in batch.to_pylist())
        results = (row for request in pending for row in fetch(request))
        while rows := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return requests.repartition(num_partitions, *key).mapInArrow(
        fetch_partition, result_schema
    )


def split_into_waves(
    requests: DataFrame, key: list[str], wave_size: int
) -> list[DataFrame]:
    """Split requests by key hash into one or more waves of up to roughly ``wave_size`` rows."""
    requests = materialize(requests)
    num_waves = max(-(-requests.count() // wave_size), 1)
    wave_expr = f"pmod(xxhash64({', '.join(key)}), {num_waves})"
    return [requests.where(f"{wave_expr} = {wave}") for wave in range(num_waves)]


def get_max_id(df: DataFrame, id_col: str) -> int:
    return df.selectExpr(f"coalesce(max({id_col}), 0)").first()[0]


def with_new_ids(df: DataFrame, id_col: str, max_id: int) -> DataFrame:
    """Add unique IDs greater than ``max_id``, increasing in row order within each partition."""
    return df.selectExpr(
        "*", f"{max_id + 1} + monotonically_increasing_id() AS {id_col}"
    )


ship_module_to_executors(__name__)
