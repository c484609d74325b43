"""Distributed data source for advertising, analytics and email platforms.

Each platform has its own API and authentication, so the caller supplies the connector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from skylift.clock import local_now
from skylift.schemas import CAMPAIGN_DAILY, SOURCE_KEY, TableSpec
from skylift.session import ship_module_to_executors
from skylift.sources.fetching import DEFAULT_RETRY, Record, RetryPolicy, map_requests

Connector = Callable[[Record, float], Iterable[Record]]
"""Takes a request for one ``brand``, ``channel`` and ``date``, and a timeout in seconds.

Yields one record per campaign: ``campaign_id``, ``city`` and the four measures. Raises
``TimeoutError`` or ``ConnectionError`` for retryable failures. Any other error, such as a malformed
record, is recorded as a failure of that source and does not affect other sources.
"""

_PULL_RESULTS = TableSpec(
    "pulled",
    {
        **CAMPAIGN_DAILY.fields,
        "pulled_at": "timestamp_ntz",
        "succeeded": "boolean",
        "detail": "string",
    },
)

_RESULT_TYPES = {
    "campaign_id": pa.int64(),
    "city": pa.string(),
    "spend": pa.decimal128(18, 2),
    "impressions": pa.int64(),
    "clicks": pa.int64(),
    "conversions": pa.int64(),
}


def _checked(result: Record) -> Record:
    """Return a result's known fields. Raise on a failed or lossy cast or a null ``campaign_id``."""
    fields = {name: result.get(name) for name in _RESULT_TYPES}
    converted = pa.scalar(fields, pa.struct(_RESULT_TYPES)).as_py()
    if converted != fields or fields["campaign_id"] is None:
        raise ValueError(f"Not a campaign's result: {fields}")
    return converted


def pull_request(
    request: Record, connector: Connector, policy: RetryPolicy
) -> Iterator[Record]:
    """Yield the results for one request, followed by a status record with ``succeeded`` set.

    A retry may repeat results already yielded by a failed attempt. The feed tolerates duplicates.
    """
    request_key = {name: request[name] for name in (*SOURCE_KEY, "date")}
    last_error = None
    for _ in policy.attempts():
        try:
            pulled_at = local_now()
            for result in connector(request, policy.timeout_seconds):
                yield {**_checked(result), **request_key, "pulled_at": pulled_at}
            last_error = None
        except Exception as error:
            last_error = error
        if not isinstance(last_error, TimeoutError | ConnectionError):
            break
    detail = f"{type(last_error).__name__}: {last_error}" if last_error else None
    yield {
        **request_key,
        "pulled_at": local_now(),
        "succeeded": last_error is None,
        "detail": detail,
    }


def pull_results(
    requests: DataFrame,
    connector: Connector,
    policy: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
) -> DataFrame:
    """Run the requests. ``succeeded`` is null except on the one status row per request."""
    return map_requests(
        requests,
        lambda request: pull_request(request, connector, policy),
        _PULL_RESULTS.ddl,
        key=[*SOURCE_KEY, "date"],
        connections=connections,
    )


ship_module_to_executors(__name__)
