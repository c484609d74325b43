"""Distributed ingestion from the hourly weather API."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

from skylift.clock import local_now
from skylift.schemas import WEATHER_RESPONSES, TableSpec
from skylift.session import ship_module_to_executors
from skylift.sources.fetching import DEFAULT_RETRY, Record, RetryPolicy, map_requests

# The public API endpoint and the request columns sent as query parameters.
ENDPOINT = "https://api.open-meteo.com/v1/forecast"
PARAMETERS = ("latitude", "longitude", "hourly", "start_date", "end_date", "timezone")

Transport = Callable[[Record, float], tuple[int, str | None]]
"""Sends a request with a timeout. Returns status and body; raises ``OSError`` on no response."""

_FETCH_ATTEMPTS = TableSpec(
    "tries", WEATHER_RESPONSES.pick(*WEATHER_RESPONSES.columns[1:])
)


def https_get(request: Record, timeout_seconds: float) -> tuple[int, str]:
    """Call the live API and return the status and body, including for HTTP error responses."""
    query = urllib.parse.urlencode({name: request[name] for name in PARAMETERS})
    try:
        try:
            response = urllib.request.urlopen(
                f"{ENDPOINT}?{query}", timeout=timeout_seconds
            )
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, http.client.HTTPException) as error:
        timed_out = isinstance(getattr(error, "reason", None), TimeoutError)
        raise (TimeoutError if timed_out else ConnectionError)(str(error)) from error


def fetch_with_retries(
    request: Record, transport: Transport, policy: RetryPolicy
) -> Iterator[Record]:
    """Yield one record per attempt. Any HTTP response, including a 5xx, stops the retries."""
    request_metadata = {name: request[name] for name in ("run_id", "run_date", "city")}
    for attempt in policy.attempts():
        try:
            status, body = transport(request, policy.timeout_seconds)
            result = {"http_status": status, "body": body}
        except OSError as error:
            result = {
                "failure": (
                    "timeout" if isinstance(error, TimeoutError) else "connection"
                )
            }
        yield {
            **request_metadata,
            "attempt": attempt,
            "fetched_at": local_now(),
            **result,
        }
        if "http_status" in result:
            return


def fetch_weather(
    requests: DataFrame,
    transport: Transport = https_get,
    policy: RetryPolicy = DEFAULT_RETRY,
    connections: int | None = None,
) -> DataFrame:
    """Send the planned requests and return one row per attempt. Failures are isolated per city."""
    return map_requests(
        requests,
        lambda request: fetch_with_retries(request, transport, policy),
        _FETCH_ATTEMPTS.ddl,
        key=["run_id", "city"],
        connections=connections,
    )


ship_module_to_executors(__name__)
