"""Tests for weather ingest side effects and fetching, with fake transports and response bodies."""

from __future__ import annotations

import io
import urllib.error
from unittest import mock

import pyarrow.parquet as pq
import pytest

from skylift.plans.ingest.fetch import land_responses, live_weather_fetch, request_plan
from skylift.plans.ingest.hourly import response_validation
from skylift.plans.ingest.outcomes import (
    get_final_fetch_attempts,
    load_audit,
    run_skipped_cities,
)
from skylift.plans.ingest.weather_job import (
    RUN_REPORT,
    RunFailedError,
    live_weather_ingest,
    pending_load_preview,
    weather_ingest_append,
)
from skylift.schemas import INGEST_RUNS, LOCATIONS, WEATHER_DAILY, WEATHER_RESPONSES
from skylift.sources.fetching import DEFAULT_RETRY, RetryPolicy
from skylift.sources.responses import RESPONSE_QUARANTINE
from skylift.sources.weather_service import (
    PARAMETERS,
    fetch_weather,
    https_get,
    fetch_with_retries,
)
from tests.support.compare import sorted_values, values
from tests.support.plans import get_physical_plan, written_frames
from tests.support.tables import (
    DAY,
    days_ago,
    body,
    frame,
    land_file,
    location,
    make_response,
    make_run,
    weather,
)

NO_BACKOFF = RetryPolicy(backoff_seconds=0)
REQUEST = {
    "run_id": 1,
    "run_date": DAY,
    "city": "Arden",
    **dict.fromkeys(PARAMETERS, "a,b"),
}


@pytest.fixture
def landed(data_dir):
    """Land three runs: 1 succeeds for one of two cities, 2 has no known city, 3 is a dry run."""
    land_file(data_dir, LOCATIONS, [location("Brook", 0), location("Arden", 1)])
    land_file(
        data_dir,
        INGEST_RUNS,
        [make_run(1), make_run(2, cities="Nowhere"), make_run(3, dry_run=True)],
    )
    valid_body = body([f"{days_ago(7)}T00:00", f"{days_ago(6)}T00:00", f"{DAY}T00:00"])
    responses = [
        make_response(1, body=valid_body),
        make_response(2, city="Brook", body="<html>"),
        make_response(3, run_id=3, body=valid_body),
        make_response(4, run_id=3, city="Brook", body=valid_body),
    ]
    land_file(data_dir, WEATHER_RESPONSES, responses * 2)
    return data_dir


@pytest.fixture
def transport():
    """Fake a transport that serves the requested end date for Arden and times out otherwise."""

    def send(request, timeout_seconds):
        if request["city"] != "Arden":
            raise TimeoutError
        return (
            200,
            '{"hourly": {"time": ["%s"], "temperature_2m": [21]}}'
            % request["end_date"],
        )

    return send


def test_load_quarantines_reports_and_processes_each_run_once(
    spark, landed, warehouse, caplog
):
    loaded = weather_ingest_append(spark, landed, warehouse=warehouse)
    assert sorted(values(loaded, "city", "date")) == [
        ("Arden", days_ago(6)),
        ("Arden", DAY),
    ]
    quarantine = warehouse.table(RESPONSE_QUARANTINE).read()
    assert values(quarantine, "response_id", "verdict", "body") == [
        (2, "bad_json", "<html>")
    ]
    assert values(
        warehouse.table(RUN_REPORT).read().orderBy("run_id"), *RUN_REPORT.columns
    ) == [
        (1, "success", 2, 1, 2, None),
        (2, "no_cities", 0, 0, 0, ["Nowhere"]),
    ]
    assert "1 run(s) ended with no_cities" in caplog.text

    land_file(landed, INGEST_RUNS, [make_run(4)])
    land_file(landed, WEATHER_RESPONSES, [make_response(5, run_id=4)])
    assert values(
        weather_ingest_append(spark, landed, warehouse=warehouse), "date"
    ) == [DAY]
    assert warehouse.table(WEATHER_DAILY).read().count() == 3


def test_late_arriving_responses_are_loaded_and_update_run_report(
    spark, data_dir, warehouse
):
    land_file(data_dir, LOCATIONS, [location("Arden"), location("Brook", 1)])
    land_file(data_dir, INGEST_RUNS, [make_run(1)])
    late_responses = [
        make_response(1),
        make_response(2, city="Brook"),
        make_response(3, city="Brook", body="{"),
    ]
    for batch, new_cities in (
        ([make_response(1)], ["Arden"]),
        (late_responses, ["Brook"]),
        ([], []),
    ):
        land_file(data_dir, WEATHER_RESPONSES, batch)
        loaded = weather_ingest_append(spark, data_dir, warehouse=warehouse)
        assert values(loaded, "city") == new_cities
    assert values(warehouse.table(RESPONSE_QUARANTINE).read(), "response_id") == [3]
    assert values(warehouse.table(RUN_REPORT).read(), "skipped", "records") == [(0, 2)]


def test_preview_returns_only_pending_records_without_loading_them(
    spark, landed, warehouse
):
    def get_pending_records():
        preview = pending_load_preview(spark, landed, warehouse=warehouse).orderBy(
            "position"
        )
        return values(preview, "date", "total_records", "already_stored")

    land_file(
        landed, WEATHER_DAILY, [weather("Arden", days_ago(6))] * 2 + [weather("arden")]
    )
    assert get_pending_records() == [(days_ago(6), 2, 1), (DAY, 2, 1)]
    assert not [
        table
        for table in spark.catalog.listTables(warehouse.database)
        if table.namespace
    ]
    assert weather_ingest_append(spark, landed, warehouse=warehouse).count() == 2
    land_file(landed, WEATHER_RESPONSES, [make_response(9)])
    assert get_pending_records() == [(DAY, 1, 1)]


def test_skipped_cities_report_reason_from_latest_response(spark, data_dir):
    land_file(data_dir, LOCATIONS, [location(city) for city in "ABCDE"])
    land_file(data_dir, INGEST_RUNS, [make_run(1, cities="A,A,B,C,D,E,Nowhere")])
    responses = [
        make_response(1, city="A"),
        make_response(2, city="A", http_status=503),
        make_response(3, city="B", http_status=None),
        make_response(4, city="B", http_status=429),
        make_response(5, city="C", body=body([f"{days_ago(7)}T23:00"])),
        make_response(6, city="D", body=body(temperature_2m=[None])),
    ]
    land_file(data_dir, WEATHER_RESPONSES, responses * 2)
    skipped = run_skipped_cities(spark, data_dir).orderBy("city")
    assert values(skipped, "city", "reason", "tries", "response_id", "http_status") == [
        ("B", "http_error", 2, 4, 429),
        ("C", "out_of_range", 1, 5, 200),
        ("D", "no_temperature", 1, 6, 200),
        ("E", "no_response", 0, None, None),
    ]


def test_dry_run_previews_in_configured_order_and_writes_nothing(
    spark, landed, warehouse
):
    preview = weather_ingest_append(spark, landed, dry_run=True, warehouse=warehouse)
    assert values(preview.orderBy("position"), "city", "date", "total_records") == [
        ("Brook", days_ago(6), 4),
        ("Brook", DAY, 4),
        ("Arden", days_ago(6), 4),
    ]
    assert not [
        table
        for table in spark.catalog.listTables(warehouse.database)
        if table.namespace
    ]


def test_job_options_override_run_options(spark, landed):
    preview = weather_ingest_append(
        spark, landed, cities=" Arden", days=8, dry_run=True
    )
    assert values(preview, "city") == ["Arden"] * 3
    assert sorted(values(preview, "date")) == [days_ago(7), days_ago(6), DAY]


def test_validation_quarantines_each_response_once(spark, landed, warehouse):
    for _ in range(2):
        response_validation(spark, landed, warehouse=warehouse)
    assert values(warehouse.table(RESPONSE_QUARANTINE).read(), "response_id") == [2]


def test_request_plan_and_load_audit_log_failed_runs(spark, landed, warehouse, caplog):
    land_file(landed, WEATHER_RESPONSES, [make_response(9, run_id=7, http_status=503)])
    request_plan(spark, landed)
    load_audit(spark, landed, warehouse=warehouse)
    assert "failed with no_cities; the last is 2" in caplog.text
    assert "failed with no_records; the last is 7" in caplog.text
    assert spark.table(f"{warehouse.database}.load_audit").count() == 5


@pytest.mark.parametrize(
    ("answers", "results", "pauses"),
    [
        ([(200, "{}")], [200], []),
        ([(503, "busy")], [503], []),
        ([TimeoutError(), (200, "not json")], ["timeout", 200], [2]),
        ([ConnectionError()] * 5, ["connection"] * 3, [2, 4]),
    ],
)
def test_retries_only_timeouts_and_connection_errors(answers, results, pauses):
    transport = mock.Mock(side_effect=answers)
    with mock.patch("skylift.sources.fetching.time") as mock_time:
        attempts = list(fetch_with_retries(REQUEST, transport, DEFAULT_RETRY))
    assert [
        attempt.get("http_status") or attempt["failure"] for attempt in attempts
    ] == results
    assert mock_time.sleep.call_args_list == [mock.call(delay) for delay in pauses]
    transport.assert_called_with(REQUEST, 15)


def test_https_get_returns_http_errors_and_raises_network_errors():
    http_error = urllib.error.HTTPError("", 429, "", {}, io.BytesIO(b"slow down"))
    network_errors = [
        urllib.error.URLError(TimeoutError()),
        urllib.error.URLError("no route"),
    ]
    with mock.patch(
        "urllib.request.urlopen", side_effect=[http_error, *network_errors]
    ) as urlopen:
        assert https_get(REQUEST, 15) == (429, "slow down")
        for expected in (TimeoutError, ConnectionError):
            with pytest.raises(expected):
                https_get(REQUEST, 15)
    assert "&hourly=a%2Cb&" in urlopen.call_args.args[0]
    assert urlopen.call_args.kwargs == {"timeout": 15}


def test_live_fetch_lands_every_attempt_for_new_runs(
    spark, landed, warehouse, transport
):
    options = dict(
        warehouse=warehouse, transport=transport, policy=NO_BACKOFF, connections=2
    )
    final_attempts = get_final_fetch_attempts(
        live_weather_fetch(spark, landed, **options)
    ).filter("run_id = 1")
    assert sorted(values(final_attempts, "city", "attempts", "outcome")) == [
        ("Arden", 1, "fetched"),
        ("Brook", 3, "gave_up"),
    ]
    land_file(landed, INGEST_RUNS, [make_run(4, cities="Arden")])
    assert values(live_weather_fetch(spark, landed, **options), "run_id") == [4]
    assert (
        len(set(values(warehouse.table(WEATHER_RESPONSES).read(), "response_id"))) == 9
    )


def test_responses_land_in_batches_with_unique_ids(spark, landed, warehouse, transport):
    requests = request_plan(spark, landed).selectExpr("*", "end_date AS run_date")
    service = mock.Mock(
        side_effect=lambda batch: fetch_weather(batch, transport, NO_BACKOFF, 2)
    )
    ids = values(
        land_responses(requests, warehouse, service, per_wave=3), "response_id"
    )
    assert (service.call_count, len(ids), len(set(ids))) == (2, 8, 8)


@pytest.mark.parametrize("copies", [0, 2])
def test_land_responses_preserves_nulls_and_duplicates_without_shuffle(
    spark, warehouse, copies
):
    rows = [
        make_response(),
        make_response(body=""),
        make_response(http_status=None, body=None),
    ] * copies
    attempts = frame(spark, WEATHER_RESPONSES, rows).drop("response_id")
    with written_frames(spark) as writes:
        stored = land_responses(
            attempts.select("run_id", "city"), warehouse, lambda batch: attempts
        )
    assert sorted_values(stored.drop("response_id")) == sorted_values(attempts)
    assert len(set(values(stored, "response_id"))) == len(rows)
    (written_df,) = writes
    assert "Exchange" not in get_physical_plan(written_df)


def test_attempt_with_null_city_fails_entire_batch(spark, warehouse):
    attempts = frame(
        spark, WEATHER_RESPONSES, [make_response(), make_response(city=None)]
    ).drop("response_id")
    with pytest.raises(Exception, match="weather_responses.city is required"):
        land_responses(
            attempts.select("run_id", "city"), warehouse, lambda batch: attempts
        )
    assert warehouse.table(WEATHER_RESPONSES).read().isEmpty()


def test_single_connection_output_has_multiple_row_groups(spark, warehouse, tmp_path):
    template = frame(spark, WEATHER_RESPONSES, [make_response()]).drop(
        "response_id", "body"
    )
    numbered = template.selectExpr("*", "explode(sequence(1, 100000)) AS n")
    attempts = numbered.selectExpr(*template.columns, "sha2(string(n), 512) AS body")
    land_responses(template.select("run_id", "city"), warehouse, lambda batch: attempts)
    files = tmp_path.glob("*/weather_responses.parquet/[!.]*.parquet")
    assert sum(pq.ParquetFile(path).num_row_groups for path in files) > 2


def test_live_run_logs_missing_cities_and_sample_record(
    spark, landed, transport, caplog
):
    caplog.set_level("INFO", "skylift")
    options = {
        "today": DAY,
        "transport": transport,
        "policy": NO_BACKOFF,
        "connections": 2,
    }
    live_weather_ingest(spark, landed, cities="Arden,Brook,Nowhere", **options)
    for line in (
        "asked for 'Nowhere'",
        "skipped 'Brook': no_reply",
        "1 records",
        "Sample record",
    ):
        assert line in caplog.text


@pytest.mark.parametrize("dry_run", [False, True])
def test_live_run_requires_at_least_one_successful_city(
    spark, landed, transport, dry_run
):
    options = {
        "today": DAY,
        "dry_run": dry_run,
        "transport": transport,
        "policy": NO_BACKOFF,
    }
    result = live_weather_ingest(spark, landed, connections=2, **options)
    assert values(result, "city", "date", "weather_marketing_score") == [
        ("Arden", DAY, 9.0)
    ]
    with pytest.raises(RunFailedError, match="no_records"):
        live_weather_ingest(spark, landed, cities="Brook", connections=2, **options)
