"""Test row builders that supply default values for unspecified columns."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skylift import schemas
from skylift.schemas import TableSpec

INPUT_TABLES = [
    value for value in vars(schemas).values() if isinstance(value, TableSpec)
]

DAY = date(2026, 6, 30)
NIGHT = datetime(2026, 7, 1, 2, 0)

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}


def days_ago(days: int) -> date:
    return DAY - timedelta(days)


def _to_arrow_table(table: TableSpec, rows: Sequence[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in table.types.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, table: TableSpec, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def land_file(data_dir: str | Path, table: TableSpec, rows: Sequence[dict]) -> Path:
    """Write rows to a new Parquet file in the table's directory and return its path."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{uuid.uuid4().hex}.parquet"
    pq.write_table(_to_arrow_table(table, rows), path)
    return path


def location(city: str = "Arden", order: int = 0, **given: object) -> dict:
    return {"city": city, "lat": 10.0, "lon": 70.0, "location_order": order, **given}


def make_run(run_id: int = 1, **given: object) -> dict:
    return {
        "run_id": run_id,
        "run_date": DAY,
        "scheduled_at": NIGHT,
        "dry_run": False,
        **given,
    }


def body(times: Sequence[str] = (f"{DAY}T12:00",), **hourly_arrays: object) -> str:
    hourly = {
        "time": list(times),
        "temperature_2m": [23.0] * len(times),
        **hourly_arrays,
    }
    return json.dumps({"hourly": hourly})


def make_response(response_id: int = 1, **given: object) -> dict:
    return {
        "response_id": response_id,
        "run_id": 1,
        "run_date": DAY,
        "city": "Arden",
        "attempt": 1,
        "fetched_at": NIGHT,
        "http_status": 200,
        "body": body(),
        **given,
    }


def make_reading(time: str | None = f"{DAY}T12:00", **given: object) -> dict:
    return {
        "city": "Arden",
        "time": time,
        "temperature_2m": 23.0,
        "received_at": NIGHT,
        **given,
    }


def weather(
    city: str = "Arden", day: date = DAY, score: float = 10.0, **given: object
) -> dict:
    return {
        "city": city,
        "date": day,
        "lat": 10.0,
        "lon": 70.0,
        "temp_max_c": 26.0,
        "temp_min_c": 20.0,
        "temp_mean_c": 23.0,
        "total_precipitation_mm": 0.0,
        "max_windspeed_kmh": 10.0,
        "mean_humidity_pct": 50.0,
        "feels_like_category": "Mild",
        "is_rainy_day": False,
        "weather_marketing_score": score,
        "pipeline_run_date": DAY,
        **given,
    }


def staged(record_id: int, record: dict | str | None, load_id: int = 1) -> dict:
    payload = json.dumps(record, default=str) if isinstance(record, dict) else record
    return {"record_id": record_id, "load_id": load_id, "payload": payload}


def make_campaign(
    channel: str = "search", day: date = DAY, spend: str | None = "100", **given: object
) -> dict:
    return {
        "campaign_id": 1,
        "brand": "Acme",
        "channel": channel,
        "city": "Arden",
        "date": day,
        "spend": None if spend is None else Decimal(spend),
        "impressions": 1000,
        "clicks": 100,
        "conversions": 10,
        **given,
    }


def update(update_id: int, hours_later: float = 0, **given: object) -> dict:
    pulled_at = NIGHT + timedelta(hours=hours_later)
    return {"update_id": update_id, **make_campaign(**given), "pulled_at": pulled_at}


def make_sync_check(
    status_id: int, hours_later: float = 0, connected: bool = True, **given: object
) -> dict:
    checked_at = NIGHT + timedelta(hours=hours_later)
    return {
        "status_id": status_id,
        "brand": "Acme",
        "channel": "search",
        "checked_at": checked_at,
        "last_synced_at": checked_at if connected else None,
        "connected": connected,
        **given,
    }
