"""Input table schemas. Output tables are declared alongside the jobs that write them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

_NOT_NULL_SUFFIX = " not null"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's name, its columns and SQL types, and whether it is partitioned by ``date``."""

    name: str
    fields: Mapping[str, str]
    by_date: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def types(self) -> dict[str, str]:
        return {
            name: dtype.removesuffix(_NOT_NULL_SUFFIX)
            for name, dtype in self.fields.items()
        }

    @property
    def required(self) -> list[str]:
        return [
            name
            for name, dtype in self.fields.items()
            if dtype.endswith(_NOT_NULL_SUFFIX)
        ]

    @property
    def ddl(self) -> str:
        """The schema as Spark DDL. Parquet does not keep constraints, so writers enforce them."""
        return ", ".join(f"{name} {dtype}" for name, dtype in self.types.items())

    def pick(self, *names: str) -> dict[str, str]:
        """Return a subset of the fields for declaring a derived table."""
        return {name: self.fields[name] for name in names}


CITY_DAY_KEY = ["city", "date"]
CAMPAIGN_DAY_KEY = ["campaign_id", "date"]
SOURCE_KEY = ["brand", "channel"]

# Hourly variable names from the weather API. Units: degrees Celsius, mm, km/h and percent.
HOURLY_VARIABLES = [
    "temperature_2m",
    "precipitation",
    "windspeed_10m",
    "relativehumidity_2m",
]

DAILY_MEASURES = [
    "temp_max_c",
    "temp_min_c",
    "temp_mean_c",
    "total_precipitation_mm",
    "max_windspeed_kmh",
    "mean_humidity_pct",
]
DAILY_SIGNALS = ["feels_like_category", "is_rainy_day", "weather_marketing_score"]

CAMPAIGN_MEASURES = ["spend", "impressions", "clicks", "conversions"]

LOCATIONS = TableSpec(
    "locations",
    {
        "city": "string not null",
        "lat": "double not null",
        "lon": "double not null",
        "location_order": "bigint not null",
    },
)

INGEST_RUNS = TableSpec(
    "ingest_runs",
    {
        "run_id": "bigint not null",
        "run_date": "date not null",
        "scheduled_at": "timestamp_ntz not null",
        "cities": "string",
        "lookback_days": "int",
        "dry_run": "boolean not null",
    },
)

WEATHER_RESPONSES = TableSpec(
    "weather_responses",
    {
        "response_id": "bigint not null",
        "run_id": "bigint not null",
        "run_date": "date not null",
        "city": "string not null",
        "attempt": "int not null",
        "fetched_at": "timestamp_ntz not null",
        "failure": "string",
        "http_status": "int",
        "body": "string",
    },
)

HOURLY_READINGS = TableSpec(
    "hourly_readings",
    {
        "city": "string not null",
        "time": "string",
        **dict.fromkeys(HOURLY_VARIABLES, "double"),
        "received_at": "timestamp_ntz not null",
    },
)

WEATHER_DAILY = TableSpec(
    "weather_daily",
    {
        "city": "string not null",
        "date": "date not null",
        "lat": "double not null",
        "lon": "double not null",
        "temp_max_c": "double",
        "temp_min_c": "double",
        "temp_mean_c": "double not null",
        "total_precipitation_mm": "double not null",
        "max_windspeed_kmh": "double",
        "mean_humidity_pct": "double",
        "feels_like_category": "string not null",
        "is_rainy_day": "boolean not null",
        "weather_marketing_score": "double not null",
        "pipeline_run_date": "date not null",
    },
    by_date=True,
)

STAGED_RECORDS = TableSpec(
    "staged_records",
    {"record_id": "bigint not null", "load_id": "bigint not null", "payload": "string"},
)

CAMPAIGN_DAILY = TableSpec(
    "campaign_daily",
    {
        "campaign_id": "bigint not null",
        "brand": "string not null",
        "channel": "string not null",
        "city": "string",
        "date": "date not null",
        "spend": "decimal(18,2)",
        "impressions": "bigint",
        "clicks": "bigint",
        "conversions": "bigint",
    },
    by_date=True,
)

CAMPAIGN_UPDATES = TableSpec(
    "campaign_updates",
    {
        "update_id": "bigint not null",
        **CAMPAIGN_DAILY.fields,
        "pulled_at": "timestamp_ntz not null",
    },
)

SYNC_STATUS = TableSpec(
    "sync_status",
    {
        "status_id": "bigint not null",
        "brand": "string not null",
        "channel": "string not null",
        "checked_at": "timestamp_ntz not null",
        "last_synced_at": "timestamp_ntz",
        "connected": "boolean not null",
        "detail": "string",
    },
)

DASHBOARD_REQUESTS = TableSpec(
    "dashboard_requests",
    {
        "request_id": "bigint not null",
        "brand": "string not null",
        "viewed_on": "date not null",
        "range_tab": "string",
        "custom_start": "date",
        "custom_end": "date",
    },
)
