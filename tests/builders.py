"""Builders for small test DataFrames. All stations, addresses and values are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docktide import schemas
from docktide.operators.fact import build_fact

# Tuesday 2023-11-14 00:00:00 UTC.
T0 = 1_699_920_000
DAY0 = date(2023, 11, 14)
HOUR = 3_600
DAY = 86_400

STATUS_URL = "https://town.example/station_status.json"
INFO_URL = "https://town.example/station_information.json"


def at(epoch: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=epoch)


NOW = at(T0 + 22 * HOUR)


def make_df(
    spark: SparkSession, schema: schemas.Schema, rows: Iterable[dict]
) -> DataFrame:
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))
    return spark.createDataFrame(table, spark_schema)


def collect_records(df: DataFrame, *order_cols: str) -> list[dict]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    return (df.orderBy(*order_cols) if order_cols else df).toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [
        tuple(row.values()) for row in collect_records(df.select(*columns), *columns)
    ]


def make_reading(
    station="1", time=T0, bikes=5, docks=15, polled=None, **overrides
) -> dict:
    polled = time if polled is None else polled
    return {
        "station_id": station,
        "num_bikes_available": bikes,
        "num_bikes_available_types": json.dumps(
            [{"mechanical": bikes - 1}, {"ebike": 1}]
        ),
        "num_docks_available": docks,
        "is_installed": 1,
        "is_returning": 1,
        "is_renting": 1,
        "last_reported": time,
        "ingestion_timestamp": polled,
        "api_last_updated": polled,
        "ingestion_date": DAY0,
        "raw_message": "",
    } | overrides


def make_station_info(station="1", polled=T0, name="Mill Lane", **overrides) -> dict:
    return {
        "station_id": station,
        "station_code": "100",
        "name": name,
        "lat": 48.5,
        "lon": 2.5,
        "capacity": 20,
        "rental_methods": '["CREDITCARD"]',
        "ingestion_timestamp": polled,
        "api_last_updated": polled,
        "ingestion_date": DAY0,
        "raw_message": "",
    } | overrides


def zone(zone_id, min_lat, max_lat, min_lon, max_lon) -> dict:
    bounds = {
        "min_lat": min_lat,
        "max_lat": max_lat,
        "min_lon": min_lon,
        "max_lon": max_lon,
    }
    return {
        "zone_id": zone_id,
        "arrondissement": f"district {zone_id}",
        "quartier": None,
    } | bounds


def document(*stations, **envelope) -> str:
    return json.dumps(
        {"last_updated": T0, "data": {"stations": list(stations)}} | envelope
    )


def call(body, fetch_id=1, url=STATUS_URL, **overrides) -> dict:
    return {
        "fetch_id": fetch_id,
        "run_id": 1,
        "url": url,
        "fetched_at": T0 + 5,
        "http_status": 200,
        "fetch_error": None,
        "elapsed_seconds": 0.2,
        "body": body,
    } | overrides


def message(value, offset=0, topic="station-status") -> dict:
    return {
        "topic": topic,
        "partition_id": 0,
        "msg_offset": offset,
        "appended_at": at(T0 + offset),
        "msg_key": b"ignored",
        "msg_value": json.dumps(value).encode() if isinstance(value, dict) else value,
    }


def sample(offset_seconds, value, metric="messages_consumed_total", **labels) -> dict:
    labels = list((labels or {"job": "consumer"}).items())
    return {
        "metric": metric,
        "labels": labels,
        "ts": at(T0 + offset_seconds),
        "sample_value": value,
    }


def raw_status(spark, rows) -> DataFrame:
    return make_df(spark, schemas.RAW_STATUS, rows)


def make_fact_df(spark, rows) -> DataFrame:
    return build_fact(raw_status(spark, rows))


def raw_info(spark, rows) -> DataFrame:
    return make_df(spark, schemas.RAW_INFO, rows)


def zones(spark, rows) -> DataFrame:
    return make_df(spark, schemas.CITY_ZONES, rows)


def calls(spark, rows) -> DataFrame:
    return make_df(spark, schemas.FEED_FETCHES, rows)


def logged(spark, rows) -> DataFrame:
    return make_df(spark, schemas.TOPIC_MESSAGES, rows)


def samples(spark, rows) -> DataFrame:
    return make_df(spark, schemas.METRIC_SAMPLES, rows)


class LandingDir:
    """A directory that tests append Parquet files to and read as a streaming source."""

    def __init__(self, spark: SparkSession, path, schema: schemas.Schema):
        self.spark = spark
        self.folder = str(path)
        self.schema = schema

    def deliver(self, rows: Iterable[dict]) -> DataFrame:
        make_df(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )
        return self.stream()

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(schemas.to_ddl(self.schema)).parquet(
            self.folder
        )
