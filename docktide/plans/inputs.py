"""Input readers and warehouse setup shared by the plans."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from docktide.operators.dimension import get_latest_info
from docktide.operators.fact import build_fact
from docktide.session import new_work_dir
from docktide.sources.extract import read_extract
from docktide.sources.warehouse import Warehouse

# Snapshot time of the extracts. Plans use it as the current time unless `as_of` is passed.
AS_OF = datetime(2025, 4, 30, 22, tzinfo=UTC)


def raw_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw station status extract."""
    return read_extract(spark, data_dir, "raw_station_status")


def raw_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw station info extract."""
    return read_extract(spark, data_dir, "raw_station_info")


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bounding boxes that map coordinates to districts."""
    return read_extract(spark, data_dir, "city_zones")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the availability fact table from the raw status extract without materializing it."""
    return build_fact(raw_status(spark, data_dir))


def stations(spark: SparkSession, data_dir: str, *attributes: str) -> DataFrame:
    """Return one row per station with the latest values of the given attributes."""
    return get_latest_info(raw_info(spark, data_dir), attributes).drop(
        "ingestion_timestamp"
    )


def create_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    """Create an empty warehouse in the session's shared directory."""
    return Warehouse(spark, new_work_dir(spark, purpose))
