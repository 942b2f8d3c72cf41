"""Read a directory of telemetry extracts, with one Parquet file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from docktide import schemas
from docktide.session import apply_defaults
from docktide.sources import files

SCHEMAS = {
    "raw_station_status": schemas.RAW_STATUS,
    "raw_station_info": schemas.RAW_INFO,
    "feed_fetches": schemas.FEED_FETCHES,
    "topic_messages": schemas.TOPIC_MESSAGES,
    "city_zones": schemas.CITY_ZONES,
    "collector_events": schemas.COLLECTOR_EVENTS,
    "metric_samples": schemas.METRIC_SAMPLES,
}


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet` with its declared schema."""
    reader = apply_defaults(spark).read.schema(schemas.to_ddl(SCHEMAS[name]))
    return reader.parquet(f"{data_dir}/{name}.parquet")


def stream_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet` as a stream.

    The file stream source rejects a path to a single file. The braces turn the path into a glob
    pattern, which matches either a file or a directory.
    """
    reader = files.stream_reader(apply_defaults(spark)).schema(
        schemas.to_ddl(SCHEMAS[name])
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
