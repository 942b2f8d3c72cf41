"""Read archived feed fetches from a landing directory in batch or streaming mode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import clock
from docktide.session import apply_defaults
from docktide.sources import files

FORMATS = ("json", "parquet", "documents")


def read_fetches(
    spark: SparkSession,
    landing_dir: str,
    file_format: str = "json",
    streaming: bool = False,
) -> DataFrame:
    """Read JSON Lines, Parquet files or raw feed documents as `schemas.FEED_FETCHES` rows."""
    apply_defaults(spark)
    reader = files.stream_reader(spark) if streaming else spark.read
    if file_format == "documents":
        return _documents_to_fetches(reader.text(landing_dir, wholetext=True))
    reader = reader.schema(schemas.to_ddl(schemas.FEED_FETCHES)).option(
        "mode", "FAILFAST"
    )
    return reader.format(file_format).load(landing_dir)


def _documents_to_fetches(documents: DataFrame) -> DataFrame:
    """Convert downloaded feed documents, one per file, to successful fetch records.

    The file name is used as the URL, so it identifies the feed. The file's modification time is
    used as the fetch time and, truncated to the minute, as the run ID.
    """
    modified_at = F.unix_seconds("_metadata.file_modification_time")
    return documents.select(
        F.xxhash64("_metadata.file_path").alias("fetch_id"),
        clock.period_start(modified_at, clock.MINUTE).alias("run_id"),
        F.col("_metadata.file_name").alias("url"),
        modified_at.alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.lit(None).cast("string").alias("fetch_error"),
        F.lit(None).cast("double").alias("elapsed_seconds"),
        F.col("value").alias("body"),
    )
