"""Replay stored rows as a stream in time order, for backfills or testing on historical data."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.sources import files

_SMALLEST_FILE_ROWS = 20_000


def replay_in_batches(
    df: DataFrame, time_col: Column, root: str, num_batches: int = 2
) -> Iterator[DataFrame]:
    """Write `df` unchanged to a landing directory under `root` in roughly equal batches.

    After each batch, yield a stream over the landing directory for the caller to drain. Batches
    are ordered by `time_col`, an integer column, and rows with equal values share a batch.
    """
    spark = df.sparkSession
    staging_dir = f"{root}/waiting"
    landing_dir = f"{root}/landing"
    quantiles = [(index + 1) / num_batches for index in range(num_batches)]
    upper_bounds, row_count = df.agg(
        F.percentile_approx(time_col, quantiles, 100), F.count("*")
    ).first()
    batch_index = sum(
        ((time_col > bound).cast("int") for bound in (upper_bounds or [])[:-1]),
        F.lit(0),
    )
    rows_per_core = row_count // (num_batches * spark.sparkContext.defaultParallelism)
    writer = df.withColumn("delivery", batch_index).write.partitionBy("delivery")
    writer.option("maxRecordsPerFile", max(rows_per_core, _SMALLEST_FILE_ROWS)).parquet(
        staging_dir
    )

    files.make_dirs(spark, landing_dir)
    for index in range(num_batches):
        if files.exists(spark, f"{staging_dir}/delivery={index}"):
            files.move(
                spark, f"{staging_dir}/delivery={index}", f"{landing_dir}/{index}"
            )
        reader = (
            files.stream_reader(spark)
            .schema(df.schema)
            .option("recursiveFileLookup", True)
        )
        yield reader.parquet(landing_dir)
