"""Spark session configuration, plus helpers for checkpointing, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Largest file split that a scan task can sort or aggregate without rebalancing first.
_SMALL_SPLIT_BYTES = 16 << 20

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Every micro-batch writes small checkpoints, so let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning and codegen overhead, which streaming queries incur on every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}

_DEFAULT_CONFIG = {
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike legacy INT96, this encoding has column statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sorted readings are a third smaller with zstd than with Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # Readings compress to a few bytes each, so even small inputs benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A million readings take 8 MB on disk, but 40x that in memory when a task sorts them.
    "spark.sql.files.maxPartitionBytes": "8m",
    # For the same reason, joins must split a skewed station's partition well below 256 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # Shuffled samples have repeated labels, so they expand by a similar factor in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Let AQE coalesce cached plans so small batches don't cache and write too many partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def build_session(
    app_name: str = "docktide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set the master and resources through `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return apply_defaults(
        builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    )


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default config without overriding values that are already set."""
    defaults = dict(_DEFAULT_CONFIG)
    if _is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def limit_task_size(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance `rows` if needed so each task can aggregate its partition by `keys` in memory.

    This is a no-op when the session uses small file splits. Otherwise, rows are shuffled straight
    after the scan and AQE sizes the partitions. Partitioning on a hash column rather than on the
    keys themselves lets Spark split a hot key across multiple tasks.
    """
    spark = rows.sparkSession
    to_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    if (
        to_bytes(spark.conf.get("spark.sql.files.maxPartitionBytes"))
        <= _SMALL_SPLIT_BYTES
    ):
        return rows
    hash_bucket = F.pmod(F.xxhash64(*keys), F.lit(1 << 16))
    return (
        rows.withColumn("_hash", hash_bucket).hint("rebalance", "_hash").drop("_hash")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may go without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="docktide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working directory path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/docktide/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate lineage. The checkpoint survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context. Blocks lost with an executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently. Errors are raised only after all finish."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
