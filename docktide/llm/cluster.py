"""Cluster utilities for corpus operators: code distribution, batch sizes and staging tables."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import resources

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm import ragged
from docktide.llm.columns import with_struct_fields
from docktide.schemas import Schema, to_ddl
from docktide.session import new_work_dir
from docktide.sources import files

# To bound memory use, a task processes this much text at a time, or a single longer document.
SLICE_BYTES = 4 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship docktide to Python workers, and limit the Arrow batch size unless already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        # Spark closes a batch only after it exceeds the limit, so leave headroom for the last row.
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES * 15 // 16))
    if spark.sparkContext not in _prepared_contexts:
        path = f"{new_work_dir(spark, 'code')}/docktide-{uuid.uuid4().hex}.zip"
        files.write_bytes(spark, path, _zip_sources())
        spark.sparkContext.addPyFile(path)
        _prepared_contexts.add(spark.sparkContext)


def _zip_sources() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        queue = [("docktide", resources.files("docktide"))]
        for name, entry in queue:
            if entry.is_dir():
                queue += [(f"{name}/{child.name}", child) for child in entry.iterdir()]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    return buffer.getvalue()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the user tunes to the data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared work directory as Parquet and read it back.

    This truncates its lineage and survives executor loss. Unlike a checkpoint, the table is
    compressed, supports column pruning, and gives Spark a size for choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("parquet.block.size", 16 << 20).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def iter_batch_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch of texts or id lists into slices of up to `max_bytes`, keeping rows whole."""
    is_list = pa.types.is_nested(values.type)
    offsets = (
        4 * ragged.flatten_lists(values)[1]
        if is_list
        else ragged.strings_to_bytes(values)[1]
    )
    return (slice(*bounds) for bounds in ragged.iter_row_chunks(offsets, max_bytes))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Mapping],
    schema: Schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns that `compute` derives from slices of `input_col`.

    Only `input_col` is sent to Python, and nothing is shuffled.
    """
    prepare_workers(df.sparkSession)

    @F.arrow_udf(to_ddl(schema))
    def compute_udf(values: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(dict(compute(values[chunk])))
            for chunk in iter_batch_slices(values, slice_bytes)
        ]
        # Workers are reused across tasks, and both allocators would otherwise retain peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return pa.concat_batches(batches).select(list(schema)).to_struct_array()

    return with_struct_fields(df, compute_udf(input_col))
