"""Exact top-k inner-product search with dual cover trees.

Queries and data are each hash-partitioned into blocks by id, so duplicate vectors do not cause
skew. A task indexes one block of each and runs a dual-tree search (`cover_tree`), returning at
most k results per query. These are then merged across the data blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.llm import ragged
from docktide.llm.cluster import prepare_workers, get_shuffle_partitions
from docktide.llm.cover_tree import LEAF_SIZE, NO_SCORE, CoverTree, DualTreeSearch

# The inner product of two vectors with norms below this fits in a long.
MAX_NORM = 2.0**31

_BLOCK_PAIR_KEYS = ("query_block", "data_block")
_RESULT_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component x to the integer `floor(scale * x)`, or null if it is not finite."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < float("inf"), F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 16_384,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return the top `k` matches per query: `query_id`, 1-based `rank`, `vec_id` and `score`.

    A query never matches its own id. Vectors are integer arrays, scores are exact, and ties go to
    the smaller id. A row is dropped if its id, its vector or any component is null, or if its norm
    is at least `MAX_NORM`. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the lexicographically greatest vector. Other columns are ignored, and the result is empty if
    either input is empty.
    """
    spark = data.sparkSession
    prepare_workers(spark)
    n_query_blocks, n_data_blocks = (
        max(1, -(-df.count() // block_rows)) for df in (queries, data)
    )
    # Block pairs are small but compute-heavy, so their partitions must not be coalesced by size.
    n_partitions = min(
        4 * n_query_blocks * n_data_blocks, 16 * get_shuffle_partitions(spark)
    )

    def partition_by_block_pair(
        df: DataFrame,
        block_col: str,
        n_blocks: int,
        other_block_col: str,
        n_other_blocks: int,
    ) -> DataFrame:
        rows = df.select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<long>").alias("vector"),
        ).filter(
            F.col("id").isNotNull()
            & F.forall("vector", lambda value: value.isNotNull())
        )
        rows = rows.withColumn(
            block_col, F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
        )
        rows = rows.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.lit(n_other_blocks - 1)))
        )
        return rows.repartition(n_partitions, *_BLOCK_PAIR_KEYS)

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        dense_blocks = _to_dense_matrix(query_block), _to_dense_matrix(data_block)
        columns = [np.empty(0, np.int64)] * 3
        if all(len(ids) for ids, _ in dense_blocks):
            query_tree, data_tree = (
                CoverTree(*block, leaf_size) for block in dense_blocks
            )
            top_k = DualTreeSearch(query_tree, data_tree, k)
            has_score = top_k.scores != NO_SCORE
            columns = [
                query_tree.ids[has_score.nonzero()[0]],
                top_k.ids[has_score],
                top_k.scores[has_score],
            ]
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    query_blocks = partition_by_block_pair(
        queries, "query_block", n_query_blocks, "data_block", n_data_blocks
    )
    data_blocks = partition_by_block_pair(
        data, "data_block", n_data_blocks, "query_block", n_query_blocks
    )
    candidates = (
        query_blocks.groupBy(*_BLOCK_PAIR_KEYS)
        .cogroup(data_blocks.groupBy(*_BLOCK_PAIR_KEYS))
        .applyInArrow(search_block_pair, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _to_dense_matrix(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct ids in ascending order and a dense matrix of their vectors."""
    values, offsets = ragged.flatten_lists(block["vector"].combine_chunks())
    lengths = np.diff(offsets)
    vectors = np.zeros((len(block), lengths.max(initial=1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = values.to_numpy()
    has_valid_norm = np.linalg.norm(vectors, axis=1) < MAX_NORM
    ids = block["id"].to_numpy()[has_valid_norm]
    vectors = vectors[has_valid_norm]

    order = np.lexsort((*-vectors.T[::-1], ids))
    ids, first_indices = np.unique(ids[order], return_index=True)
    return ids, vectors[order[first_indices]]
