"""Distributed inverted index of segment subsets for finding set similarity join candidates.

Signatures far outnumber documents, so they are pre-aggregated within each task and shuffled as
arrays, one row per index shard. Regardless of a signature's frequency, a shard receives it only
once per batch of sets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from docktide.llm import ragged
from docktide.llm.cluster import get_shuffle_partitions, iter_batch_slices
from docktide.llm.shingles import SegmentPartition, Sets, ShingleSimilarity

# Target number of signatures per index shard.
_SIGNATURES_PER_SHARD = 1 << 20
_NO_OWNER = 0


def find_candidate_sets(
    texts: DataFrame, similarity: ShingleSimilarity, total_shingles: int
) -> DataFrame:
    """Return the `key` of each set that has no zero-cost probe allocation.

    A set with more unique subsets than the maximum allowed difference cannot match another set.
    This prunes most of a corpus before any sets are stored or any deletions are indexed.
    """
    num_shards = _shard_count(texts, total_shingles // 2)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                sets = Sets.of_texts(batch["text"][batch_slice], similarity.width)
                keys, rows = np.unique(sets.keys(), return_index=True)
                for partition in similarity.partitions(sets.take(rows)):
                    required_unique = (
                        similarity.differences(
                            sets.sizes[rows[partition.rows]], partition.bands
                        )
                        + 1
                    )
                    yield _build_subset_postings(
                        partition, keys[partition.rows], required_unique, num_shards
                    )

    # Few subsets are shared, so aggregating the counts by set needs fewer shards.
    num_set_shards = _shard_count(texts, total_shingles // 32)
    base_schema = "shard int, key array<long>, band array<byte>, spare array<int>"
    postings = texts.select("text").mapInArrow(
        emit_postings, f"{base_schema}, code array<int>"
    )
    shared_counts = _group_by_shard(postings, num_shards).applyInArrow(
        lambda shard: _count_shared_subsets(shard, num_set_shards),
        f"{base_schema}, shared array<long>",
    )
    return _group_by_shard(shared_counts, num_set_shards).applyInArrow(
        _find_sets_over_budget, "key long"
    )


def _build_subset_postings(
    partition: SegmentPartition,
    keys: np.ndarray,
    required_unique: np.ndarray,
    num_shards: int,
) -> pa.RecordBatch:
    """Build subset postings, each with its set's remaining budget of shared subsets in `spare`.

    Subsets that are empty or duplicated within the batch are counted as shared before the shuffle.
    """
    is_empty = (
        np.bincount(partition.segment_of, minlength=len(partition.signatures)) == 0
    )
    distinct, inverse, counts = np.unique(
        partition.signatures, return_inverse=True, return_counts=True
    )
    is_locally_unique = (counts[inverse] == 1) & ~is_empty
    budgets = ragged.row_sums(is_locally_unique, partition.offsets) - required_unique
    # A set that is already over budget must be emitted even if it has no subset postings left.
    over_budget = np.flatnonzero(budgets < 0)
    duplicates = distinct[counts > 1]
    signatures = np.concatenate(
        [
            partition.signatures[is_locally_unique],
            keys[over_budget].view(np.uint64),
            duplicates,
        ]
    )
    rows = np.concatenate(
        [
            ragged.row_indices(partition.offsets)[is_locally_unique],
            over_budget,
            np.full(len(duplicates), -1),
        ]
    )
    codes = _codes(signatures, num_shards)
    return _pack_by_shard(
        codes >> 32,
        key=np.append(keys, _NO_OWNER)[rows],
        band=np.append(partition.bands, -1).astype(np.int8)[rows],
        spare=np.append(budgets, 0).astype(np.int32)[rows],
        code=codes.astype(np.int32),
    )


def _count_shared_subsets(shard: pa.Table, num_set_shards: int) -> pa.Table:
    """Count each set's subsets in this shard that also occur in another set."""
    postings, offsets = _sort_postings_by_code(shard)
    keys, starts = postings["key"], offsets[:-1]
    is_shared = np.minimum.reduceat(keys, starts) != np.maximum.reduceat(keys, starts)
    keep_mask = np.repeat(is_shared, np.diff(offsets)) | (postings["spare"] < 0)
    filtered_postings = pa.table(postings).filter(keep_mask & (postings["band"] >= 0))
    totals = _aggregate_by_set(filtered_postings, "code", "count_distinct")
    shard_ids = _codes(totals["key"].view(np.uint64), num_set_shards) >> 32
    return pa.table(_pack_by_shard(shard_ids, **totals))


def _find_sets_over_budget(shard: pa.Table) -> pa.Table:
    totals = _aggregate_by_set(pa.table(_unpack_shard(shard)), "shared", "sum")
    return pa.table({"key": totals["key"][totals["shared"] > totals["spare"]]})


def _aggregate_by_set(
    table: pa.Table, column: str, agg_func: str
) -> dict[str, np.ndarray]:
    grouped = table.group_by(["key", "band"], use_threads=False)
    totals = grouped.aggregate([("spare", "min"), (column, agg_func)])
    source_cols = {
        "key": "key",
        "band": "band",
        "spare": "spare_min",
        "shared": f"{column}_{agg_func}",
    }
    return {
        name: totals[source_col].to_numpy() for name, source_col in source_cols.items()
    }


def bucket_entries(sets: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return index and probe entries as rows of `bucket`, `set_id`, `size` and a `probes` flag.

    A bucket indexes the sets that have a given subset, either exactly or in a one-deletion
    neighbourhood. For each similar pair, the larger set probes a bucket that indexes the smaller.
    `sets` is grouped into bounded-size batches by `pack`. Bucket sizes are sent back to each pack
    so that it can choose the cheapest probes.
    """
    num_shards = _shard_count(sets, 2 * (sets.agg(F.sum("size")).first()[0] or 0))

    def emit_signature_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = Sets.of_binary(batch["shingles"])
            pack_ids = batch["pack"].to_numpy()
            for pack_id in np.unique(pack_ids):
                for partition in similarity.partitions(
                    shingle_sets.take(np.flatnonzero(pack_ids == pack_id))
                ):
                    yield _count_signatures(partition, pack_id, num_shards)

    def build_pack_entries(pack: pa.Table, bucket_sizes: pa.Table) -> pa.Table:
        shingle_sets = Sets.of_binary(pack["shingles"].combine_chunks())
        entries = [
            {
                "bucket": buckets.view(np.int64),
                "row": rows,
                "probes": np.full(len(rows), is_probe),
            }
            for buckets, rows, is_probe in _entries(
                shingle_sets, similarity, _BucketSizes(bucket_sizes, num_shards)
            )
        ]
        table = pa.concat_tables(map(pa.table, entries))
        for name in ("set_id", "size"):
            table = table.append_column(name, pack[name].take(table["row"]))
        return table.drop_columns("row")

    counts_schema = "shard int, code array<int>, pack array<long>"
    counts_schema += ", subsets array<int>, deletions array<int>"
    counts = _group_by_shard(
        sets.select("pack", "shingles").mapInArrow(
            emit_signature_counts, counts_schema
        ),
        num_shards,
    )
    sizes_schema = (
        "pack long, code array<long>, subsets array<long>, deletions array<long>"
    )
    bucket_sizes = counts.applyInArrow(_compute_bucket_sizes, sizes_schema)
    packs = sets.select("pack", "set_id", "size", "shingles").groupBy("pack")
    packs = packs.cogroup(bucket_sizes.groupBy("pack"))
    return packs.applyInArrow(
        build_pack_entries, "bucket long, probes boolean, set_id long, size long"
    )


def _count_signatures(
    partition: SegmentPartition, pack_id: int, num_shards: int
) -> pa.RecordBatch:
    signatures = np.concatenate([partition.signatures, partition.deletions()])
    codes, inverse = np.unique(_codes(signatures, num_shards), return_inverse=True)
    subset_indices, deletion_indices = np.split(inverse, [len(partition.signatures)])
    return _pack_by_shard(
        codes >> 32,
        code=codes.astype(np.int32),
        pack=np.full(len(codes), pack_id),
        subsets=np.bincount(subset_indices, minlength=len(codes)).astype(np.int32),
        deletions=np.bincount(deletion_indices, minlength=len(codes)).astype(np.int32),
    )


def _compute_bucket_sizes(shard: pa.Table) -> pa.Table:
    """Return one row per pack with global counts for its signatures that can yield a pair."""
    postings, offsets = _sort_postings_by_code(shard)
    for name in ("subsets", "deletions"):
        postings[name] = np.repeat(
            ragged.row_sums(postings[name], offsets), np.diff(offsets)
        )
    postings["code"] = postings["code"].view(np.uint32) | np.int64(
        shard["shard"][0].as_py() << 32
    )
    has_candidates = (postings["subsets"] > 0) & (
        postings["subsets"] + postings["deletions"] > 1
    )
    pack_ids, rows = postings.pop("pack"), np.flatnonzero(has_candidates)
    rows = rows[np.argsort(pack_ids[rows])]
    offsets = ragged.run_offsets(pack_ids[rows])
    list_columns = {
        name: ragged.to_list_array(values[rows], offsets)
        for name, values in postings.items()
    }
    return pa.table({"pack": pack_ids[rows[offsets[:-1]]], **list_columns})


class _BucketSizes:
    """Lookup of subset and deletion counts by signature; 0 if it yields no candidate pair."""

    def __init__(self, bucket_sizes: pa.Table, num_shards: int):
        totals = _unpack_shard(bucket_sizes.drop_columns("pack"))
        self._shards = num_shards
        order = np.argsort(totals["code"])
        self._codes = np.append(totals["code"][order], np.iinfo(np.int64).max)
        self._counts = [
            np.append(totals[name][order], 0) for name in ("subsets", "deletions")
        ]

    def of(self, signatures: np.ndarray) -> list[np.ndarray]:
        codes = _codes(signatures, self._shards)
        # Search in sorted order for CPU cache locality.
        order = np.argsort(codes)
        indices = np.empty_like(codes)
        indices[order] = np.searchsorted(self._codes, codes[order])
        indices[self._codes[indices] != codes] = -1
        return [counts[indices] for counts in self._counts]


def allocate_probes(
    costs: np.ndarray, offsets: np.ndarray, required_units: np.ndarray
) -> np.ndarray:
    """Greedily allocate 0, 1 or 2 probe units per segment until each set has `required_units`.

    One unit finds sets that match exactly in the segment; a second finds those that differ there by
    one shingle. `costs` holds both candidate counts per segment. The cheapest unit is taken first.
    """
    monotonic_costs = np.maximum.accumulate(costs, axis=1).ravel()
    order = np.lexsort((monotonic_costs, ragged.row_indices(2 * offsets)))
    selected = order[ragged.concat_ranges(2 * offsets[:-1], required_units)]
    return np.bincount(selected // 2, minlength=len(costs))


def _entries(
    sets: Sets, similarity: ShingleSimilarity, bucket_sizes: _BucketSizes
) -> Iterator[tuple]:
    """Yield (buckets, rows, is_probe). Deletion buckets use the signature's bitwise complement."""
    for band_step, partition in enumerate(similarity.partitions(sets)):
        subsets = partition.signatures
        deletions = partition.deletions()
        subset_rows = partition.rows[ragged.row_indices(partition.offsets)]
        deletion_rows = subset_rows[partition.segment_of]
        (num_equal, num_one_larger), (num_one_smaller, _) = bucket_sizes.of(
            subsets
        ), bucket_sizes.of(deletions)
        num_equal = np.maximum(num_equal - 1, 0)
        entry_groups = [
            (subsets, subset_rows, num_equal + num_one_larger > 0, False),
            (~deletions, deletion_rows, num_one_smaller > 0, False),
        ]
        if band_step == 0:
            num_near_matches = num_one_larger + np.bincount(
                partition.segment_of, num_one_smaller, len(subsets)
            )
            required_units = (
                similarity.differences_to_smaller(sets.sizes[partition.rows]) + 1
            )
            units = allocate_probes(
                np.column_stack([num_equal, num_near_matches]),
                partition.offsets,
                required_units,
            )
            entry_groups += [
                (subsets, subset_rows, (units > 0) & (num_equal > 0), True),
                (~subsets, subset_rows, (units > 1) & (num_one_larger > 0), True),
                (
                    deletions,
                    deletion_rows,
                    (units[partition.segment_of] > 1) & (num_one_smaller > 0),
                    True,
                ),
            ]
        for buckets, rows, mask, is_probe in entry_groups:
            yield buckets[mask], rows[mask], is_probe


def _shard_count(df: DataFrame, num_signatures: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        num_signatures // _SIGNATURES_PER_SHARD,
    )


def _codes(signatures: np.ndarray, num_shards: int) -> np.ndarray:
    """Encode each signature as its shard ID and low 32 bits. Collisions only inflate bucket sizes."""
    return ((signatures >> 32) * num_shards >> 32 << 32 | signatures & 0xFFFFFFFF).view(
        np.int64
    )


def _group_by_shard(df: DataFrame, num_shards: int) -> GroupedData:
    """Group by shard, assigning shards to partitions round-robin to avoid hash partitioning skew."""
    num_partitions = min(num_shards, 4 * get_shuffle_partitions(df.sparkSession))
    return df.repartitionById(num_partitions, "shard").groupBy("shard")


def _pack_by_shard(shard_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with each column's values collected into an array."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    offsets = ragged.run_offsets(shard_ids[order])
    list_columns = {
        name: ragged.to_list_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"shard": shard_ids[order[offsets[:-1]]].astype(np.int32), **list_columns}
    )


def _unpack_shard(shard: pa.Table) -> dict[str, np.ndarray]:
    names = (name for name in shard.column_names if name != "shard")
    return {name: shard[name].combine_chunks().flatten().to_numpy() for name in names}


def _sort_postings_by_code(shard: pa.Table) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return a shard's postings sorted by code, and the offsets of each run of equal codes."""
    postings = _unpack_shard(shard)
    order = np.argsort(postings["code"])
    postings = {name: values[order] for name, values in postings.items()}
    return postings, ragged.run_offsets(postings["code"])
