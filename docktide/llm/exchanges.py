"""Rebalance a sample of whole documents towards its quota by swapping a few of them.

A quota boundary falls inside a document, so sampling whole documents misses the quota by up to half
that document's size. This is significant for a small source or a very long text. A subset-sum search
over a few seeded candidates picks documents to remove and add to make up the difference.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.cluster import prepare_workers, stored

# Among a pool's documents with the same copy counts, a seeded hash selects about this many swap
# candidates, so the work per task does not grow with the pool size.
MAX_EXCHANGE_CANDIDATES = 256

# Approximate limit on the distinct totals tracked by the subset-sum search, to bound its memory.
_MAX_SUBSET_SUMS = 1 << 20


def rebalance_copies(df: DataFrame, seed: int) -> DataFrame:
    """Return a map per `pool` and `part` from each swapped document's start to its new copy counts.

    Each row of `df` is a document with its `start` and `size` in a circular range of `pool_size`,
    the `ends` of its pool's quotas, and the number of `copies` sampled for each quota.
    """
    prepare_workers(df.sparkSession)
    is_boundary = F.exists(
        "ends", lambda end: F.pmod(end - F.col("start"), "pool_size") < F.col("size")
    )
    df = df.filter("size > 0").withColumn("lot", F.xxhash64(F.lit(seed), "start"))
    counts_df = stored(
        df.groupBy("pool", "copies").agg(F.count("*").alias("alike")), "drawn-alike"
    )
    is_sampled = F.pmod("lot", "alike") < MAX_EXCHANGE_CANDIDATES
    candidates_df = df.join(counts_df, ["pool", "copies"]).filter(
        is_boundary | is_sampled
    )
    changed_df = candidates_df.groupBy("pool").applyInArrow(
        _rebalance_pool, "pool array<string>, part long, start long, copies array<int>"
    )
    entries = F.collect_list(F.struct("start", "copies"))
    return changed_df.groupBy("pool", "part").agg(
        F.map_from_entries(entries).alias("exchanged")
    )


def _rebalance_pool(pool: pa.Table) -> pa.Table:
    """Return documents with changed copy counts, capped at the number of passes over the pool."""
    pool = pool.sort_by([("lot", "ascending"), ("start", "ascending")])
    starts = pool["start"].to_numpy()
    sizes = pool["size"].to_numpy()
    pool_size = pool["pool_size"][0].as_py()
    bounds = np.array([0, *pool["ends"][0].as_py()])
    initial_copies = np.array(pool["copies"].to_pylist())

    # Only documents on a quota boundary cause rounding error, and all of them are candidates.
    passes, remainders = np.divmod(bounds, pool_size)
    cumulative_targets = passes * sizes.sum() + (remainders[:, None] - starts).clip(
        0, sizes
    ).sum(axis=1)
    deficits = np.diff(cumulative_targets) - sizes @ initial_copies
    full_passes = np.diff(bounds) // pool_size
    max_passes = -(-bounds[-1] // pool_size)

    copies = initial_copies.copy()
    # Process overfilled quotas first so that the documents they release are available to others.
    for quota in np.argsort(deficits, kind="stable"):
        has_capacity = copies.sum(axis=1) < max_passes
        deltas = np.where(copies[:, quota] > full_passes[quota], -1, has_capacity)
        selected = find_closest_subset_sum(
            (deltas * sizes).tolist(), int(deficits[quota])
        )
        copies[selected, quota] += deltas[selected]

    changed = np.flatnonzero((copies != initial_copies).any(axis=1))
    new_copies = pa.array(copies[changed].tolist(), pa.list_(pa.int32()))
    return (
        pool.select(["pool", "part", "start"])
        .take(changed)
        .append_column("copies", new_copies)
    )


def find_closest_subset_sum(values: Sequence[int], target: int) -> list[int]:
    """Return the indices of the subset summing closest to `target`, or [] if no closer than 0.

    Values may be negative, and earlier ones are preferred. Very large sums are quantized to coarser
    units, which adds an error of at most one unit per value.
    """
    unit = sum(map(abs, values)) // _MAX_SUBSET_SUMS + 1
    quantized = [round(value / unit) for value in values]
    # Bit `offset + n` of `reachable[k]` is set if a subset of the first k values sums to n.
    offset = -sum(value for value in quantized if value < 0)
    target_bit = min(max(offset + round(target / unit), 0), sum(map(abs, quantized)))
    reachable = [1 << offset]
    for value in quantized:
        if (bitset := reachable[-1]) >> target_bit & 1:
            break
        reachable.append(bitset | (bitset << value if value > 0 else bitset >> -value))

    low_bits = reachable[-1] & (2 << target_bit) - 1
    high_bits = reachable[-1] >> target_bit
    below = low_bits.bit_length() - 1
    above = target_bit + (high_bits & -high_bits).bit_length() - 1
    sum_bit = below if target_bit - below <= above - target_bit else above
    selected = []
    for i in reversed(range(len(reachable) - 1)):
        if not reachable[i] >> sum_bit & 1:
            selected.append(i)
            sum_bit -= quantized[i]
    return (
        selected if abs(target - sum(values[i] for i in selected)) < abs(target) else []
    )
