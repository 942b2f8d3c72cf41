"""Mix sources to target weights, where a document may belong to several sources.

1. Group documents by their set of sources and sum their sizes. Each group is a pool.
2. Solve a min-cost flow to allocate each pool's tokens to the source quotas (`quota_flow`).
3. Order each pool's documents by a seeded hash and compute their token offsets. Quotas take
   consecutive token ranges, wrapping around at the end of the pool, and sample a document each
   time their range covers its midpoint.
4. Swap a few documents so that whole documents add up to each quota (`exchanges`).

Pools are range-partitioned on the seeded hash, so a source of any size is spread over many tasks.
"""

from collections import Counter
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.llm.cluster import get_shuffle_partitions, stored
from docktide.llm.columns import temp_column_name
from docktide.llm.exchanges import rebalance_copies
from docktide.llm.quota_flow import Pool, compute_capped_targets, solve_min_cost_flow

Weights = Mapping[str | None, float]

_ORDER_BITS = 62
_PLAN_SCHEMA = """pool array<string>, plan struct<pool_size: long, quotas: array<
    struct<source: string, source_size: long, target: double, begin: long, end: long>>>"""


def mix_sources(
    docs: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights | Callable[[list[str | None]], Weights],
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    max_pools: int = 1_000_000,
) -> DataFrame:
    """Add each document's `size`, its number of `copies` in the mix, and its per-source `draws`.

    `sources` is an array of names, where null is a valid name. `weights` maps names to weights, or
    is a function that builds that mapping from all names, sorted by code point with null last.
    Sources without a weight are not sampled. The sources share `budget`, which defaults to the sum
    of all sizes, and no document is sampled more than `max_epochs` times. `draws` has one element
    per source of the document: the `source`, its `source_size` and `target`, and the `copies` that
    count towards that target.

    Documents are never split. A pool with a few dozen distinct sizes usually meets its quotas
    exactly, and the error never exceeds the size of its largest document.

    The result depends on the seed and the rows, not on row order or partitioning. A null or
    negative size is treated as 0; such documents, and those without sources, are never sampled.
    Duplicate rows are separate documents, and existing columns with the output names are
    overwritten. The flow is solved on the driver, so more than `max_pools` distinct sets of sources
    raise a `ValueError`.
    """
    labels = ("pool", "tokens", "rank", "part", "before", "start", "plan", "exchanged")
    pool, tokens, rank, partition, offset, start, plan, rebalanced = temp_cols = [
        temp_column_name(label) for label in labels
    ]
    source_names = F.coalesce(
        sources.cast("array<string>"), F.array().cast("array<string>")
    )
    partition_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    keyed_docs = docs.withColumns(
        {
            pool: F.sort_array(F.array_distinct(source_names)),
            tokens: F.greatest(size.cast("long"), F.lit(0)),
            rank: F.shiftrightunsigned(
                F.xxhash64(F.lit(seed), id_col), 64 - _ORDER_BITS
            ),
        }
    ).withColumn(partition, F.shiftright(rank, _ORDER_BITS - partition_bits))

    doc_sizes = stored(
        keyed_docs.select(pool, partition, rank, tokens), "document-sizes"
    )
    partitions = stored(
        doc_sizes.groupBy(pool, partition).agg(F.sum(tokens).alias(tokens)),
        "pool-sizes",
    )
    pool_sizes = partitions.groupBy(pool).agg(F.sum(tokens)).take(max_pools + 1)
    if len(pool_sizes) > max_pools:
        raise ValueError(
            f"the documents belong to more than {max_pools} distinct sets of sources"
        )
    plan_rows = _build_pool_plans(
        {tuple(names): total for names, total in pool_sizes},
        weights,
        budget,
        max_epochs,
    )
    plans = docs.sparkSession.createDataFrame(plan_rows, _PLAN_SCHEMA).toDF(pool, plan)
    partitions = partitions.select(
        pool, partition, _exclusive_cumsum(tokens, [pool], [partition]).alias(offset)
    )
    partitions = stored(partitions.join(plans, pool), "pool-plans")

    def add_offsets_and_plan(df: DataFrame) -> DataFrame:
        df = df.withColumn(
            start, _exclusive_cumsum(tokens, [pool, partition], [rank, tokens])
        )
        return df.join(partitions, [pool, partition]).withColumn(
            start, F.col(offset) + F.col(start)
        )

    initial_copies = _count_copies_per_quota(F.col(plan), F.col(start), F.col(tokens))
    draws = add_offsets_and_plan(doc_sizes).select(
        pool,
        partition,
        start,
        tokens,
        f"{plan}.pool_size",
        f"{plan}.quotas.end",
        initial_copies,
    )
    draws = draws.toDF("pool", "part", "start", "size", "pool_size", "ends", "copies")
    updates = stored(rebalance_copies(draws, seed), "exchanges").toDF(
        pool, partition, rebalanced
    )

    updated_copies = F.when(F.col(tokens) > 0, F.try_element_at(rebalanced, start))
    copies = F.coalesce(updated_copies, initial_copies)
    output_cols = {
        "size": F.col(tokens),
        "copies": F.aggregate(copies, F.lit(0), lambda total, count: total + count),
        "draws": F.zip_with(F.col(plan)["quotas"], copies, _build_draw_struct),
    }
    return (
        add_offsets_and_plan(keyed_docs)
        .join(updates, [pool, partition], "left")
        .withColumns(output_cols)
        .drop(*temp_cols)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, with a zero-based index in `copy`."""
    sampled = mixed.filter(F.col("copies") > 0)
    return sampled.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _build_pool_plans(
    pool_sizes: dict[Pool, int],
    weights: Weights | Callable,
    budget: int | None,
    max_epochs: int,
) -> list[tuple]:
    """Return each pool's size and the token range allocated to each of its sources."""

    def nulls_last_key(source: str | None) -> tuple:
        return source is None, source

    pool_sizes = dict(
        sorted(pool_sizes.items(), key=lambda item: list(map(nulls_last_key, item[0])))
    )
    source_sizes = Counter()
    for pool, size in pool_sizes.items():
        source_sizes.update(dict.fromkeys(pool, size))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=nulls_last_key))
    budget = sum(pool_sizes.values()) if budget is None else budget
    targets = compute_capped_targets(source_sizes, weights, budget, max_epochs)
    flow = solve_min_cost_flow(
        pool_sizes,
        {name: round(target) for name, target in targets.items()},
        max_epochs,
    )

    plans = []
    for pool, size in pool_sizes.items():
        quotas, end = [], 0
        for source in pool:
            begin = end
            end = end + flow.get((pool, source), 0)
            quotas.append(
                (source, source_sizes[source], float(targets[source]), begin, end)
            )
        plans.append((list(pool), (size, quotas)))
    return plans


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(value_col)


def _count_copies_per_quota(plan: Column, start: Column, size: Column) -> Column:
    """Count how many times each quota's wrapping token range covers the document's midpoint."""
    pool_size = plan["pool_size"]
    midpoint = start + F.shiftright(size, 1)

    def count_before(position: Column) -> Column:
        return F.call_function("div", position + pool_size - 1 - midpoint, pool_size)

    def count_copies(quota: Column) -> Column:
        copies = F.when(
            size > 0, count_before(quota["end"]) - count_before(quota["begin"])
        )
        return copies.otherwise(0).cast("int")

    return F.transform(plan["quotas"], count_copies)


def _build_draw_struct(quota: Column, copies: Column) -> Column:
    return quota.dropFields("begin", "end").withField("copies", copies)
