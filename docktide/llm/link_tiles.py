"""Verify candidate sets exactly and find connected components without materializing all pairs.

Sets that share buckets are grouped and verified in tiles of bounded size. A group too large for one
tile is first linked through a chain of overlapping tiles. The resulting large components need no
internal comparisons, so the cost of a large group of near-duplicates is linear in its size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm import ragged
from docktide.llm.cluster import stored
from docktide.llm.shingles import Sets, ShingleSimilarity
from docktide.operators.components import connected_components

# Fixed cost of processing a set in a tile, on top of its shingles, measured in shingles.
_SET_OVERHEAD = 32
# Posting lists up to this length are cheap regardless of tile size.
_FEW_HOLDERS = 8


class Candidates:
    """The sets in probed buckets, grouped by the lowest set ID that probes any of their buckets."""

    def __init__(
        self,
        entries: DataFrame,
        sets: DataFrame,
        similarity: ShingleSimilarity,
        tile_shingles: int,
    ):
        self._shingles = sets.select("set_id", "shingles")
        self._similarity = similarity
        self._tile_shingles = tile_shingles
        probed = (
            entries.filter("probes")
            .groupBy("bucket")
            .agg(F.min("set_id").alias("lead"))
        )
        # Materialize first: Spark only splits skewed join keys if neither side is an aggregate.
        probed = stored(probed, "probed-buckets")
        self._entries = stored(entries.join(probed, "bucket"), "candidates")
        members = self._entries.groupBy("set_id").agg(
            F.min("lead").alias("group"),
            (F.min("size") + _SET_OVERHEAD).alias("weight"),
        )
        initial_cols = {"node": F.col("set_id"), "connected": F.lit(False)}
        self._members = stored(members, "groups").withColumns(initial_cols)

    def components(self) -> DataFrame:
        """Return the connected `component` of each `set_id` that has a candidate match."""
        members = self._members
        tile_size = self._tile_shingles
        oversized = stored(
            _find_oversized_groups(members, "group", tile_size), "crowds"
        )
        if not oversized.isEmpty():
            members = self._merged(
                members, _build_chained_tiles(members.join(oversized, "group"))
            )
            # A large cluster may span several groups. One block per group is enough to detect that.
            sample = members.filter(_assign_block() == 0)
            if sample.select("group").distinct().count() > 1:
                members = self._merged(
                    members, _meeting_tiles(self._entries, sample, tile_size)
                )
        components = self._connected(_meeting_tiles(self._entries, members, tile_size))
        return _contract_components(members, components).select(
            "set_id", F.col("node").alias("component")
        )

    def link_counts(self, copies: DataFrame) -> DataFrame:
        """Count the `links` of each `set_id`, weighting each neighbour by its `copies`."""
        similarity = self._similarity
        assignments = _meeting_tiles(self._entries, self._members, self._tile_shingles)
        tiles = (
            assignments.join(copies, "set_id")
            .join(self._shingles, "set_id")
            .groupBy("tile")
        )
        counts = tiles.applyInArrow(
            lambda tile: count_tile_links(tile, similarity), "set_id long, links long"
        )
        return counts.groupBy("set_id").agg(F.sum("links").alias("links"))

    def _merged(self, members: DataFrame, assignments: DataFrame) -> DataFrame:
        """Merge linked nodes, and make each component larger than a tile a `connected` group."""
        members = stored(
            _contract_components(members.drop("blocks"), self._connected(assignments)),
            "contracted",
        )
        oversized = stored(
            _find_oversized_groups(members, "node", self._tile_shingles),
            "large-components",
        )
        is_connected = F.col("blocks").isNotNull()
        group = F.when(is_connected, -1 - F.col("node")).otherwise(F.col("group"))
        members = members.join(oversized, "node", "left")
        return stored(
            members.withColumns({"connected": is_connected, "group": group}),
            "regrouped",
        )

    def _connected(self, assignments: DataFrame) -> DataFrame:
        similarity = self._similarity
        tiles = assignments.select("tile", "set_id", "node").join(
            self._shingles, "set_id"
        )
        links = tiles.groupBy("tile").applyInArrow(
            lambda tile: find_tile_components(tile, similarity), "node long, root long"
        )
        return _merge_tile_components(stored(links, "links"))


def _blocks(weight: Column, tile_shingles: int) -> Column:
    return F.ceil(F.sum(weight) / tile_shingles)


def _assign_block() -> Column:
    return F.pmod(F.xxhash64("set_id"), F.col("blocks"))


def _find_oversized_groups(
    members: DataFrame, key: str, tile_shingles: int
) -> DataFrame:
    num_blocks = _blocks(F.col("weight"), tile_shingles).alias("blocks")
    return members.groupBy(key).agg(num_blocks).filter(F.col("blocks") > 1)


def _build_chained_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition oversized groups into blocks, with one tile per pair of adjacent blocks."""
    block = _assign_block()
    steps = F.sequence(
        F.greatest(block, F.lit(1)), F.least(block + 1, F.col("blocks") - 1)
    )
    assignments = members.withColumn("step", F.explode(steps))
    return assignments.withColumn("tile", F.xxhash64("group", "step"))


def _contract_components(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components, "node", "left")
    return joined.withColumn("node", F.coalesce("component", "node")).drop("component")


def _meeting_tiles(
    entries: DataFrame, members: DataFrame, tile_shingles: int
) -> DataFrame:
    """Assign sets to tiles so that each shares a tile with every set in the buckets it probes.

    Two groups are paired when one probes a bucket of the other. The sets on each side are
    hash-partitioned into blocks, and each combination of probe block and index block is a tile.
    """
    entries = entries.select("bucket", "probes", "set_id").join(members, "set_id")
    groups = entries.select("bucket", "probes", "group", "connected").distinct()
    groups = stored(groups, "bucket-groups")
    probe_side = groups.filter("probes").select(
        "bucket", F.col("group").alias("asker"), "connected"
    )
    index_side = groups.filter("NOT probes").select(
        "bucket", F.col("group").alias("holder")
    )
    group_pairs = probe_side.join(index_side, "bucket").filter(
        "asker != holder OR NOT connected"
    )
    group_pairs = group_pairs.withColumn(
        "probes", F.explode(F.lit([True, False]))
    ).select(
        "bucket",
        "probes",
        F.when(F.col("probes"), F.col("asker"))
        .otherwise(F.col("holder"))
        .alias("group"),
        F.xxhash64("asker", "holder").alias("meeting"),
    )
    pair_sets = entries.join(group_pairs, ["bucket", "probes", "group"])
    pair_sets = pair_sets.select(
        "meeting", "probes", "set_id", "node", "weight"
    ).distinct()
    pair_sets = stored(pair_sets, "meetings")

    is_probe = F.col("probes")
    weight = F.col("weight")
    grid = pair_sets.groupBy("meeting").agg(
        _blocks(F.when(is_probe, weight), tile_shingles).alias("rows"),
        _blocks(F.when(~is_probe, weight), tile_shingles).alias("columns"),
    )
    num_rows = F.col("rows")
    num_cols = F.col("columns")
    block = F.pmod(F.xxhash64("set_id"), F.when(is_probe, num_rows).otherwise(num_cols))
    cells = F.when(is_probe, F.sequence(block * num_cols, (block + 1) * num_cols - 1))
    cells = cells.otherwise(F.sequence(block, num_rows * num_cols - 1, num_cols))
    assignments = pair_sets.join(stored(grid, "grid"), "meeting").withColumn(
        "cell", F.explode(cells)
    )
    return assignments.groupBy(
        F.xxhash64("meeting", "cell").alias("tile"), "set_id", "node"
    ).agg(F.max(is_probe).alias("asks"), F.max(~is_probe).alias("holds"))


def _merge_tile_components(links: DataFrame) -> DataFrame:
    """Merge per-tile components into global ones. Only nodes with multiple roots connect them."""
    min_roots = stored(links.groupBy("node").agg(F.min("root").alias("other")), "roots")
    root_edges = links.join(min_roots, "node").select(
        F.col("root").alias("one"), "other"
    )
    merged = connected_components(root_edges).withColumnRenamed("node", "other")
    joined = min_roots.join(merged, "other", "left")
    return joined.select("node", F.coalesce("component", "other").alias("component"))


class _OverlapIndex:
    """Inverted index that compares one set exactly with all sets in a tile.

    The cost scales with their overlap. Rare shingles use posting lists. Shingles in more than 1/64
    of the sets, as is typical of near-duplicates, use a bitmap and are compared 64 at a time.
    """

    def __init__(self, tile: pa.Table, similarity: ShingleSimilarity):
        sets = Sets.of_binary(tile["shingles"].combine_chunks())
        self.sizes = sets.sizes
        self._offsets = sets.offsets
        self._similarity = similarity
        order = np.argsort(sets.shingles)
        bounds = ragged.run_offsets(sets.shingles[order])
        self._holders = ragged.row_indices(sets.offsets)[order]
        self._starts = bounds[:-1]
        self._numbers = np.empty_like(order)
        self._numbers[order] = ragged.row_indices(bounds)

        self._listed = np.diff(bounds)
        common = np.flatnonzero(self._listed > max(_FEW_HOLDERS, len(tile) // 64))
        # Sort by first containing row so that a cluster's shingles pack into few bitmap words.
        common = common[
            np.argsort(np.minimum.reduceat(self._holders, self._starts)[common])
        ]
        counts = self._listed[common]
        word, bit = np.divmod(np.repeat(np.arange(len(common)), counts), 64)
        cells = (
            word * len(tile)
            + self._holders[ragged.concat_ranges(self._starts[common], counts)]
        )
        self._bits = np.zeros((len(common) // 64 + 1, len(tile)), np.uint64)
        np.add.at(self._bits.ravel(), cells, np.uint64(1) << bit.astype(np.uint64))
        self._listed[common] = 0

    def linked_with(self, row: int) -> np.ndarray:
        """Return the indices of the rows that meet the similarity threshold with `row`."""
        start, stop = self._offsets[row : row + 2]
        shingle_ids = self._numbers[start:stop]
        postings = self._holders[
            ragged.concat_ranges(self._starts[shingle_ids], self._listed[shingle_ids])
        ]
        overlap = np.bincount(postings, minlength=len(self.sizes))
        words = self._bits[self._bits[:, row] != 0]
        overlap += np.bitwise_count(words & words[:, [row]]).sum(axis=0, dtype=np.int64)
        return np.flatnonzero(
            self._similarity.links(overlap, self.sizes + len(shingle_ids))
        )


def find_tile_components(tile: pa.Table, similarity: ShingleSimilarity) -> pa.Table:
    """Return each linked `node` in the tile, with the lowest node of its component as `root`.

    Sets with the same node are already connected. The search expands one component at a time and
    stops early once every set has been visited.
    """
    index = _OverlapIndex(tile, similarity)
    node_ids, row_nodes = np.unique(tile["node"].to_numpy(), return_inverse=True)
    roots = np.full(len(node_ids), -1)
    for root in range(len(node_ids)):
        if roots[root] >= 0:
            continue
        roots[root] = root
        frontier = np.flatnonzero(row_nodes == root).tolist()
        while frontier and (is_unvisited := roots[row_nodes] < 0).any():
            neighbours = index.linked_with(frontier.pop())
            roots[row_nodes[neighbours[is_unvisited[neighbours]]]] = root
            frontier += np.flatnonzero(
                is_unvisited & (roots[row_nodes] == root)
            ).tolist()

    has_link = np.bincount(roots)[roots] > 1
    return pa.table({"node": node_ids[has_link], "root": node_ids[roots[has_link]]})


def count_tile_links(tile: pa.Table, similarity: ShingleSimilarity) -> pa.Table:
    """Count links per set. Each pair is counted only in the tile where its larger set probes."""
    index = _OverlapIndex(tile, similarity)
    set_ids, copies, is_indexed = (
        tile[name].to_numpy() for name in ("set_id", "copies", "holds")
    )
    rank = np.argsort(np.lexsort((set_ids, index.sizes)))
    links = np.zeros(len(tile), np.int64)
    for row in np.flatnonzero(tile["asks"].to_numpy()):
        neighbours = index.linked_with(row)
        smaller = neighbours[is_indexed[neighbours] & (rank[neighbours] < rank[row])]
        links[row] += copies[smaller].sum()
        links[smaller] += copies[row]
    return pa.table({"set_id": set_ids, "links": links})
