"""Connected components of a graph represented as a DataFrame of edges.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each iteration merges every node into its lowest-hash neighbour, which removes a
constant fraction of the nodes regardless of graph topology. The iteration count is therefore
logarithmic in the size of the largest component, and each iteration is cheaper than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the `(one, other)` edges with a representative node as `component`."""
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        representatives = _select_representatives(edges, salt=len(mappings))
        mappings.append(representatives)
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "one", representatives), "other", representatives
            )
        )

    if not mappings:
        return edges.select(
            F.col("one").alias("node"), F.col("other").alias("component")
        )
    components = mappings.pop()
    while mappings:
        components = _relabel_nodes(mappings.pop(), "component", components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("one") != F.col("other"))
    endpoints = (
        F.least("one", "other").alias("one"),
        F.greatest("one", "other").alias("other"),
    )
    return materialize(non_loop_edges.select(*endpoints).distinct())


def _select_representatives(edges: DataFrame, salt: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(salt)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    incident_edges = edges.withColumn("node", F.explode(F.array("one", "other")))
    min_key = F.min(F.least(build_sort_key("one"), build_sort_key("other")))
    return incident_edges.groupBy("node").agg(min_key["node"].alias("component"))


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its representative, leaving unmapped nodes unchanged."""
    mapping = representatives.select(
        F.col("node").alias(node_col), F.col("component").alias("_leader")
    )
    joined = df.join(mapping, node_col, "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).select(
        *df.columns
    )
