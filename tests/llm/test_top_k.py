import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from docktide.llm import queries
from docktide.llm.cover_tree import CoverTree, DualTreeSearch
from docktide.llm.top_k import top_inner_products
from tests.builders import make_df, values
from tests.llm.corpus import write_corpus


def brute_force_top_k(vectors, query_ids, k):
    results = []
    for query in sorted(query_ids):
        products = {
            id_: sum(a * b for a, b in zip(vectors[query], vectors[id_]))
            for id_ in vectors
        }
        top_k = sorted(
            (-score, id_) for id_, score in products.items() if id_ != query
        )[:k]
        results += [
            (query, rank, id_, -score) for rank, (score, id_) in enumerate(top_k, 1)
        ]
    return results


def table(spark, pairs, element_type="bigint"):
    schema = {"vec_id": "bigint", "embedding": f"array<{element_type}>"}
    return make_df(spark, schema, [dict(zip(schema, pair)) for pair in pairs])


def generate_clustered_vectors(count, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-100, 100, (12, 8))
    return centres[rng.integers(0, 12, count)] + rng.integers(
        -spread, spread + 1, (count, 8)
    )


@pytest.mark.parametrize(
    ("spread", "scale"), [(0, 1), (2, 1), (200, 1), (2, 3_000_001)]
)
def test_dual_tree_search_matches_brute_force(spread, scale):
    ids = np.random.default_rng(1).permutation(400)
    vectors = generate_clustered_vectors(400, spread) * scale
    query_tree = CoverTree(ids[::7], vectors[::7], leaf_size=4)
    search = DualTreeSearch(query_tree, CoverTree(ids, vectors, leaf_size=4), k=5)
    actual = [
        (query, rank + 1, search.ids[row, rank], search.scores[row, rank])
        for row, query in enumerate(query_tree.ids)
        for rank in range(5)
    ]
    assert sorted(actual) == brute_force_top_k(
        dict(zip(ids.tolist(), vectors.tolist())), ids[::7], 5
    )
    assert spread > 2 or search.scored_pairs < 0.25 * len(ids) * len(query_tree.ids)


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(np.arange(500), generate_clustered_vectors(500, 20), leaf_size=3)
    nodes = [tree.root]
    for node in nodes:
        nodes += node.children
        assert (
            np.linalg.norm(tree.vectors[node.rows] - node.centre, axis=1).max()
            <= node.radius + 1e-9
        )
        assert not node.children or (node.children[0].centre == node.centre).all()
        for index, child in enumerate(node.children):
            for sibling in node.children[:index]:
                assert np.linalg.norm(child.centre - sibling.centre) >= max(
                    child.radius, sibling.radius
                )


def test_handles_heavily_duplicated_vector_with_multiple_blocks(spark):
    vectors = dict(
        enumerate(generate_clustered_vectors(200, 30).tolist() + [[90] * 8] * 100)
    )
    df = table(spark, vectors.items())
    result_df = top_inner_products(
        df.filter("vec_id % 3 = 0"), df, 6, block_rows=70, leaf_size=8
    )
    assert values(result_df, *result_df.columns) == brute_force_top_k(
        vectors, range(0, 300, 3), 6
    )


def test_report_quantizes_components_and_skips_invalid_vectors(spark, tmp_path):
    valid = {
        0: [0.5, -0.01],
        1: [0.51, -0.02],
        2: [-1.0, 0.0],
        20: [0.0, 0.0],
        3: [0.25],
        4: [],
    }
    invalid = {
        40: None,
        60: [None, 1.0],
        5: [math.nan, 1.0],
        6: [-math.inf, 0.0],
        7: [1e30, 0.0],
    }
    df = table(spark, [*valid.items(), *invalid.items(), (None, [1.0, 1.0])], "float")
    report = queries.nearest_embeddings(spark, write_corpus(df, tmp_path, "embeddings"))
    quantized = {
        id_: [math.floor(64 * x) for x in vector] for id_, vector in valid.items()
    }
    assert values(report, *report.columns) == brute_force_top_k(quantized, [0, 20], 20)
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]


def test_handles_duplicate_ids_column_collisions_and_empty_input(spark):
    df = table(spark, [(1, [1]), (1, [1]), (2, [2]), (2, [3])]).withColumn(
        "score", F.lit("old")
    )
    assert values(top_inner_products(df, df, 3), "query_id", "vec_id", "score") == [
        (1, 2, 3),
        (2, 1, 3),
    ]
    assert top_inner_products(df, table(spark, []), 3).isEmpty()
    assert top_inner_products(table(spark, []), df, 3).isEmpty()
