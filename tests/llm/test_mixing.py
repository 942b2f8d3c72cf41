import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from docktide.llm import queries
from docktide.llm.columns import word_count
from docktide.llm.exchanges import MAX_EXCHANGE_CANDIDATES, find_closest_subset_sum
from docktide.llm.mixing import mix_sources, explode_copies
from docktide.llm.quota_flow import (
    STEPS_PER_EPOCH,
    compute_capped_targets,
    solve_min_cost_flow,
)
from tests.builders import make_df, collect_records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents, split_words

MULTI_SOURCE_SCHEMA = {
    "doc_id": "bigint",
    "sources": "array<string>",
    "tokens": "bigint",
}


def test_redistributes_excess_until_all_targets_are_within_caps():
    sizes = {"a": 10, "b": 90, "c": 900, "d": 0}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert compute_capped_targets(sizes, weights, 1_000, 3) == {
        "a": 30,
        "b": 270,
        "c": 700,
        "d": 0,
    }
    assert compute_capped_targets(sizes, {"a": 1}, 1_000, 3) == {
        "a": 30,
        "b": 0,
        "c": 0,
        "d": 0,
    }


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_max_flow_matches_brute_force(seed):
    rng = random.Random(seed)
    pools = {
        pool: rng.randint(1, 2) for pool in (("a",), ("a", "b"), ("b", "c"), ("c",))
    }
    quotas = {source: rng.randint(0, 5) for source in "abc"}
    arcs = [(pool, source) for pool in pools for source in pool]

    def score_flow(flow):
        outflow, inflow = Counter(), Counter()
        for (pool, source), amount in flow.items():
            outflow[pool] += amount
            inflow[source] += amount
        if any(outflow[pool] > 2 * pools[pool] for pool in pools) or inflow - Counter(
            quotas
        ):
            return (-1, 0)
        negated_costs = (
            -n * STEPS_PER_EPOCH // pools[pool]
            for pool in outflow
            for n in range(outflow[pool] + 1)
        )
        return inflow.total(), sum(negated_costs)

    allocations = product(*(range(2 * pools[pool] + 1) for pool, _ in arcs))
    best_score = max(
        score_flow(dict(zip(arcs, allocation))) for allocation in allocations
    )
    assert score_flow(solve_min_cost_flow(pools, quotas, max_epochs=2)) == best_score


def test_source_totals_are_close_to_targets_regardless_of_partitioning(spark, tmp_path):
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS[:-1], *("w " * rng.randint(1, 40) for _ in range(900))]
    sources = rng.choices(["B", "a", "é", None], weights=[1, 20, 60, 19], k=len(texts))
    docs = documents(spark, texts, sources=sources)
    rows = collect_records(
        queries.source_mix(spark, write_corpus(docs, tmp_path)), "doc_id"
    )

    assert [row["size"] for row in rows] == [len(split_words(text)) for text in texts]
    assert all(row["taken"] in [n * row["size"] for n in range(4)] for row in rows)
    by_source = {
        name: [row for row in rows if row["source"] == name] for name in set(sources)
    }
    sizes = {
        name: sum(row["size"] for row in group) for name, group in by_source.items()
    }
    targets = compute_capped_targets(
        sizes, {"B": 5, "a": 2, "é": 1, None: 5}, sum(sizes.values()), 3
    )
    assert targets["B"] == 3 * sizes["B"]
    for name, group in by_source.items():
        assert {(row["source_size"], row["target"]) for row in group} == {
            (sizes[name], float(targets[name]))
        }
        assert abs(sum(row["taken"] for row in group) - targets[name]) <= 0.5

    repartitioned_mix = queries.mix_by_source(docs.repartition(5))
    assert values(repartitioned_mix, "doc_id", "copies") == [
        (row["doc_id"], row["copies"]) for row in rows
    ]


@pytest.mark.parametrize("seed", range(40))
def test_closest_subset_sum_matches_brute_force(seed):
    rng = random.Random(seed)
    deltas = [rng.randint(-90, 90) for _ in range(seed % 9)]
    target = rng.randint(-200, 200)
    sums = (sum(subset) for subset in product(*((0, delta) for delta in deltas)))
    indices = find_closest_subset_sum(deltas, target)
    assert len(set(indices)) == len(indices)
    assert abs(target - sum(deltas[i] for i in indices)) == min(
        abs(target - total) for total in sums
    )


def test_subset_sum_scales_down_large_values():
    assert sorted(
        find_closest_subset_sum([7 * 10**12, -(10**12), 3 * 10**12, 5], 6 * 10**12)
    ) == [0, 1]


def test_meets_quotas_without_extra_copies_when_cutoff_falls_in_long_document(spark):
    rng = random.Random(5)
    sizes = [rng.randint(20, 400) for _ in range(4 * MAX_EXCHANGE_CANDIDATES)] + [
        30_000
    ] * 40
    rows = [
        {"doc_id": n, "sources": ["a", "b"], "tokens": size}
        for n, size in enumerate(sizes)
    ]
    docs = make_df(spark, MULTI_SOURCE_SCHEMA, rows)
    quota_a = sum(sizes) // 2
    mixed_df = mix_sources(
        docs, F.col("sources"), F.col("tokens"), {"a": 1, "b": 2}, budget=3 * quota_a
    )

    rows, sampled_tokens = collect_records(mixed_df), Counter()
    for row in rows:
        sampled_tokens.update(
            {draw["source"]: draw["copies"] * row["size"] for draw in row["draws"]}
        )
    assert (
        sampled_tokens["a"] == quota_a and abs(sampled_tokens["b"] - 2 * quota_a) <= 1
    )
    assert {row["copies"] for row in rows} == {1, 2}


def test_assigns_shared_documents_to_avoid_oversampling(spark):
    memberships = [["web"]] * 100 + [["web", "books", "web"]] * 100
    rows = [
        {"doc_id": n, "sources": sources, "tokens": 10}
        for n, sources in enumerate(memberships)
    ]

    def run_mix(**options):
        docs = make_df(spark, MULTI_SOURCE_SCHEMA, rows)
        return mix_sources(
            docs, F.col("sources"), F.col("tokens"), {"web": 1, "books": 1}, **options
        )

    draws = (
        run_mix()
        .select(F.size("sources").alias("listed"), F.inline("draws"))
        .filter("copies > 0")
    )
    assert Counter(values(draws, "listed", "source", "copies")) == {
        (1, "web", 1): 100,
        (3, "books", 1): 100,
    }
    sample_1, sample_2 = (
        values(explode_copies(run_mix(budget=500, seed=seed)), "doc_id")
        for seed in (1, 2)
    )
    assert len(sample_1) == len(sample_2) == 50 and sample_1 != sample_2


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    edge_cases = [
        (1, ["a"], 5),
        (1, ["a"], 5),
        (None, ["a"], 5),
        (2, None, 5),
        (3, ["a"], None),
        (4, ["b"], -1),
    ]
    docs = make_df(
        spark,
        MULTI_SOURCE_SCHEMA,
        [dict(zip(MULTI_SOURCE_SCHEMA, row)) for row in edge_cases],
    )
    docs = docs.withColumns({"size": F.lit("old"), "pool": F.lit("mine")})
    mixed_df = mix_sources(
        docs, F.col("sources"), F.col("tokens"), {"a": 1, "b": 1}, budget=30
    )
    assert values(mixed_df, "doc_id", "size", "copies", "pool") == [
        (*row, "mine")
        for row in [
            (None, 5, 2),
            (1, 5, 2),
            (1, 5, 2),
            (2, 5, 0),
            (3, 0, 0),
            (4, 0, 0),
        ]
    ]
    with pytest.raises(ValueError, match="distinct sets"):
        mix_sources(docs, F.col("sources"), F.col("tokens"), {}, max_pools=2)
    assert queries.mix_by_source(documents(spark, [])).isEmpty()


def test_word_count_does_not_truncate_long_text(spark):
    assert (
        documents(spark, EDGE_CASE_TEXTS[-1:]).select(word_count("text")).first()[0]
        == 30_000
    )
