import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docktide.llm import link_tiles, queries, segment_index
from docktide.llm.jaccard_join import cluster_near_duplicates
from docktide.llm.segment_index import allocate_probes
from docktide.llm.shingles import Sets, ShingleSimilarity
from tests.builders import values
from tests.faults import fail_first_task_attempt
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    split_lowercase_words,
    generate_prose,
)


def shingles(text, width=5):
    words = split_lowercase_words(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(texts, width=5, percent=80, count_links=False):
    shingle_sets = [shingles(text, width) for text in texts]
    component_ids = np.arange(len(texts))
    link_counts = np.zeros(len(texts), int)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (overlap := len(a & b)) and 100 * overlap >= percent * (
            len(a) + len(b) - overlap
        ):
            min_id, max_id = sorted(component_ids[[i, j]])
            component_ids[component_ids == max_id] = min_id
            link_counts[[i, j]] += 1
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            component_ids,
            *[link_counts] * count_links,
        )
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"x{rng.random()}"
        ] * rng.randrange(2)
    return " ".join(words)


def generate_near_threshold_texts(seed, width):
    rng, texts = random.Random(seed), []
    for index in range(130):
        num_words = rng.choice((3, 6, 9, 14, 30, 60, 150, 400))
        text = f"{generate_prose(1_000 * seed + index, num_words)} {'a passage that many share' * (index % 2)}"
        texts += [
            apply_random_edits(text, rng.randint(0, 1 + num_words // (4 * width)), rng)
            for _ in range(4)
        ]
    rng.shuffle(texts)
    return texts


def test_shingle_set_sizes_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a a a a a a a",
        "a b c d e",
        "a b c d e f",
    ]
    assert Sets.of_texts(pa.array(texts), 5).sizes.tolist() == [
        len(shingles(text)) for text in texts
    ]


def test_allocate_probes_prefers_cheapest_segments_without_skipping_first_probe():
    costs = np.array([[0, 0], [9, 0], [1, 50], [2, 3], [5, 5], [4, 9]])
    assert allocate_probes(costs, np.array([0, 4, 6]), np.array([5, 1])).tolist() == [
        2,
        0,
        1,
        2,
        0,
        1,
    ]


def test_near_duplicate_report_matches_brute_force(spark, tmp_path):
    words = [f"w{index}" for index in range(300)]
    chain = [" ".join(words[start : start + 94]) for start in range(0, 200, 10)]
    boundary_texts = ["a b c d e f g h i", "A b c d e f g h", "b c d e f g h i j"]
    texts = [
        *generate_near_threshold_texts(1, 5),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *chain[::-1],
        *boundary_texts,
    ]
    report = queries.near_duplicate_classes(
        spark, write_corpus(documents(spark, texts), tmp_path)
    )
    assert values(report, *report.columns) == brute_force_jaccard_join(texts)


@pytest.mark.parametrize(("width", "percent"), [(1, 80), (2, 55)])
def test_custom_similarity_matches_brute_force_with_small_tiles_and_retries(
    spark, width, percent
):
    texts = [*generate_near_threshold_texts(percent, width), None, None]
    docs = fail_first_task_attempt(documents(spark, texts))
    clusters = cluster_near_duplicates(
        docs, ShingleSimilarity(width, percent), count_links=True, tile_shingles=500
    )
    assert values(clusters, *clusters.columns) == brute_force_jaccard_join(
        texts, width, percent, count_links=True
    )


@pytest.mark.parametrize("groups", [1, 3])
def test_large_near_duplicate_cluster_avoids_pairwise_block_comparison(
    spark, monkeypatch, groups
):
    rng = random.Random(2)
    text = generate_prose("crowd", 200)
    texts = [f"{text} x{n}" for n in range(3_000)] + [text] * 1_000
    outliers = [apply_random_edits(text, num_edits, rng) for num_edits in range(3, 12)]
    tile_row_counts = []
    original_tiles = link_tiles._meeting_tiles
    original_components = link_tiles.Candidates.components

    def find_components_in_groups(self):
        self._members = self._members.withColumn("group", F.col("set_id") % groups)
        return original_components(self)

    def record_tile_row_count(*args):
        tiles = original_tiles(*args)
        tile_row_counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(link_tiles, "_meeting_tiles", record_tile_row_count)
    monkeypatch.setattr(link_tiles.Candidates, "components", find_components_in_groups)
    clusters = cluster_near_duplicates(
        documents(spark, outliers + texts), tile_shingles=10_000
    )
    component_ids = [
        component for _, component in values(clusters, "doc_id", "component_id")
    ]
    expected = [
        component for _, _, component in brute_force_jaccard_join([*outliers, text])
    ]
    assert component_ids == expected + expected[-1:] * (len(texts) - 1)
    assert sum(tile_row_counts) < 4 * groups * len(texts)


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text = generate_prose(1)
    docs = documents(
        spark, [text, text, "other", text + " more", text], ids=[5, 5, 5, 2, None]
    )
    clusters = cluster_near_duplicates(
        docs.withColumns({"id": F.lit(0), "component_id": F.lit(0)})
    )
    assert values(clusters, "doc_id", "component_id") == [
        (None, None),
        (2, 2),
        (5, 2),
        (5, 2),
        (5, 5),
    ]


def test_overlap_index_compares_near_misses_exactly_with_compact_bitsets():
    rng = random.Random(3)
    text = generate_prose("near misses", 200)
    texts = [apply_random_edits(text, rng.randint(2, 12), rng) for _ in range(150)] + [
        generate_prose(4),
        "a b",
    ]
    tile = pa.table({"shingles": Sets.of_texts(pa.array(texts), 5).binary()})
    overlap_index = link_tiles._OverlapIndex(tile, ShingleSimilarity())
    link_counts = [len(overlap_index.linked_with(row)) - 1 for row in range(len(texts))]
    assert link_counts == [
        row[-1] for row in brute_force_jaccard_join(texts, count_links=True)
    ]
    assert len(overlap_index._bits) == 4


def test_compute_bucket_sizes_returns_one_row_per_pack():
    shingle_sets = Sets.of_texts(pa.array([generate_prose(1, 300)]), 5)
    partition = next(ShingleSimilarity().partitions(shingle_sets))
    signature_counts = [
        segment_index._count_signatures(partition, pack, 1) for pack in (0, 1 << 32)
    ]
    bucket_sizes = segment_index._compute_bucket_sizes(
        pa.Table.from_batches(signature_counts)
    )
    assert bucket_sizes["pack"].to_pylist() == [0, 1 << 32]
    for pack_sizes, expected_size in (
        (bucket_sizes[:1], 2),
        (bucket_sizes.schema.empty_table(), 0),
    ):
        assert {
            *segment_index._BucketSizes(pack_sizes, 1).of(partition.signatures)[0]
        } == {expected_size}
