"""Cluster near-duplicate documents with an exact Jaccard self-join on their word shingle sets.

1. Documents with identical sets are deduplicated to one representative.
2. Sets are hashed into segments by size band (`shingles`). An index of their subsets prunes sets
   with no possible match; the rest also index their one-deletion neighbourhoods, and allocate
   their probes to the segments by cost (`segment_index`).
3. Candidate pairs are verified exactly and grouped into connected components (`link_tiles`).

No step samples or caps the data. Shingles are compared by their 64-bit hashes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.cluster import iter_batch_slices, stored, with_computed_columns
from docktide.llm.columns import sanitize_text
from docktide.llm.link_tiles import Candidates
from docktide.llm.segment_index import bucket_entries, find_candidate_sets
from docktide.llm.shingles import Sets, ShingleSimilarity


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
    tile_shingles: int = 1 << 18,
) -> DataFrame:
    """Return each row's id, `n_shingles` and `component_id`, the minimum id in its component.

    `count_links` adds `n_links`, the number of other rows that a row matches directly. Unlike
    clustering, this compares all candidate pairs, even within a large group of near-duplicates.

    A null text, or one without words, has no shingles and no links. A row with a null id is not
    matched and has a null component. Rows that share an id are each evaluated on their own text.
    Other columns are ignored. `tile_shingles` bounds per-task memory without affecting the result.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), sanitize_text(text_col).alias("text")
    )

    def compute_set_metadata(batch: pa.Array) -> dict:
        sets = Sets.of_texts(batch, similarity.width)
        return {
            "n_shingles": sets.sizes,
            "key": sets.keys(),
            "fingerprint": sets.fingerprints(),
        }

    schema = {"n_shingles": "long", "key": "long", "fingerprint": "binary"}
    metadata = stored(
        with_computed_columns(texts, F.col("text"), compute_set_metadata, schema).drop(
            "text"
        ),
        "set-sizes",
    )
    min_id = F.min("id").alias("id")
    n_copies = F.count("id").alias("copies")
    distinct_sets = stored(
        metadata.groupBy("fingerprint", "key").agg(min_id, n_copies), "distinct-sets"
    )

    texts = texts.filter(F.col("id").isNotNull())
    candidate_keys = find_candidate_sets(
        texts, similarity, metadata.agg(F.sum("n_shingles")).first()[0] or 0
    )
    candidate_ids = (
        distinct_sets.join(candidate_keys, "key", "left_semi")
        .select("id")
        .hint("rebalance")
    )
    candidate_ids = stored(candidate_ids, "unsettled")
    sets = stored(
        _pack_shingle_sets(texts.join(candidate_ids, "id", "left_semi"), similarity),
        "sets",
    )
    entries = stored(bucket_entries(sets, similarity), "bucket-entries")
    candidates = Candidates(entries, sets, similarity, tile_shingles)

    is_eligible = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
    components = _compute_component_ids(distinct_sets, sets, candidates)
    output_cols = [
        F.when(is_eligible, F.col("lowest"))
        .otherwise(F.col("id"))
        .alias("component_id")
    ]
    if count_links:
        components = components.join(
            _count_links(distinct_sets, sets, candidates), "fingerprint"
        )
        output_cols.append(
            F.when(is_eligible, F.col("links")).otherwise(0).alias("n_links")
        )
    clustered = metadata.join(stored(components, "classes"), "fingerprint")
    return clustered.select(F.col("id").alias(id_col), "n_shingles", *output_cols)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: ShingleSimilarity = ShingleSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    Identical rows are deduplicated. Rows with a null id are always kept.
    """
    grouped_by_id = cluster_near_duplicates(docs, similarity, id_col, text_col).groupBy(
        id_col
    )
    is_canonical = F.max(F.col(id_col) == F.col("component_id")).alias("stays")
    duplicate_stats = grouped_by_id.agg(
        is_canonical, F.count("*").alias("rows")
    ).filter("NOT stays OR rows > 1")
    duplicate_ids = stored(duplicate_stats.drop("rows").hint("rebalance"), "duplicates")

    unique_docs = docs.join(duplicate_ids, id_col, "left_anti")
    repeated_ids = duplicate_ids.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        docs.join(repeated_ids, id_col, "left_semi").dropDuplicates([id_col, text_col])
    )


def _compute_component_ids(
    distinct_sets: DataFrame, sets: DataFrame, candidates: Candidates
) -> DataFrame:
    """Map each `fingerprint` to `lowest`, the minimum document id in its connected component."""
    members = sets.select("set_id", "fingerprint", "id").join(
        candidates.components(), "set_id"
    )
    members = stored(members, "components")
    min_ids = stored(
        members.groupBy("component").agg(F.min("id").alias("lowest")), "component-ids"
    )
    assignments = members.join(min_ids, "component").select("fingerprint", "lowest")
    assignments = assignments.union(distinct_sets.select("fingerprint", "id"))
    return assignments.groupBy("fingerprint").agg(F.min("lowest").alias("lowest"))


def _count_links(
    distinct_sets: DataFrame, sets: DataFrame, candidates: Candidates
) -> DataFrame:
    """For each `fingerprint`, count one document's `links` to its exact and near-duplicates."""
    set_ids = sets.groupBy("fingerprint").agg(F.min("set_id").alias("set_id"))
    copy_counts = stored(distinct_sets.join(set_ids, "fingerprint"), "copies")
    near_links = copy_counts.join(
        candidates.link_counts(copy_counts.select("set_id", "copies")), "set_id"
    )
    exact_links = distinct_sets.select("fingerprint", F.col("copies") - 1)
    links = near_links.select("fingerprint", "links").union(exact_links)
    return links.groupBy("fingerprint").agg(F.sum("links").alias("links"))


def _pack_shingle_sets(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Build shingle sets with unique ids. Each batch slice is a pack, keyed by its first set id."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_set_id = TaskContext.get().partitionId() << 32
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_batch_slices(batch["text"])
        ):
            sets = Sets.of_texts(chunk["text"], similarity.width)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "set_id": first_set_id + np.arange(len(chunk)),
                    "pack": np.full(len(chunk), first_set_id),
                    "size": sets.sizes,
                    "fingerprint": sets.fingerprints(),
                    "shingles": sets.binary().cast(pa.binary()),
                }
            )
            first_set_id += len(chunk)

    columns = "set_id long, pack long, size long, fingerprint binary, shingles binary"
    return texts.mapInArrow(
        pack_partition, f"id {texts.schema['id'].dataType.simpleString()}, {columns}"
    )
