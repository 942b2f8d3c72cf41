"""Named reports over a corpus directory containing `documents.parquet` and `embeddings.parquet`.

Each report applies one operator to a full table, using production settings.
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm import spans
from docktide.llm.columns import word_count
from docktide.llm.jaccard_join import cluster_near_duplicates
from docktide.llm.language_model import score_documents, train_language_model
from docktide.llm.line_quality import clean_lines
from docktide.llm.mixing import mix_sources
from docktide.llm.personal_data import find_personal_data
from docktide.llm.personal_kinds import BASE_KINDS
from docktide.llm.secret_scan import GENERIC_RULES, find_secrets
from docktide.llm.sentence_pieces import encode_pieces
from docktide.llm.token_counts import count_tokens
from docktide.llm.token_files import read_token_files, write_token_files
from docktide.llm.top_k import quantize, top_inner_products
from docktide.session import apply_defaults, new_work_dir

CONTEXT_TOKENS = 512
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table at `<data_dir>/<name>.parquet`."""
    return apply_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on a 90% split."""
    docs = read_table(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.value.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and BPE tokens per document, and flag those exceeding the context length."""
    counts = count_tokens(
        read_table(spark, data_dir), tokenizer_file("byte_bpe_50k.json")
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every 20th embedding by quantized inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", quantize(F.col("embedding"), scale=64))
    return top_inner_products(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece IDs and report whether they round-trip to its text."""
    encoded = encode_pieces(read_table(spark, data_dir), tokenizer_file(PIECE_MODEL))
    return encoded.select("doc_id", "n_tokens", "round_trip", "ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it is kept after line-level cleaning."""
    return clean_lines(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_chars",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the rule-based kinds."""
    annotated = find_personal_data(read_table(spark, data_dir))
    return annotated.select("doc_id", *_span_report_columns(F.col("pii"), BASE_KINDS))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the generic kinds."""
    annotated = find_secrets(read_table(spark, data_dir))
    kinds = [rule.kind for rule in GENERIC_RULES]
    return annotated.select("doc_id", *_span_report_columns(F.col("secrets"), kinds))


def _span_report_columns(
    detected_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    return [
        *(
            F.size(spans.filter_by_kind(detected_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            spans.listed(spans.filter_by_kind(detected_spans, *base_kinds)), 256
        ).alias("base_sha256"),
        spans.listed(detected_spans).alias("spans"),
    ]


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Mix documents by word count, cycling `SOURCE_WEIGHTS` over the sources in name order."""
    return mix_sources(
        docs,
        F.array("source"),
        word_count("text"),
        weights=lambda names: dict(zip(names, cycle(SOURCE_WEIGHTS))),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with its source's size and target."""
    mixed = mix_by_source(read_table(spark, data_dir))
    draws = mixed.select("doc_id", "size", F.inline("draws"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return draws.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def packed_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed IDs, and read back each document's offset and checksum."""
    docs = read_table(spark, data_dir)
    output_dir = new_work_dir(spark, "tokens")
    write_token_files(
        docs, output_dir, tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT_ID
    )
    tokenized = read_token_files(spark, output_dir, as_bytes=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_table(spark, data_dir))
