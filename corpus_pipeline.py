"""Turn raw documents into training token IDs: clean, deduplicate, mask PII, mix and tokenize.

Each stage takes the session, the previous stage's output and the corpus directory. Its output is
written as Parquet and read back by the next stage. All but the last preserve their input columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm.cluster import stored
from docktide.llm.jaccard_join import drop_near_duplicates
from docktide.llm.line_quality import clean_lines
from docktide.llm.mixing import explode_copies
from docktide.llm.personal_data import mask_personal_data
from docktide.llm.queries import PIECE_MODEL, mix_by_source, read_table, tokenizer_file
from docktide.llm.sentence_pieces import encode_pieces


def keep_good_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop rejected documents, including null and empty ones."""
    cleaned_df = clean_lines(_pack_passthrough_columns(docs))
    return _restore_columns(cleaned_df.filter("kept"), F.col("clean_text"), like=docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate, keeping the lowest `doc_id` in each cluster of exact or near duplicates.

    Documents with no words or no `doc_id` are never treated as duplicates.
    """
    return drop_near_duplicates(docs).select(*map(_quoted_col, docs.columns))


def mask_personal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. No rows are dropped; null text stays null."""
    return _restore_columns(
        mask_personal_data(_pack_passthrough_columns(docs)), F.col("text"), like=docs
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that each source meets its target weight.

    A null source is treated as a separate source. Documents with no words are excluded.
    """
    mixed_df = explode_copies(
        mix_by_source(_pack_passthrough_columns(docs, "doc_id", "source"))
    )
    return _restore_columns(mixed_df, F.col("text"), like=docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize text into SentencePiece IDs with a round-trip check. Null text yields no IDs."""
    encoded_df = encode_pieces(docs, tokenizer_file(PIECE_MODEL))
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "round_trip", "ids"
    )


STAGES = [
    ("quality_rules", keep_good_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", mask_personal),
    ("source_mix", mix_to_weights),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared directory."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _quoted_col(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Put the other columns into one struct, where no operator's result can replace them."""
    passthrough = F.struct(
        *(_quoted_col(name) for name in docs.columns if name != "text")
    )
    return docs.select("text", *required_cols, passthrough.alias("rest"))


def _restore_columns(df: DataFrame, text: Column, like: DataFrame) -> DataFrame:
    """Restore the original columns with the new text and a recomputed `n_chars`."""
    df = df.select(text.alias("text"), "rest.*")
    return df.withColumn("n_chars", F.length("text").cast("long")).select(
        *map(_quoted_col, like.columns)
    )
