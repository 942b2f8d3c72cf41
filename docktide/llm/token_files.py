"""Write a corpus as bit-packed token ids sorted by `doc_id`, and read it back.

A token folder contains `shards/`, in the `docktide.llm.bit_packing` format, and `manifest/`, a
Parquet table with one row per shard. Each task attempt writes a uniquely named file, and the
manifest lists only files from attempts that Spark committed. A failed or speculative task can
therefore leave an orphan file but cannot corrupt a listed one. A folder without a manifest is
incomplete.
"""

import os
import uuid
from collections.abc import Iterator
from functools import cached_property
from itertools import chain
from pathlib import Path
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docktide.llm import ragged
from docktide.llm.bit_packing import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    required_bit_width,
)
from docktide.llm.cluster import (
    SLICE_BYTES,
    prepare_workers,
    get_shuffle_partitions,
    iter_batch_slices,
)
from docktide.llm.columns import sanitize_text
from docktide.llm.fragments import FragmentCache, split_into_fragments, word_ends
from docktide.sources import files

# Sentinel for a null `doc_id` in the shard files.
NO_DOC_ID = -(2**63)

_SHARD_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_docs long, n_ids long"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    block_ids: int = BLOCK_IDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenize each text in full, append `end_id`, and write shards to a new shared folder.

    Each `doc_id` range partition becomes one shard. A null or empty text is encoded as just
    `end_id`. Rows with duplicate ids are all written, sorted by text, and null ids sort first.
    Other columns are ignored, and empty input produces no shards.
    """
    spark = docs.sparkSession
    if not files.is_missing_or_empty(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    prepare_workers(spark)
    shards_folder = files.qualify_path(spark, f"{folder}/shards")
    files.make_dirs(spark, shards_folder)
    encoder = spark.sparkContext.broadcast(WordEncoder(tokenizer_file))

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"{first_batch['doc_id'][0].as_py():019d}-{uuid.uuid4().hex}.tokens"
        fs, path = FileSystem.from_uri(f"{shards_folder}/{file_name}")
        with fs.open_output_stream(path) as file:
            writer = ShardWriter(
                file, required_bit_width(max(encoder.value.size, end_id + 1)), block_ids
            )
            for batch in chain([first_batch], batches):
                for chunk in (
                    batch[row_slice] for row_slice in iter_batch_slices(batch["text"])
                ):
                    ids, offsets = encoder.value.encode(chunk["text"])
                    terminated_ids = np.insert(ids, offsets[1:], end_id)
                    writer.add(
                        chunk["doc_id"].to_numpy(), terminated_ids, np.diff(offsets) + 1
                    )
            doc_ids, n_ids = writer.finish()
        bounds = {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        yield pa.record_batch(
            {"file": [file_name], **bounds, "n_docs": [len(doc_ids)], "n_ids": [n_ids]}
        )

    doc_id = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_DOC_ID)).alias("doc_id")
    partitioned = docs.select(
        doc_id, sanitize_text(text_col).alias("text")
    ).repartitionByRange("doc_id")
    shards = partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_shard, _SHARD_SCHEMA
    )
    # An unpartitioned window is safe here: there is only one row per task.
    cumulative_tokens = F.sum("n_ids").over(Window.orderBy("first_doc_id"))
    shards.withColumn("start", cumulative_tokens - F.col("n_ids")).write.parquet(
        f"{folder}/manifest"
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: `file`, `doc_id` range, counts and global token offset `start`."""
    return spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array, or with `as_bytes` a binary column of little-endian unsigned 32-bit integers.
    """
    prepare_workers(spark)
    shards_folder = files.qualify_path(spark, f"{folder}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, path = FileSystem.from_uri(f"{shards_folder}/{entry['file']}")
            with fs.open_input_file(path) as file:
                yield from _iter_document_batches(
                    ShardReader(file), entry["start"], as_bytes
                )

    ids_type = "binary" if as_bytes else "array<int>"
    shards = read_manifest(spark, folder).repartition(get_shuffle_partitions(spark))
    docs = shards.mapInArrow(
        read_shards, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )
    return docs.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_DOC_ID)))


def _iter_document_batches(
    shard: ShardReader, shard_offset: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    for start, stop in ragged.iter_row_chunks(shard.doc_offsets, SLICE_BYTES // 4):
        bounds = shard.doc_offsets[start : stop + 1]
        ids = shard.ids(bounds[0], bounds[-1])
        offsets = bounds - bounds[0]
        if as_bytes:
            ids_array = (
                ragged.bytes_to_strings(ids, 4 * offsets)
                .view(pa.large_binary())
                .cast(pa.binary())
            )
        else:
            ids_array = ragged.to_list_array(ids.view(np.int32), offsets)
        columns = [
            shard.doc_ids[start:stop],
            shard_offset + bounds[:-1],
            np.diff(bounds),
            ids_array,
        ]
        yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


class WordEncoder:
    """Word-by-word encoder for a `tokenizers` file whose tokens must not cross word boundaries.

    Each distinct word is encoded once, without special tokens, truncation or padding.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._definition)
        self.size = max(tokenizer.get_vocab().values()) + 1

        def is_word_boundary(character: str) -> bool:
            pre_tokens = tokenizer.pre_tokenizer.pre_tokenize_str(f"word{character}s")
            separate = [
                tokenizer.encode(text, add_special_tokens=False)
                for text in ("word", character)
            ]
            joined = tokenizer.encode(f"word{character}", add_special_tokens=False)
            return (
                pre_tokens[0][1] == (0, 4)
                and joined.ids == separate[0].ids + separate[1].ids
            )

        if tokenizer.pre_tokenizer is None or not is_word_boundary(" "):
            raise ValueError(f"{tokenizer_file} does not split texts into words")
        added_token_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        delimiters = [
            ord(char)
            for char in punctuation
            if char not in added_token_chars and is_word_boundary(char)
        ]
        self._is_mark = np.isin(np.arange(256), delimiters)
        self._is_letter = np.isin(np.arange(256), list(ascii_letters.encode()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        return self._memo.joined(*split_into_fragments(texts, self._word_ends))

    def _word_ends(self, data: np.ndarray) -> np.ndarray:
        delimiter_positions = np.flatnonzero(self._is_mark[data[1:]]) + 1
        return np.concatenate(
            [
                word_ends(data),
                delimiter_positions[self._is_letter[data[delimiter_positions - 1]]],
            ]
        )

    @cached_property
    def _memo(self) -> FragmentCache:
        # Disable tokenizer threads by default: Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode_words(words: list[str]) -> pa.Array:
            encodings = tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )

        return FragmentCache(encode_words)
