import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docktide.llm import queries, ragged
from docktide.llm.bit_packing import (
    ShardReader,
    ShardWriter,
    required_bit_width,
    pack,
    unpack,
)
from docktide.llm.token_files import (
    WordEncoder,
    read_manifest,
    read_token_files,
    write_token_files,
)
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents, generate_prose
from tests.test_scaling import configured

FILE, BYTE_FILE = map(
    queries.tokenizer_file, ("word_bpe_49k.json", "byte_bpe_50k.json")
)
TOKENIZER_PAIRS = {
    file: (WordEncoder(file), Tokenizer.from_file(file)) for file in (FILE, BYTE_FILE)
}
TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", " ", "̸", *"'.,!=<|", "s", "The", "<|endoftext|>"]
)


def reference_token_ids(text, file=FILE):
    return TOKENIZER_PAIRS[file][1].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("bits", range(1, 33))
def test_pack_matches_little_endian_integer_and_round_trips(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 1 << bits, 130), (1 << bits) - 1
    )
    packed_int = sum(int(id_) << bits * index for index, id_ in enumerate(ids))
    assert pack(ids, bits) == packed_int.to_bytes(3 * 8 * bits, "little")
    assert unpack(pack(ids, bits), bits)[: len(ids)].tolist() == ids.tolist()


def test_bit_width_is_minimal_and_pack_rejects_overflow():
    assert [required_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="do not fit"):
        pack(np.array([8]), 3)


def test_shard_supports_random_access_reads():
    ids = np.arange(500) * 37 % 2048
    file = io.BytesIO()
    writer = ShardWriter(file, bits=11, block_ids=100)
    writer.add(np.array([3, 8]), ids[:130], np.array([1, 129]))
    writer.add(np.array([20]), ids[130:], np.array([370]))
    writer.finish()
    shard = ShardReader(file)
    for start, stop in (
        (0, 500),
        (99, 101),
        (100, 200),
        (499, 500),
        (500, 500),
        (7, 7),
    ):
        assert shard.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert shard.document(8).tolist() == ids[1:130].tolist()
    with pytest.raises(KeyError):
        shard.document(9)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(io.BytesIO(file.getvalue()[:-1]))


@pytest.mark.parametrize("file", TOKENIZER_PAIRS)
@settings(database=None, deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(file, texts):
    actual = ragged.to_list_array(
        *TOKENIZER_PAIRS[file][0].encode(pa.array(texts))
    ).to_pylist()
    assert actual == [reference_token_ids(text, file) for text in texts]


def test_report_preserves_order_across_shards(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_prose(seed) for seed in range(40))]
    docs = documents(
        spark, texts, ids=[1_000 - 37 * index for index in range(len(texts))]
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report = queries.packed_token_ids(spark, write_corpus(docs, tmp_path))
    encoded_docs = [
        np.array([*reference_token_ids(text), 1], "<u4") for text in reversed(texts)
    ]
    starts = accumulate(map(len, encoded_docs), initial=0)
    assert [row[1:] for row in values(report, *report.columns)] == [
        (start, len(ids), zlib.crc32(ids)) for start, ids in zip(starts, encoded_docs)
    ]


def test_handles_duplicate_and_null_ids_column_collisions_and_orphan_files(
    spark, tmp_path
):
    docs = documents(spark, ["b", "a", "a", "c"], ids=[5, 5, 5, None]).withColumn(
        "ids", F.lit(0)
    )
    write_token_files(docs, str(tmp_path), FILE, end_id=70_000)
    (shard,) = (tmp_path / "shards").iterdir()
    shard.with_name("left-by-a-lost-task.tokens").write_bytes(shard.read_bytes())
    a, b, c = ([*reference_token_ids(text), 70_000] for text in "abc")
    actual = values(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
    assert actual == [(0, None, c), (2, 5, a), (4, 5, a), (6, 5, b)]
    assert values(read_manifest(spark, str(tmp_path)), "file", "n_docs") == [
        (shard.name, 4)
    ]
    with shard.open("rb") as file:
        assert ShardReader(file).bits == 17
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), FILE, end_id=1)


def test_empty_input_reads_back_empty(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), FILE, end_id=1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
