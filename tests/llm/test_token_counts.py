import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from docktide.llm import hashing, queries
from docktide.llm.fragments import FragmentCache
from docktide.llm.token_counts import MergeTable, TokenCounter, count_tokens
from tests.builders import values
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents

TOKENIZER_FILE = queries.tokenizer_file("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER_FILE)
COUNTER = TokenCounter(TOKENIZER_FILE)
TEXT_FRAGMENTS = st.sampled_from(
    [" ", "  ", "\n", " ", "'s", "'", "aa", "the", "é", "1", "<|endoftext|>"]
)


def reference_token_count(text):
    return len(LIBRARY.encode(text, add_special_tokens=False).ids)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_counts_match_reference_tokenizer(texts):
    assert COUNTER.count(pa.array(texts)).tolist() == [
        reference_token_count(text) for text in texts
    ]


def test_merges_lowest_rank_pair_left_to_right_per_sequence():
    a, b, aa, ab, aaaa = range(5)
    table = MergeTable([(a, a, aa), (a, b, ab), (aa, aa, aaaa)])
    sequences = [[a], [a, a, a, b], [a, a, b], [a] * 5, [b, a], [a, b]]
    lengths = np.array([len(sequence) for sequence in sequences])
    assert table.surviving_symbols(np.concatenate(sequences), lengths).tolist() == [
        1,
        2,
        2,
        2,
        2,
        1,
    ]


def test_report_handles_edge_case_texts_and_token_limit(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, " the" * 512, " the" * 513]
    report = queries.token_counts(
        spark, write_corpus(documents(spark, texts), tmp_path)
    )
    counts = [reference_token_count(text or "") for text in texts]
    assert counts[-2:] == [512, 513]
    assert values(report, *report.columns) == [
        (index, len((text or "").encode()), count, count > 512)
        for index, (text, count) in enumerate(zip(texts, counts))
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["one two"] * 3, ids=[7, 7, None]).withColumn(
        "n_tokens", F.lit("old")
    )
    assert values(count_tokens(docs, TOKENIZER_FILE), "doc_id", "n_tokens") == [
        (None, 2),
        (7, 2),
        (7, 2),
    ]
    assert count_tokens(documents(spark, []), TOKENIZER_FILE).isEmpty()


def test_handles_text_exceeding_slice_size_and_invalid_utf8(spark):
    # The second text is intentionally invalid UTF-8.
    docs = spark.range(2).selectExpr(
        "IF(id = 0, repeat(' the', 1200000), string(X'61FF')) AS text"
    )
    assert values(count_tokens(docs, TOKENIZER_FILE), "n_tokens") == [
        (reference_token_count("a�"),),
        (1_200_000,),
    ]


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(queries.tokenizer_file("word_bpe_49k.json"))


def test_cache_handles_overflow_and_hash_collisions(monkeypatch):
    original_hash_fn = hashing.string_hashes
    monkeypatch.setattr(
        hashing, "string_hashes", lambda strings: original_hash_fn(strings) % 3
    )
    cache = FragmentCache(
        lambda texts: pa.array(map(int, texts), pa.int64()), capacity=200
    )
    for start in (0, 30, 10, 70, 0):
        numbers = [*range(start, start + 40)] * 2
        assert (
            cache(pa.array(map(str, numbers), pa.large_string())).to_pylist() == numbers
        )
