from itertools import cycle, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from docktide.llm import queries, ragged
from docktide.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from docktide.llm.viterbi import MergeOrderViterbi, StreamingViterbi
from tests.builders import make_df, values
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents, generate_prose

PIECE_MODEL_FILE = queries.tokenizer_file(queries.PIECE_MODEL)
LIBRARY = SentencePieceProcessor(model_file=PIECE_MODEL_FILE)
MODEL = PieceModel(PIECE_MODEL_FILE)
TEXT_FRAGMENTS = st.sampled_from(
    [" ", " " * 9, "\n", "▁", "inter", "nation", "al", "ss", "--", "é", "語", "😀"]
)
SCORES = {"a": -2.0, "b": -2.1, "ab": -2.5, "ba": -2.2, "aab": -3.1, "abab": -4.3}


def encode_texts(model, texts):
    return ragged.to_list_array(*model.encode(pa.array(texts))).to_pylist()


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_sentencepiece(texts):
    assert encode_texts(MODEL, texts) == LIBRARY.encode(texts, num_threads=1)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.integers(3, 300) | st.integers(3, 31_999) | st.just(0), max_size=8))
def test_decode_matches_sentencepiece(ids):
    ids = [1, *ids, 2]
    assert MODEL.decode(np.array(ids), np.array([0, len(ids)])).to_pylist() == [
        LIBRARY.decode(ids)
    ]


def test_unigram_model_segments_by_piece_scores(tmp_path):
    # The last value of a protobuf field takes precedence, so appending these bytes sets the
    # model type to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(Path(PIECE_MODEL_FILE).read_bytes() + b"\x12\x02\x18\x01")
    texts = generate_prose(1, 200).replace("ñ", "n").split()
    expected = SentencePieceProcessor(model_file=str(path)).encode(texts, num_threads=1)
    assert (
        encode_texts(PieceModel(str(path)), texts)
        == expected
        != encode_texts(MODEL, texts)
    )


@settings(database=None, deadline=None)
@given(st.text("abc", max_size=13))
def test_viterbi_finds_optimal_segmentation(text):
    scores = SCORES | {"c": -9.0}

    def find_best_score(suffix):
        candidates = [
            score + find_best_score(suffix[len(p) :])
            for p, score in scores.items()
            if suffix.startswith(p)
        ]
        return max(candidates, default=0.0)

    pieces = list(StreamingViterbi(SCORES, unknown_score=-9.0).pieces(text))
    assert "".join(pieces) == text
    assert sum(map(scores.get, pieces)) == pytest.approx(find_best_score(text))


@pytest.mark.parametrize(
    "search", [StreamingViterbi(SCORES), MergeOrderViterbi(SCORES)]
)
def test_emits_pieces_from_infinite_stream_with_bounded_lookahead(search):
    consumed = []
    stream = (consumed.append(character) or character for character in cycle("aabbbab"))
    pieces = list(islice(search.pieces(stream), 1_000))
    assert len(consumed) - len("".join(pieces)) <= 3 * search.width
    assert pieces == list(search.pieces("aabbbab" * 1_000))[:1_000]


def test_edge_case_texts_round_trip_without_truncation(spark, tmp_path):
    report = queries.sentence_piece_ids(
        spark, write_corpus(documents(spark, EDGE_CASE_TEXTS), tmp_path)
    )
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert values(decode_pieces(report, PIECE_MODEL_FILE), *report.columns, "text") == [
        (index, len(ids), True, ids, texts[index])
        for index, ids in enumerate(LIBRARY.encode(texts))
    ]


def test_handles_duplicates_lossy_encoding_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["a", "a", "a▁b"], ids=[1, 1, None]).withColumn(
        "ids", F.lit("old")
    )
    actual = values(
        encode_pieces(docs, PIECE_MODEL_FILE), "doc_id", "n_tokens", "round_trip"
    )
    assert actual == [(None, 2, False), (1, 1, True), (1, 1, True)]
    assert encode_pieces(documents(spark, []), PIECE_MODEL_FILE).isEmpty()


def test_decode_handles_null_and_out_of_vocabulary_ids(spark):
    df = make_df(
        spark,
        {"ids": "array<int>"},
        [{"ids": ids} for ids in (None, [], [None], [99_999])],
    )
    assert values(decode_pieces(df, PIECE_MODEL_FILE), "text") == [
        ("",),
        ("",),
        (" ⁇ ",),
        (" ⁇ ",),
    ]
