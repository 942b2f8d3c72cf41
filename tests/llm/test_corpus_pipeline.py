from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from docktide.llm import queries
from docktide.llm.sentence_pieces import decode_pieces
from tests.builders import collect_records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents, generate_prose


def test_token_ids_reflect_every_pipeline_stage(spark, tmp_path):
    # The email address is synthetic.
    letter = generate_prose("letter", 117) + " Write to ann@mail.example."
    web_texts = [generate_prose(seed) for seed in range(6)]
    texts = [
        f"Home | News | Shop\n{letter}",
        f"So {letter}",
        "buy " * 99,
        None,
        *web_texts,
        web_texts[0],
    ]
    docs = documents(spark, texts, sources=["letters"] * 4 + ["web"] * 7)
    token_ids = corpus_pipeline.run(spark, write_corpus(docs, tmp_path))

    rows = collect_records(
        decode_pieces(token_ids, queries.tokenizer_file(queries.PIECE_MODEL))
    )
    doc_counts = Counter((row["doc_id"], row["text"]) for row in rows)
    assert doc_counts.pop((0, letter.replace("ann@mail.example", "[EMAIL]"))) == 3
    assert list(doc_counts.values()) == [1] * 4 and set(doc_counts) < set(
        enumerate(web_texts, 4)
    )
    assert all(row["round_trip"] for row in rows)


def test_each_stage_handles_edge_cases_and_preserves_columns(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1), generate_prose(1), generate_prose(2)]
    docs = documents(
        spark, texts, [*range(len(EDGE_CASE_TEXTS)), 99, 99, None], [None] * len(texts)
    )
    conflicting_cols = (
        "kept",
        "component_id",
        "pii",
        "size",
        "copies",
        "rest",
        "stays",
        "a.b",
    )
    docs = docs.withColumns({name: F.lit("mine") for name in conflicting_cols})
    *filters, (_, encode) = corpus_pipeline.STAGES
    results = [collect_records(stage(spark, docs, "")) for _, stage in filters]

    assert [len(rows) for rows in results] == [
        4,
        len(texts) - 1,
        len(texts),
        len(texts) - 4,
    ]
    for row in (row for rows in results for row in rows):
        assert list(row) == docs.columns and {
            row[name] for name in conflicting_cols
        } == {"mine"}
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
    assert values(encode(spark, docs, ""), "round_trip") == [(True,)] * len(texts)


def test_empty_corpus_produces_no_token_ids(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus(documents(spark, []), tmp_path)
    ).isEmpty()
