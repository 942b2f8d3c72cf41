from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docktide.llm import queries
from docktide.llm.line_quality import QualityRules, clean_lines, judge
from tests.builders import values
from tests.comparison import data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    generate_prose,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
GOOD_TEXT = generate_prose(1)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def evaluate_quality(*texts, **rules):
    return pa.table(judge(pa.array(texts), QualityRules(**rules))).to_pylist()


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.text("aaé#| \n\t\r", max_size=40), min_size=1, max_size=5))
def test_counts_match_reference(texts):
    actual = [
        tuple(row[name] for name in BASE_COLUMNS) for row in evaluate_quality(*texts)
    ]
    assert actual == [reference_counts(text) for text in texts]


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        ("Home | News | Sport | Contact", "navigation"),
        ("Shop > Garden > Hand tools.", "navigation"),
        ("Read more...", "navigation"),
        ("© 2020 Example. All Rights Reserved.", "boilerplate"),
        (GOOD_TEXT.split("\n")[0], "boilerplate"),
        ("cheap flights cheap hotels best deals", "punctuation"),
        ("BUY!! NOW!! TODAY!!", "punctuation"),
        ("win*** big$$$ money###.", "punctuation"),
    ],
)
def test_removes_failing_line_and_keeps_document(line, rule):
    (row,) = evaluate_quality(f"{GOOD_TEXT}\n\n{line}")
    counts = {
        name: row[f"n_{name}_lines"]
        for name in ("navigation", "boilerplate", "punctuation")
    }
    assert {name: count for name, count in counts.items() if count} == {rule: 1}
    assert row["kept"] and row["clean_text"] == GOOD_TEXT + "\n"


@pytest.mark.parametrize(
    "line",
    [
        'She said: "No."',
        "これは文です。",
        "It ends. Then a tail",
        generate_prose(2, 30) + " See terms of use.",
    ],
)
def test_keeps_prose_lines(line):
    assert (
        evaluate_quality(f"{GOOD_TEXT}\n{line}")[0]["clean_text"]
        == f"{GOOD_TEXT}\n{line}"
    )


def test_removed_fraction_and_word_count_thresholds_are_inclusive():
    n_chars = len("".join(split_words(GOOD_TEXT)))
    texts = (
        f"{GOOD_TEXT}\n{'x' * n_chars}",
        f"{GOOD_TEXT}\n{'x' * (n_chars + 1)}",
        generate_prose(3, 50),
        generate_prose(3, 49),
    )
    assert [row["kept"] for row in evaluate_quality(*texts)] == [
        True,
        False,
        True,
        False,
    ]


def test_empty_phrase_lists_match_nothing():
    (row,) = evaluate_quality(
        "Read more.\nUses cookies.", navigation_labels=(), boilerplate_phrases=()
    )
    assert row["lost_chars"] == 0


def test_report_handles_edge_case_texts(spark, tmp_path):
    report = queries.quality_verdicts(
        spark, write_corpus(documents(spark, EDGE_CASE_TEXTS), tmp_path)
    )
    assert values(report, "doc_id", *BASE_COLUMNS, "kept") == [
        (index, *reference_counts(text), text == EDGE_CASE_TEXTS[-1])
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = documents(spark, [GOOD_TEXT] * 3, ids=[1, 1, None]).withColumn(
        "kept", F.lit("old")
    )
    assert values(clean_lines(docs), "kept", "clean_text") == [(True, GOOD_TEXT)] * 3
    assert clean_lines(documents(spark, [])).isEmpty()


def test_verdicts_agree_with_quality_labels(spark):
    corpus_dir = data_dir("sf0.01")
    verdicts = queries.quality_verdicts(spark, corpus_dir).filter("n_words >= 50")
    labelled_df = verdicts.join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05
