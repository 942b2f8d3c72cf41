"""All credentials in these tests are synthetic."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docktide.llm import queries
from docktide.llm.secret_scan import (
    FORMAT_RULES,
    RULES,
    SecretRule,
    find_candidate_documents,
    find_secrets,
    build_trigram_postings,
)
from docktide.llm.trigram_query import build_trigram_query
from tests.builders import collect_records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents
from tests.test_scaling import get_explain_output

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Generic secret kind -> (pattern, capture group, minimum length of that group).
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    *"=:'\" \né😀İK",
    "ToKen",
    "token=",
    "api_key",
    "ſecret",
    "AKIA",
    "EXAMPLE0",
    "0a1b2c3d",
    "abcde",
]
SECRET_EXAMPLES = {
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nTUFERVVQ",
    "github_token": "ghp_" + "X" * 36,
    "slack_token": "xoxb-" + "X" * 12,
    "stripe_key": "sk_live_" + "X" * 16,
    "google_key": "AIza" + "X" * 35,
    "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "bearer": "Bearer " + "X" * 20,
    "url_password": "://someone:made-up@",
}
PATTERNS = st.recursive(
    st.sampled_from(["a", "B", "abc", "[ab]", "[a-z]", "[^a]", ".", "é", r"\d"]),
    lambda part: st.builds("{}{}{}".format, part, part, part)
    | st.builds("({}|{})".format, part, part)
    | st.builds(
        "(?:{}){}".format,
        part,
        st.sampled_from(["?", "*", "+", "{2}", "{1,3}", "{4,}"]),
    ),
    max_leaves=7,
)


@settings(database=None, deadline=None, max_examples=300)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True)).lower()
    query = build_trigram_query(pattern)
    assert query is None or query.holds(lambda trigram: trigram in text)


def test_queries_reject_near_misses_and_only_hex_needs_a_full_scan():
    query = build_trigram_query("(foo|ba[rz])+.*api_?key")
    texts = ("baz apikey", "foo api_key", "bat apikey", "foo api key")
    assert [query.holds(text.__contains__) for text in texts] == [
        True,
        True,
        False,
        False,
    ]
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) is None
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern", ["ab", "abc|x", "(abc)*", r"\p{L}abc", "[a[b]]cde", "(?iu)secret"]
)
def test_query_is_none_without_guaranteed_trigram(pattern):
    assert build_trigram_query(pattern) is None


def test_base_spans_match_full_regex_scan(spark, tmp_path):
    rng = random.Random(5)
    weights = [1] * 14 + [3, 9, 9, 3]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, weights, k=25)) for _ in range(1_500)),
    ]
    texts += ["token=token: abcdefgh", "f" * 300_000, "é token=abcdef " * 20_000]
    report = queries.secret_spans(
        spark, write_corpus(documents(spark, texts), tmp_path)
    )
    rows = collect_records(report, "doc_id")
    for text, row in zip(texts, rows, strict=True):
        matches = sorted(
            (match.start(), rule_index, kind, match.end())
            for rule_index, (kind, (pattern, group, min_length)) in enumerate(
                BASE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        expected = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in matches)
        assert (row["spans"], row["base_sha256"]) == (
            expected,
            hashlib.sha256(expected.encode()).hexdigest(),
        )
        assert all(row[f"n_{kind}"] == expected.count(kind) for kind in BASE_RULES)
    assert all(sum(row[f"n_{kind}"] > 0 for row in rows) > 50 for kind in BASE_RULES)
    assert not re.search("Python|Arrow", get_explain_output(report))


def test_full_index_supports_all_format_rules_and_prunes_candidates(spark):
    docs = documents(
        spark, [f"see {secret} here" for secret in SECRET_EXAMPLES.values()]
    )
    postings = build_trigram_postings(docs)
    rows = collect_records(find_secrets(docs, FORMAT_RULES, postings), "doc_id")
    assert [row["secrets"] for row in rows] == [
        [{"kind": kind, "start": 4, "end": 4 + len(secret)}]
        for kind, secret in SECRET_EXAMPLES.items()
    ]
    rule_queries = {
        index: build_trigram_query(rule.pattern)
        for index, rule in enumerate(FORMAT_RULES)
    }
    assert values(
        find_candidate_documents(postings, rule_queries), "doc_id", "rules"
    ) == [(n, [n]) for n in rule_queries]


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["key1", "key1", "none", "key2"], ids=[1, 1, 1, None])
    docs = docs.withColumns(
        {name: F.lit("old") for name in ("secrets", "rules", "trigram")}
    )
    for pattern in (r"key\d", r"\d"):
        result_df = find_secrets(docs, [SecretRule("key", pattern)]).withColumn(
            "n", F.size("secrets")
        )
        assert values(result_df, "doc_id", "n") == [(None, 1), (1, 0), (1, 1), (1, 1)]
    assert find_secrets(documents(spark, [])).isEmpty()
