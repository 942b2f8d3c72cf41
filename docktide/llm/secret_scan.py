"""Scan text for credentials using a trigram inverted index, without Python UDFs.

Each rule's regex is converted to a Boolean trigram query. The posting lists of those trigrams are
intersected to find candidate documents, and the regex runs only on the candidates. A rule with no
required trigrams, such as the one for long hexadecimal strings, runs on every document.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm import spans
from docktide.llm.cluster import stored
from docktide.llm.columns import (
    bind,
    sanitize_text,
    temp_column_name,
    with_struct_fields,
)
from docktide.llm.trigram_query import Query, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A Java regex for one kind of secret. Each match must also match `confirm`, if set."""

    kind: str
    pattern: str
    confirm: str | None = None


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        confirm=r"""^[^:=]*+[:=] *+["']?+.{6}""",
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        "-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----[A-Za-z0-9+/=\\r\\n]*",
    ),
    SecretRule(
        "github_token", r"\b(?:gh[oprsu]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
RULES = (*GENERIC_RULES, *FORMAT_RULES)


def build_trigram_postings(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Build an inverted index with one row per lowercase `trigram` and `doc_id` containing it.

    A full index can be persisted and reused for any rule. For a single scan, pass only the
    `trigrams` that its rules reference to get a much smaller index.
    """
    trigram_pattern = (
        "(?s:...)" if trigrams is None else _build_trie_pattern(sorted(trigrams))
    )
    doc_trigrams = F.regexp_extract_all(
        F.lower(sanitize_text(text_col)), F.lit(f"(?=({trigram_pattern}))"), 1
    )
    trigram = F.explode(F.array_distinct(doc_trigrams)).alias("trigram")
    return docs.select(trigram, F.col(id_col).alias("doc_id"))


def find_candidate_documents(
    postings: DataFrame, queries: dict[int, Query]
) -> DataFrame:
    """Return each `doc_id` that satisfies a query, with the matching rule indices in `rules`."""
    query_postings = postings.filter(
        F.col("trigram").isin(*_collect_query_trigrams(queries))
    )
    # The size of each collected set is bounded by the number of trigrams in the queries.
    doc_trigrams = query_postings.groupBy("doc_id").agg(
        F.collect_set("trigram").alias("held")
    )
    rule_matches = (
        F.when(
            query.holds(lambda trigram: F.array_contains("held", trigram)), rule_index
        )
        for rule_index, query in queries.items()
    )
    doc_rules = doc_trigrams.select(
        "doc_id", F.array_compact(F.array(*rule_matches)).alias("rules")
    )
    return doc_rules.filter(F.size("rules") > 0)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    postings: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) spans, sorted by start and then by rule.

    The result is identical to a full scan with every rule. Spans from different rules may overlap.
    `postings` is a precomputed index of these documents; if omitted, one is built. Null and empty
    texts have no spans. Rows with duplicate or null IDs share postings but are scanned
    independently. An existing `secrets` column is overwritten.
    """
    rule_queries = (
        (rule_index, build_trigram_query(rule.pattern))
        for rule_index, rule in enumerate(rules)
    )
    queries = {rule_index: query for rule_index, query in rule_queries if query}
    join_key = temp_column_name("doc_id")
    rules_col = temp_column_name("rules")
    if queries:
        if postings is None:
            postings = build_trigram_postings(
                docs, _collect_query_trigrams(queries), id_col, text_col
            )
        candidates = stored(
            find_candidate_documents(postings, queries), "secret-candidates"
        )
        docs = docs.join(
            candidates.toDF(join_key, rules_col),
            F.col(id_col).eqNullSafe(F.col(join_key)),
            "left",
        )

    def apply_rule(text: Column, rule_index: int) -> Column:
        rule_spans = _find_rule_spans(rules[rule_index], rule_index, text)
        if rule_index not in queries:
            return rule_spans
        return F.when(F.array_contains(rules_col, rule_index), rule_spans).otherwise(
            F.array()
        )

    def apply_all_rules(text: Column) -> Column:
        return F.concat(
            *(apply_rule(text, rule_index) for rule_index in range(len(rules)))
        )

    sorted_spans = F.sort_array(bind(sanitize_text(text_col), apply_all_rules))["span"]
    return with_struct_fields(docs, F.struct(sorted_spans.alias("secrets"))).drop(
        join_key, rules_col
    )


def _find_rule_spans(rule: SecretRule, rule_index: int, text: Column) -> Column:
    """Return the rule's spans, each wrapped in a struct that starts with its sort keys."""

    def add_sort_keys(match: Column) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        span = F.struct(F.lit(rule.kind).alias("kind"), start, end)
        return F.struct(start, F.lit(rule_index).alias("rule"), span.alias("span"))

    matches = spans.matches(text, rule.pattern)
    if rule.confirm:
        matches = F.filter(matches, lambda match: match["value"].rlike(rule.confirm))
    return F.transform(matches, add_sort_keys)


def _collect_query_trigrams(queries: dict[int, Query]) -> list[str]:
    return sorted(set().union(*(query.trigrams for query in queries.values())))


def _build_trie_pattern(strings: list[str]) -> str:
    """Build a regex for sorted, equal-length strings that tests each common prefix only once."""
    if strings == [""]:
        return ""
    branches = [
        rf"\x{{{ord(first_char):x}}}{_build_trie_pattern([string[1:] for string in group])}"
        for first_char, group in groupby(strings, key=lambda string: string[0])
    ]
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"
