"""Detect and mask personal data (PII) by weak supervision, without labelled data or Python UDFs.

High-recall patterns extract candidate spans. Regex, checksum, gazetteer and context labelers vote
on each or abstain. The first pass counts vote patterns across the corpus; expectation-maximisation
estimates each labeler's accuracy from their agreement, and its posteriors train the span
classifier (`label_model`). The second pass applies that classifier as a column expression.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import built_once, flag
from docktide.llm import spans
from docktide.llm.columns import bind, sanitize_text, with_struct_fields
from docktide.llm.label_model import SpanClassifier, fit_classifier
from docktide.llm.personal_kinds import (
    BASE_KINDS,
    KINDS,
    LabelerPatterns,
    PersonalDataKind,
)

LABELERS = ("format", "checksum", "gazetteer", "before", "after")

# Classifier features in addition to the votes, as (match field, regex to search for in it).
TRAITS = {
    "opens_sentence": ("before", r"(?:^|[.!?\n])\s*$"),
    "follows_label": ("before", r"[:=]\s*$"),
    "closes_clause": ("after", r"^(?:[.,;)\n]|$)"),
}


def fit_span_classifier(docs: DataFrame, text_col: str = "text") -> SpanClassifier:
    """Fit the classifier on all candidate spans, falling back to its prior if there are none."""
    candidates = docs.select(F.inline(_extract_candidates(text_col)))
    # Safe to collect: at most len(KINDS) * 3 ** len(LABELERS) * 2 ** len(TRAITS) rows.
    patterns = sorted(candidates.groupBy("kind", "features").count().collect())
    features = np.array([row.features for row in patterns]).reshape(
        -1, len(LABELERS) + len(TRAITS)
    )
    votes, context_features = np.hsplit(features, [len(LABELERS)])
    kinds, counts = (
        np.array([row[name] for row in patterns]) for name in ("kind", "count")
    )
    return fit_classifier(kinds, votes, context_features, counts, len(KINDS))


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `pii`: spans with `kind`, `start`, `end` and `probability`, sorted by kind, then start.

    Candidates in `BASE_KINDS` are accepted if they pass format and checksum validation, regardless
    of other votes. The rest are accepted if their probability exceeds 0.5 and they are not nested
    in another span. If no classifier is given, one is first fitted on `docs`.

    Null and empty texts have no spans, duplicate rows are preserved, and an existing `pii` column
    is overwritten. Texts are scanned in full and never shuffled.
    """
    classifier = classifier or fit_span_classifier(docs, text_col)
    kind_names = F.lit([kind.name for kind in KINDS])
    biases = F.lit(classifier.biases)
    weights = F.array(*map(F.lit, classifier.weights))

    def classify(candidate: Column) -> Column:
        kind = candidate["kind"]
        features = candidate["features"]
        terms = F.zip_with(
            features, F.get(weights, kind), lambda value, weight: value * weight
        )
        logit = F.aggregate(
            terms, F.get(biases, kind), lambda total, term: total + term
        )
        span = F.struct(
            F.get(kind_names, kind).alias("kind"),
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            (1 / (1 + F.exp(-logit))).alias("probability"),
        )
        is_valid = (
            F.least(
                *(features[LABELERS.index(name)] for name in ("format", "checksum"))
            )
            >= 0
        )
        return F.when(F.when(_is_base_kind(span), is_valid).otherwise(logit > 0), span)

    accepted = spans.drop_nested(
        F.array_compact(F.transform(_extract_candidates(text_col), classify)),
        _is_base_kind,
    )
    sorted_spans = spans.sort_spans(
        accepted,
        lambda span: [F.array_position(kind_names, span["kind"]), span["start"]],
    )
    return with_struct_fields(docs, F.struct(sorted_spans.alias("pii")))


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, text_col: str = "text"
) -> DataFrame:
    """Run `find_personal_data` and replace each span in the text with its kind, e.g. `[EMAIL]`.

    Null texts and texts without spans are left unchanged.
    """
    annotated = find_personal_data(docs, classifier, text_col)
    return annotated.withColumn(
        text_col, spans.mask_text(F.col(text_col), F.col("pii"))
    )


def _is_base_kind(span: Column) -> Column:
    return span["kind"].isin(*BASE_KINDS)


@built_once
def _extract_candidates(text_col: str) -> Column:
    """Extract all candidate spans, each with its `kind` index, `start`, `end` and `features`."""

    def extract(text: Column) -> Column:
        groups = []
        for prefilter in dict.fromkeys(kind.sign for kind in KINDS):
            candidates = F.concat(
                *(
                    _extract_candidates_of_kind(text, kind)
                    for kind in KINDS
                    if kind.sign == prefilter
                )
            )
            groups.append(
                F.when(text.rlike(prefilter), candidates).otherwise(F.array())
                if prefilter
                else candidates
            )
        return F.concat(*groups)

    return bind(sanitize_text(text_col), extract)


def _extract_candidates_of_kind(text: Column, kind: PersonalDataKind) -> Column:
    def build_candidate(match: Column) -> Column:
        votes = {
            "format": _vote(match["value"], kind.format),
            "checksum": (
                2 * flag(kind.checksum(match["value"])) - 1
                if kind.checksum
                else F.lit(0)
            ),
            "gazetteer": _vote(match["value"], kind.gazetteer),
            "before": _vote(match["before"], kind.before),
            "after": _vote(match["after"], kind.after),
        }
        context_features = (
            flag(match[field].rlike(pattern)) for field, pattern in TRAITS.values()
        )
        return F.struct(
            F.lit(KINDS.index(kind)).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.array(*(votes[name] for name in LABELERS), *context_features).alias(
                "features"
            ),
        )

    return F.transform(spans.matches(text, kind.pattern), build_candidate)


def _vote(text: Column, patterns: LabelerPatterns) -> Column:
    vote = flag(text.rlike(patterns.supports)) if patterns.supports else F.lit(0)
    return (
        F.when(text.rlike(patterns.opposes), -1).otherwise(vote)
        if patterns.opposes
        else vote
    )
