"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from docktide.llm import queries
from docktide.llm.label_model import estimate_reliabilities, fit_classifier
from docktide.llm.personal_data import find_personal_data, mask_personal_data
from tests.builders import collect_records, values
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, documents
from tests.test_scaling import get_explain_output


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * n, 10)) for n in digits[-2::-2])
    ) % 10 == 0


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        "[0-9]([ -]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and is_luhn_valid(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
TEXT_FRAGMENTS = [
    *"@.-+_ \n()0é😀",
    *(
        "ann",
        "a@b.example",
        "10.0.0.1",
        "255",
        "256",
        "0001.",
        "+1 (555) 010-0199",
        "+12345678",
    ),
    *("4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1112"),
]
MASKING_CASES = {
    "Write to ann@mail.example.": "Write to [EMAIL].",
    "﻿😀 +1 (555) 010-0199﻿ é": "﻿😀 [PHONE]﻿ é",
    "4111111111111111 72.16.8.1": "[PAYMENT_CARD] [IP]",
    "amex 3782 822463 10005": "amex [PAYMENT_CARD]",
    "Call me on 555-0123 or (555) 010-0123.": "Call me on [LOCAL_PHONE] or [LOCAL_PHONE].",
    "ssn: 123-45-6789": "ssn: [SSN]",
    "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
    "born on 3 May 1970": "born on [BIRTH_DATE]",
    "lives at 12 Maple Street.": "lives at [ADDRESS].",
    "ann [at] mail [dot] example": "[SPELLED_EMAIL]",
    "Contact Jane Q. Roe and Dr. Quibble.": "Contact [NAME] and Dr. [NAME].",
    "as Zork Blorple said": "as [NAME] said",
}
NON_PII_TEXTS = [
    "order 555-010-0123, part 123-45-6789, total 5550100123",
    "published 2020-01-02; see 3 May 1970; 4111111111111112",
    "the GNU General Public License, version 3, in Saint Paul",
    "Zork Blorple and Anna Anna Anna went to 12 Angry Men",
]


def reference_spans(text):
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def test_report_retains_all_base_spans_and_matches_reference(spark, tmp_path):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *MASKING_CASES,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=14)) for _ in range(1_500)),
    ]
    corpus_dir = write_corpus(documents(spark, texts), tmp_path)
    report = queries.personal_data_spans(spark, corpus_dir)
    for text, row in zip(texts, collect_records(report, "doc_id"), strict=True):
        expected = reference_spans(text)
        actual = [
            span for span in row["spans"].split(",") if span.split(":")[0] in BASE_RULES
        ]
        assert actual == expected, text
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(kind in span for span in expected)
            for kind in BASE_RULES
        )
    assert not re.search("Python|Arrow|Exchange", get_explain_output(report))


def test_masks_pii_and_leaves_other_text_unchanged(spark):
    texts = [*MASKING_CASES, *NON_PII_TEXTS, *EDGE_CASE_TEXTS]
    masked = values(mask_personal_data(documents(spark, texts)), "doc_id", "text")
    assert [text for _, text in masked] == [
        MASKING_CASES.get(text, text) for text in texts
    ]


def test_masking_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 200_000,
        "a" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "é a@b.example " * 20_000,
    ]
    masked = values(mask_personal_data(documents(spark, texts)), "doc_id", "text")
    assert [text for _, text in masked] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    docs = documents(spark, ["a@b.example"] * 3, ids=[1, 1, None]).withColumn(
        "pii", F.lit("old")
    )
    assert [row.pii[0].end for row in find_personal_data(docs).collect()] == [11] * 3
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_unsupervised_label_model_recovers_accuracies_and_beats_majority_vote():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.8, 0.6, 0.65])
    labels = rng.choice([-1, 1], (60_000, 1))
    votes = np.where(rng.random((len(labels), 4)) < accuracies, labels, -labels)
    votes[:, 1:] *= rng.random((len(labels), 3)) < 0.8
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    np.testing.assert_allclose(
        estimate_reliabilities(patterns, counts), accuracies, atol=0.02
    )

    kinds = np.zeros(len(counts))
    features = np.zeros((len(counts), 0))
    classifier = fit_classifier(kinds, patterns, features, counts, n_kinds=1)
    model_correct = (
        np.sign(votes @ classifier.weights[0] + classifier.biases[0]) == labels[:, 0]
    )
    majority_correct = np.sign(votes.sum(axis=1) + 0.5) == labels[:, 0]
    assert model_correct.mean() > 0.94 > majority_correct.mean() + 0.05
