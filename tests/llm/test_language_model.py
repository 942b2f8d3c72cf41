import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from docktide.llm import queries, ragged
from docktide.llm.gru import GRUNetwork
from docktide.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)
from tests.builders import collect_records, values
from tests.comparison import data_dir
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    split_lowercase_words,
)

CLASS_SIZES = np.array([1, 3, 2, 1])
NETWORK = GRUNetwork(CLASS_SIZES, hidden=3)
FLAT_PARAMS = np.random.default_rng(0).normal(
    0, 0.6, len(NETWORK.initial(np.full(7, 1 / 7), 0))
)


def reference_distributions(network, flat_params, class_sizes, symbols):
    """Yield the next-symbol probability distribution at each position of a single text."""
    weights = network.parts(flat_params.astype(float))
    size = network.hidden
    state, previous = np.zeros(size), network.symbols
    for symbol in symbols:
        x_proj = (
            weights["input"] @ weights["embedding"][previous]
            + weights["gate_bias"][:, 0]
        )
        h_proj = weights["recurrent"] @ state
        update, reset = (1 / (1 + np.exp(-2 * (x_proj + h_proj)[: 2 * size]))).reshape(
            2, size
        )
        state = update * state + (1 - update) * np.tanh(
            x_proj[-size:] + reset * h_proj[-size:]
        )
        class_scores, symbol_scores = (
            np.exp(weights[name] @ state + weights[f"{name}_bias"][:, 0])
            for name in (
                "class",
                "symbol",
            )
        )
        by_class = zip(
            class_scores / class_scores.sum(),
            np.split(symbol_scores, np.cumsum(class_sizes)),
        )
        yield np.concatenate(
            [prob * scores / scores.sum() for prob, scores in by_class]
        )
        previous = symbol


@pytest.mark.parametrize("lanes", [1, 3, 512])
def test_hidden_state_persists_within_text_and_resets_between_texts(lanes):
    texts = [np.random.default_rng(n).integers(0, 7, n) for n in (1, 40, 9_000, 2, 300)]
    offsets = ragged.lengths_to_offsets([len(text) for text in texts])
    expected = [
        math.log(probs[symbol])
        for text in texts
        for symbol, probs in zip(
            text, reference_distributions(NETWORK, FLAT_PARAMS, CLASS_SIZES, text)
        )
    ]
    actual = NETWORK.log_probabilities(
        FLAT_PARAMS, np.concatenate(texts), offsets, lanes
    )
    np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_gradients_match_finite_differences():
    symbols = np.random.default_rng(1).integers(0, 7, 19)
    offsets = np.array([0, 4, 11, 19])
    (window,) = NETWORK.windows(symbols, offsets, np.array([0, 11, 19]), steps=11)
    gradient, _ = NETWORK.gradient(FLAT_PARAMS, window, np.zeros((3, 2)))

    def loss(flat_params):
        return -NETWORK.log_probabilities(flat_params, symbols, offsets).mean()

    expected = [
        (loss(FLAT_PARAMS + step) - loss(FLAT_PARAMS - step)) / 2e-6
        for step in 1e-6 * np.eye(len(FLAT_PARAMS))
    ]
    np.testing.assert_allclose(gradient, expected, atol=1e-7)


def generate_patterned_text(seed):
    """Generate sentences with the same first and last word and two random words in between."""
    rng = random.Random(seed)
    topics = rng.choices(["Red", "green", "blue", "grey"], k=40)
    return " ".join(
        f"{topic} n{rng.randrange(5)} m{rng.randrange(5)} {topic}." for topic in topics
    )


def test_report_counts_are_exact_and_model_learns_long_range_context(spark, tmp_path):
    texts = [*(generate_patterned_text(seed) for seed in range(400)), *EDGE_CASE_TEXTS]
    corpus_dir = write_corpus(documents(spark, texts), tmp_path)
    rows = collect_records(queries.language_model_scores(spark, corpus_dir), "doc_id")

    tokenized_docs = [[*split_lowercase_words(text), None] for text in texts]
    held_out = [
        zlib.crc32(str(index).encode()) % 10 == 0 for index in range(len(texts))
    ]
    counts = Counter(
        token
        for doc, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in doc
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    assert [
        (row["held_out"], row["n_tokens"], row["n_known"], row["train_tokens"])
        for row in rows
    ] == [
        (is_held_out, len(doc), sum(token in counts for token in doc), counts.total())
        for doc, is_held_out in zip(tokenized_docs, held_out)
    ]
    base_scores = [
        sum(math.log10((counts[token] + 0.1) / total) for token in doc)
        for doc in tokenized_docs
    ]
    assert [row["base_score"] for row in rows] == pytest.approx(base_scores, rel=1e-12)

    # Without the first word as context, each four-word sentence has 4 * 5 * 5 * 4 possibilities.
    held_out_rows = [row for row in rows[:400] if row["held_out"]]
    assert np.mean([row["perplexity"] for row in held_out_rows]) < 400**0.25


def test_model_beats_unigram_baseline_on_held_out_prose_with_many_unseen_words(spark):
    scores = queries.language_model_scores(spark, data_dir("sf0.001")).filter(
        "held_out"
    )
    assert scores.agg(F.sum("score") > F.sum("base_score")).first()[0]


def test_scores_match_normalized_distribution_over_full_vocabulary(spark):
    texts = ["a a a a a a b b b b b c c c c d d d e e f g", "a b"]
    settings = ModelSettings(hidden=4, shortlist=2, classes=1, listed_words=4, merges=2)
    model = train_language_model(documents(spark, texts), settings)
    lexicon = model.lexicon.value
    assert lexicon.class_sizes.tolist() == [
        2,
        1,
        1,
    ] and lexicon.shares.sum() == pytest.approx(1)

    # One frequency band holds c and d; the other holds e, f, g and the end and unknown tokens.
    symbols = [1, 2, 3, 3, 3]
    in_band_probs = [1, 3.1 / 7.2, 2.1 / 6.5, 0.1 / 6.5, 2.1 / 6.5]
    distributions = reference_distributions(
        model.network, model.parameters, lexicon.class_sizes, symbols
    )
    expected = sum(
        math.log10(dist[s] * prob)
        for dist, s, prob in zip(distributions, symbols, in_band_probs)
    )
    docs = documents(spark, ["B d e new"] * 3, ids=[1, 1, None]).withColumn(
        "score", F.lit("old")
    )
    actual = values(score_documents(docs, model), "doc_id", "n_known", "score")
    assert actual == [
        (doc_id, 4, pytest.approx(expected, abs=1e-4)) for doc_id in (None, 1, 1)
    ]


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []), ModelSettings(merges=1))
    assert score_documents(documents(spark, []), model).isEmpty()
    scored_df = score_documents(documents(spark, ["new words"]), model)
    assert values(scored_df, "n_tokens", "n_known", "score") == [(3, 0, 0.0)]
