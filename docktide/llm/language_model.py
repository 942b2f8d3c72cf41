"""Train a GRU language model on a full corpus, and use it to score entire documents.

Texts are tokenized into ASCII-lowercased words followed by an end token. The network (`gru`)
predicts the most frequent words individually, and rarer words by frequency-rank bucket. A bucket's
probability is divided among its words in proportion to their smoothed counts, and the last bucket
includes the unknown word. The model is thus a proper distribution over the entire vocabulary, which
stays in a DataFrame of any size; tasks hold only the network and a bounded list of frequent words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm import ragged
from docktide.llm.cluster import (
    prepare_workers,
    iter_batch_slices,
    stored,
    with_computed_columns,
)
from docktide.llm.columns import sanitize_text
from docktide.llm.gru import GRUNetwork, Trainer
from docktide.llm.hashing import StringIndex

SMOOTHING = 0.1
# Words are never empty, so the empty string is safe to use as the end-of-sequence token.
END_TOKEN = ""

_MAX_LISTED_BYTES = 64
_PARTIAL_SCORE_SCHEMA = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "context_gain": "double",
    "unlisted": "array<string>",
}


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    `shortlist` words are predicted individually, in up to `classes` classes. Up to `listed_words`
    are broadcast with their counts. Backpropagation is truncated to `window` steps.
    """

    hidden: int = 16
    shortlist: int = 1024
    classes: int = 16
    listed_words: int = 1 << 19
    window: int = 16
    merges: int = 4
    learning_rate: float = 0.04
    seed: int = 0


class Lexicon:
    """The most frequent words by descending count, and the network's symbol id for each."""

    def __init__(
        self, top_words: pa.Table, tokens: int, vocab_size: int, settings: ModelSettings
    ):
        self._words = top_words["word"].combine_chunks()
        counts = top_words["count"].to_numpy()
        self.tokens, self.size = tokens, len(counts)
        # Words seen once share the last bucket, so the network learns to model unseen words.
        n_repeated = np.count_nonzero(counts > 1)
        shortlist_size = min(settings.shortlist, n_repeated)
        buckets = np.log2(
            np.arange(shortlist_size, n_repeated) // max(shortlist_size, 1)
        ).astype(np.int32)
        symbols = np.concatenate([np.arange(shortlist_size), shortlist_size + buckets])
        # The last entry (rank -1) is the fallback for words outside the lexicon.
        self.symbol_at = np.full(self.size + 1, symbols.max(initial=-1) + 1, np.int32)
        self.symbol_at[:n_repeated] = symbols
        total = tokens + SMOOTHING * (vocab_size + 1)
        self.log10_share_at = np.log10((np.append(counts, 0) + SMOOTHING) / total)

        unlisted_mass = tokens - counts.sum() + SMOOTHING * (vocab_size - self.size + 1)
        self.shares = (
            np.bincount(self.symbol_at, np.append(counts + SMOOTHING, unlisted_mass))
            / total
        )
        # Binning by square-root frequency balances class size against how often a class is used.
        sqrt_freqs = np.sqrt(self.shares[:shortlist_size])
        class_ids = (
            (sqrt_freqs.cumsum() - sqrt_freqs) * settings.classes // sqrt_freqs.sum()
        ).astype(int)
        sizes = np.unique(class_ids, return_counts=True)[1]
        self.class_sizes = np.append(
            sizes, np.ones(len(self.shares) - shortlist_size, int)
        )

    def ranks(self, words: pa.Array) -> np.ndarray:
        """Return the frequency rank of each word, or -1 if it is not in the lexicon."""
        return self._index.find(words.cast(self._words.type))

    @cached_property
    def _index(self) -> StringIndex:
        return StringIndex(self._words)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the `word` and `count` of all training tokens, its lexicon and network."""

    counts: DataFrame
    lexicon: Broadcast
    network: GRUNetwork
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame,
    settings: ModelSettings = ModelSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> LanguageModel:
    """Count all tokens, then train for one epoch on every token of every document.

    Documents are split by id hash into `merges` shards, each as large as all previous ones
    combined. For each shard, every task trains its own replica of the network, and the replicas are
    averaged, weighted by token count. The result therefore depends slightly on how the input is
    partitioned. A null text is treated as empty, and duplicate rows are all counted. With no
    documents, every token has probability 1.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    hash_bucket = F.pmod(
        F.xxhash64(F.lit(settings.seed), id_col), F.lit(1 << settings.merges - 1)
    )
    texts = docs.select(sanitize_text(text_col).alias("text"), hash_bucket.alias("lot"))

    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word string, count long"
    )
    counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    lexicon = spark.sparkContext.broadcast(_build_lexicon(counts, settings))

    network = GRUNetwork(lexicon.value.class_sizes, settings.hidden)
    parameters = network.initial(lexicon.value.shares, settings.seed)
    for shard_index in range(settings.merges):
        shard = texts.filter(
            F.col("lot").between((1 << shard_index) // 2, (1 << shard_index) - 1)
        )
        learning_rate = settings.learning_rate * (1 - shard_index / settings.merges)
        parameters = _train_and_average(
            shard, lexicon, Trainer(network, parameters, learning_rate, settings.window)
        )
    return LanguageModel(counts, lexicon, network, parameters)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_tokens`, `n_known`, `base_score` and `score`.

    `score` is the log10 probability of the whole text, with the hidden state carried across all its
    tokens. `base_score` is the same under the smoothed unigram model, and `n_known` counts the
    tokens seen in training. A null or empty text consists of just the end token. Rows with a
    duplicate or null id are scored independently, and other columns are ignored.
    """
    broadcast_lexicon = model.lexicon
    network = model.network
    parameters = model.parameters

    def score_batch(texts: pa.Array) -> dict:
        lexicon = broadcast_lexicon.value
        words, codes, offsets = _tokenize(texts)
        ranks = lexicon.ranks(words)[codes]
        symbols = lexicon.symbol_at[ranks]
        is_unlisted = ranks < 0
        log_probs = network.log_probabilities(parameters, symbols, offsets)
        gains = ragged.row_sums(
            log_probs - np.log(lexicon.shares)[symbols], offsets, np.float64
        )
        n_unlisted = ragged.row_sums(is_unlisted, offsets)
        return {
            "n_tokens": np.diff(offsets),
            "n_known": np.diff(offsets) - n_unlisted,
            "base_score": ragged.row_sums(
                lexicon.log10_share_at[ranks], offsets, np.float64
            ),
            "context_gain": gains / np.log(10),
            "unlisted": ragged.to_list_array(
                words.take(codes[is_unlisted]), ragged.lengths_to_offsets(n_unlisted)
            ),
        }

    rows = docs.select(F.col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    rows = with_computed_columns(
        rows, F.col("text"), score_batch, _PARTIAL_SCORE_SCHEMA
    ).drop("text")
    rows = stored(
        rows.withColumn("row", F.monotonically_increasing_id()), "partial-scores"
    )

    # Words outside the lexicon were scored as unknown. Join the full word counts to correct that.
    matched_words = rows.select("row", F.explode("unlisted").alias("word")).join(
        model.counts, "word"
    )
    corrections = matched_words.groupBy("row").agg(
        F.count("*").alias("found"),
        F.sum(F.log10(F.col("count") / SMOOTHING + 1)).alias("gain"),
    )
    base_score = F.col("base_score") + F.coalesce("gain", F.lit(0.0))
    return rows.join(corrections, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("context_gain")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch's vocabulary, each token's index into it, and each text's token offset."""
    words, offsets = ragged.split_words(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(words)
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(encoded.dictionary))
    vocab = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN], words.type)])
    return vocab, codes, offsets + np.arange(len(offsets))


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        _tokenize(batch["text"][row_slice])
        for batch in batches
        for row_slice in iter_batch_slices(batch["text"])
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, codes, _ in _tokenize_batches(batches):
        yield pa.record_batch({"word": words, "count": np.bincount(codes)})


def _build_lexicon(counts: DataFrame, settings: ModelSettings) -> Lexicon:
    """Build the lexicon using the lowest count threshold that keeps it within `listed_words`."""
    n_tokens, vocab_size = counts.agg(F.sum("count"), F.count("*")).first()
    short_words = counts.filter(F.octet_length("word") <= _MAX_LISTED_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    histogram = (
        histogram.orderBy(F.desc("count")).limit(settings.listed_words).toArrow()
    )
    within_limit = histogram["words"].to_numpy().cumsum() <= settings.listed_words
    min_count = int(
        histogram["count"].to_numpy()[within_limit].min(initial=np.iinfo(np.int64).max)
    )
    top_words = short_words.filter(F.col("count") >= min_count).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return Lexicon(top_words, n_tokens or 0, vocab_size, settings)


def _train_and_average(
    shard: DataFrame, lexicon: Broadcast, trainer: Trainer
) -> np.ndarray:
    """Train one replica per partition and return the token-weighted mean of their parameters."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_tokens = 0
        for words, codes, offsets in _tokenize_batches(batches):
            trainer.learn(
                lexicon.value.symbol_at[lexicon.value.ranks(words)][codes], offsets
            )
            n_tokens += len(codes)
        if n_tokens:
            indices = np.arange(len(trainer.flat))
            columns = [
                indices,
                trainer.flat.astype(np.float64),
                np.full_like(indices, n_tokens),
            ]
            yield pa.record_batch(columns, names=["place", "value", "tokens"])

    replicas = shard.select("text").mapInArrow(
        train_partition, "place long, value double, tokens long"
    )
    weighted_mean = F.sum(F.col("value") * F.col("tokens")) / F.sum("tokens")
    means = replicas.groupBy("place").agg(weighted_mean.alias("value")).toArrow()
    parameters = trainer.flat.copy()
    parameters[means["place"].to_numpy()] = means["value"].to_numpy()
    return parameters
