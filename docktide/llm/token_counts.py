"""Count byte-level BPE tokens using vectorized, rank-ordered merges.

The pre-tokens of a batch are concatenated into one ragged array of symbols. Each iteration merges
the lowest-ranked pair in every pre-token with a few array operations. A pre-token is removed from
the array once it has no mergeable pairs, and its remaining symbols are its tokens.
"""

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from docktide.llm import ragged
from docktide.llm.cluster import with_computed_columns
from docktide.llm.columns import sanitize_text
from docktide.llm.fragments import FragmentCache, split_into_fragments, word_ends

_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8) and `n_tokens` for each full text, without a shuffle.

    Counts match the `tokenizers` library for the same file: no BOS or EOS token is added, and a
    special token in the text counts as one token. Null and empty texts have counts of 0, duplicate
    rows are preserved, and existing columns with the output names are overwritten.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer_file)
    )

    def count_batch(texts: pa.Array) -> dict:
        n_bytes = pc.binary_length(texts).cast(pa.int64())
        return {"n_bytes": n_bytes, "n_tokens": broadcast_counter.value.count(texts)}

    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        count_batch,
        {"n_bytes": "long", "n_tokens": "long"},
    )


class MergeTable:
    """BPE merges as (left, right, merged) symbol IDs, ordered by rank."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        pairs = left << 32 | right
        order = np.argsort(pairs)
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)
        self._merged = merged.astype(np.int32)

    def surviving_symbols(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the length of each non-empty sequence after applying all possible merges."""
        token_counts = lengths.copy()
        active_rows = np.arange(len(lengths))
        symbols = symbols.copy()
        is_last = np.zeros(len(symbols), bool)
        is_last[np.cumsum(lengths) - 1] = True
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, is_last)

        while len(active_rows):
            starts = ragged.lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            merge_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep_mask)
            )
            symbols[merge_starts] = self._merged[ranks[merge_starts]]
            is_last[merge_starts] = is_last[merge_starts + 1]
            ranks[merge_starts] = -1
            keep_mask[merge_starts + 1] = False

            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            is_last = is_last[keep_indices]
            active_rows = active_rows[min_ranks != _NO_MERGE]
            token_counts[active_rows] = lengths = np.diff(
                np.flatnonzero(is_last), prepend=-1
            )
            merged_positions = np.flatnonzero(ranks < 0)
            stale_positions = np.concatenate([merged_positions - 1, merged_positions])
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, is_last)
        return token_counts

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_last: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position."""
        pairs = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="clip"
        )
        indices = np.searchsorted(self._pairs, pairs)
        is_mergeable = (self._pairs[indices] == pairs) & ~is_last[positions]
        return np.where(is_mergeable, self._ranks[indices], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in `aaaa`, starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


class TokenCounter:
    """Token counter using the merges and special tokens of a byte-level BPE `tokenizers` file."""

    def __init__(self, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        )
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        )

        alphabet = ByteLevel.alphabet()
        self._symbol_of = np.zeros(ord(max(alphabet)) + 1, np.int32)
        self._symbol_of[[ord(char) for char in alphabet]] = [
            vocab[char] for char in alphabet
        ]
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._special = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        fragments, offsets = split_into_fragments(texts, word_ends)
        return ragged.row_sums(self._memo(fragments).to_numpy(), offsets)

    @cached_property
    def _memo(self) -> FragmentCache:
        return FragmentCache(self._count_fragments)

    def _count_fragments(self, fragments: list[str]) -> pa.Array:
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        pre_tokens, offsets, special_counts = [], [0], []
        for fragment in fragments:
            parts = self._special.split(fragment)
            pre_tokens += [
                pre_token for part in parts for pre_token, _ in pre_tokenize(part)
            ]
            offsets.append(len(pre_tokens))
            special_counts.append(len(parts) - 1)

        code_points = np.frombuffer("".join(pre_tokens).encode("utf-32-le"), "<u4")
        lengths = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        token_counts = self._merges.surviving_symbols(
            self._symbol_of[code_points], lengths
        )
        return pa.array(
            ragged.row_sums(token_counts, np.array(offsets))
            + np.array(special_counts, np.int64)
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("lstrip", "rstrip", "single_word")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == (
            "BPE",
            "ByteLevel",
            None,
        )
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, model_options))
        and not any(
            " " in token["content"] or any(map(token.get, token_options))
            for token in config["added_tokens"]
        )
    )
