"""Remove low-quality lines, then flag documents that are short, repetitive or lose too much text.

Line filters run first, so a page of good prose passes despite its menus and notices, while a page
that consists mostly of such lines is rejected.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from docktide.llm import ragged
from docktide.llm.cluster import with_computed_columns
from docktide.llm.columns import sanitize_text

# Characters that are rare in prose and common in markup and spam.
SYMBOLS = "#*$%&|<>"

# Terminal punctuation or a colon, with any closing quotes or brackets.
_SENTENCE_END = r"""[.!?:…]["'”’»)\]]*(\s|$)|[。！？؟।]"""
_EXCLAMATION_RUN = r"[!?][!?]+"
_MENU_SEPARATOR = r"[|•·›]|\s[>»/]\s"

# Link and button labels, matched against the whole line.
NAVIGATION_LABELS = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that identify legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "todos los derechos reservados",
    "tous droits réservés",
    "use cookies",
    "uses cookies",
)

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_punctuation_lines",
    "n_navigation_lines",
    "n_boilerplate_lines",
    "lost_chars",
)
_OUTPUT_SCHEMA = {
    **dict.fromkeys(_COUNT_COLUMNS, "long"),
    "base_failed": "boolean",
    "kept": "boolean",
    "clean_text": "string",
}


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level quality thresholds."""

    max_symbol_percent: int = 15
    max_exclaimed_word_percent: int = 30
    max_words_per_menu_item: int = 4
    max_notice_words: int = 30
    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES

    max_lost_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add `clean_text`, the `kept` flag and the underlying quality metrics, without a shuffle.

    A line with words is removed if it matches a rule below, and counted under the first match:

    - `n_navigation_lines`: a link label, or a menu of three or more short items.
    - `n_boilerplate_lines`: a short notice, or a duplicate of an earlier line in the document.
    - `n_punctuation_lines`: no terminal punctuation, or too many `SYMBOLS` or runs like `!!`.

    `lost_chars` counts the document's `word_chars` (code points in words) in removed lines,
    excluding duplicates of retained lines. `base_failed` flags a text with too few `n_words`, or
    too many `n_repeat_words` (words in trigrams that occur more than once). A document is kept
    unless it fails those checks or exceeds `max_lost_percent`. A value equal to a threshold passes.

    Null and empty texts have zero counts and are not kept. Duplicate rows are preserved, and input
    columns with the same name as an output column are overwritten.
    """
    return with_computed_columns(
        docs, sanitize_text(text_col), partial(judge, rules=rules), _OUTPUT_SCHEMA
    )


def judge(texts: pa.Array, rules: QualityRules) -> dict:
    """Compute the output columns of `clean_lines` for one batch of texts."""
    lines, doc_offsets = ragged.flatten_lists(pc.split_pattern(texts, "\n"))
    words, word_offsets = ragged.split_words(lines)
    n_words = np.diff(word_offsets)
    n_chars = ragged.row_sums(pc.utf8_length(words).to_numpy(), word_offsets)
    n_symbols = _count_ascii_chars(SYMBOLS, lines)

    is_duplicate = _is_duplicate_line(lines, doc_offsets) & (n_words > 0)
    is_navigation = _is_navigation(lines, n_words, rules)
    is_notice = _matches(
        lines,
        _build_phrase_pattern(rules.boilerplate_phrases),
        n_words <= rules.max_notice_words,
    )
    is_noise = (n_words > 0) & (
        ~_matches(lines, _SENTENCE_END)
        | (100 * n_symbols > rules.max_symbol_percent * n_chars)
        | (
            100 * _count_matches(lines, _EXCLAMATION_RUN)
            > rules.max_exclaimed_word_percent * n_words
        )
    )
    is_boilerplate = (is_notice | is_duplicate) & ~is_navigation
    is_low_quality = is_navigation | is_notice | is_noise

    line_metrics = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": is_duplicate,
        "n_navigation_lines": is_navigation,
        "n_boilerplate_lines": is_boilerplate,
        "n_punctuation_lines": is_noise & ~is_navigation & ~is_boilerplate,
        "lost_chars": n_chars * is_low_quality,
    }
    counts = {
        name: ragged.row_sums(values, doc_offsets)
        for name, values in line_metrics.items()
    }
    counts["n_repeat_words"] = _count_repeated_ngram_words(
        words, word_offsets[doc_offsets]
    )
    base_failed = counts["n_words"] < rules.min_words
    base_failed |= (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    within_loss_limit = (
        100 * counts["lost_chars"] <= rules.max_lost_percent * counts["word_chars"]
    )

    keep_mask = ~is_low_quality & ~is_duplicate
    retained_lines = ragged.to_list_array(
        lines.filter(keep_mask),
        ragged.lengths_to_offsets(ragged.row_sums(keep_mask, doc_offsets)),
    )
    return counts | {
        "base_failed": base_failed,
        "kept": within_loss_limit & ~base_failed,
        "clean_text": pc.binary_join(retained_lines, pa.scalar("\n", lines.type)),
    }


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_separators = _count_matches(lines, _MENU_SEPARATOR)
    has_short_items = n_words - n_separators <= rules.max_words_per_menu_item * (
        n_separators + 1
    )
    label_pattern = rf"^\W*{_build_phrase_pattern(rules.navigation_labels)}\W*$"
    is_label = _matches(lines, label_pattern, n_words <= rules.max_words_per_menu_item)
    return is_label | (n_separators >= 2) & has_short_items


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    literals = [rf"\Q{phrase}\E" for phrase in phrases] or [r"\b\B"]
    return f"(?i:{'|'.join(literals)})"


def _matches(
    lines: pa.Array, pattern: str, mask: np.ndarray | None = None
) -> np.ndarray:
    if mask is None:
        return np.asarray(pc.match_substring_regex(lines, pattern))
    is_match = mask.copy()
    is_match[mask] = _matches(lines.filter(mask), pattern)
    return is_match


def _count_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy().astype(np.int64)


def _count_ascii_chars(ascii_characters: str, lines: pa.Array) -> np.ndarray:
    data, offsets = ragged.strings_to_bytes(lines)
    is_match = np.logical_or.reduce(
        [data == byte for byte in ascii_characters.encode()]
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), offsets))


def _codes(strings: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode strings, returning their codes and the number of distinct values."""
    encoded = pc.dictionary_encode(strings)
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)


def _is_duplicate_line(lines: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    codes, n_distinct = _codes(lines)
    is_duplicate = np.ones(len(lines), bool)
    is_duplicate[
        np.unique(
            ragged.row_indices(doc_offsets) * n_distinct + codes, return_index=True
        )[1]
    ] = False
    return is_duplicate


def _count_repeated_ngram_words(words: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    codes, n_distinct = _codes(words)
    doc_indices = ragged.row_indices(doc_offsets)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    # Pack each trigram's document index and word codes into one mixed-radix integer key.
    ngram_keys = doc_indices[starts]
    for position in range(3):
        if (int(ngram_keys.max(initial=0)) + 1) * n_distinct >= 2**63:
            ngram_keys = np.unique(ngram_keys, return_inverse=True)[1]
        ngram_keys = ngram_keys * n_distinct + codes[starts + position]

    order = np.argsort(ngram_keys)
    duplicate_indices = np.flatnonzero(np.diff(ngram_keys[order]) == 0)
    repeat_starts = starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    return ragged.row_sums(is_covered, doc_offsets)
