"""Tokenize each distinct fragment once.

Text can be split at any boundary that no token spans, typically at the end of a word. The fragments
are then tokenized independently, and most of them are cache hits.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docktide.llm import ragged
from docktide.llm.hashing import StringIndex

_SPACE = 0x20
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_FRAGMENTS_PER_CALL = 16_384


def split_into_fragments(
    texts: pa.Array, find_splits: Callable[[np.ndarray], np.ndarray]
) -> tuple[pa.Array, np.ndarray]:
    """Split the concatenated text bytes with `find_splits`. Return fragments and per-text offsets."""
    data, offsets = ragged.strings_to_bytes(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[find_splits(data)] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return ragged.bytes_to_strings(data, boundaries), np.searchsorted(
        boundaries, offsets
    )


def word_ends(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces that are guaranteed not to follow whitespace."""
    space_offsets = np.flatnonzero((data[2:] == _SPACE) & (data[1:-1] > _SPACE)) + 2
    return space_offsets[~np.isin(data[space_offsets - 2], _WIDE_SPACE_BYTES)]


class FragmentCache:
    """Memoizes a per-fragment function, caching results for up to `capacity` bytes of fragments.

    A full cache evicts its newest entries, since frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 16 << 20
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = StringIndex(pa.array([], pa.large_string()))
        self._results = compute([])

    def __call__(self, fragments: pa.Array) -> pa.Array:
        """Return the result for each fragment, computing only cache misses."""
        while len(self._results) and self._known.strings.nbytes > self._capacity:
            num_retained = len(self._results) * 2 // 3
            self._known = StringIndex(self._known.strings[:num_retained])
            self._results = self._results[:num_retained]

        encoded = pc.dictionary_encode(fragments)
        cache_indices = self._known.find(encoded.dictionary)
        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._results) + np.arange(len(misses))
        new_results = [
            self._compute(misses[start : start + _FRAGMENTS_PER_CALL].to_pylist())
            for start in range(0, len(misses), _FRAGMENTS_PER_CALL)
        ]
        self._results = pa.concat_arrays([self._results, *new_results])
        self._known.extend(misses)
        return self._results.take(cache_indices).take(encoded.indices)

    def joined(
        self, fragments: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids and per-text offsets. Results must be lists of ids."""
        ids, fragment_offsets = ragged.flatten_lists(self(fragments))
        return ids.to_numpy(), fragment_offsets[offsets]
