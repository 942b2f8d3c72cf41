"""Vectorized 64-bit hashing of integers and strings, deterministic across machines."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docktide.llm import ragged

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64)
    values += GOLDEN
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing position-dependent hashes of its 8-byte chunks."""
    data, offsets = ragged.strings_to_bytes(strings)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_view[starts] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return mixed(chunks + remaining_bytes.view(np.uint64) * GOLDEN)

    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = hash_chunks(starts, lengths)
    long_rows = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_rows] - 1) >> 3
    chunk_offsets = 8 * ragged.concat_ranges(1, n_tail_chunks)
    rows = np.repeat(long_rows, n_tail_chunks)
    tail_hashes = hash_chunks(
        starts[rows] + chunk_offsets, lengths[rows] - chunk_offsets
    )
    hashes[long_rows] += ragged.row_sums(
        tail_hashes, ragged.lengths_to_offsets(n_tail_chunks), np.uint64
    )
    return hashes


class StringIndex:
    """A hash index over distinct strings. Collisions are resolved by comparing the strings."""

    def __init__(self, strings: pa.Array):
        self.strings = strings[:0]
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)
        self.extend(strings)

    def extend(self, strings: pa.Array) -> None:
        """Append strings to the index."""
        hashes = string_hashes(strings)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, slots, hashes[order])
        self._places = np.insert(self._places, slots, len(self.strings) + order)
        self.strings = pa.concat_arrays([self.strings, strings])

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the position of each string in `self.strings`, or -1 if it is missing."""
        positions = np.full(len(strings), -1)
        hashes = string_hashes(strings)
        pending = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[pending])
        while len(pending) and len(self._hashes):
            is_hit = self._hashes.take(slots, mode="clip") == hashes[pending]
            is_hit &= slots < len(self._hashes)
            pending, slots = pending[is_hit], slots[is_hit]
            is_equal = np.asarray(
                pc.equal(strings.take(pending), self.strings.take(self._places[slots]))
            )
            positions[pending[is_equal]] = self._places[slots[is_equal]]
            pending = pending[~is_equal]
            slots = slots[~is_equal] + 1
        return positions
