"""Word shingle sets and partition-based signatures for set similarity joins.

Based on Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity
Joins" (2015). Two similar sets differ in only a few shingles. If both are hashed into more segments
than they have differences, their subsets are identical in at least one segment. A segment in which
they differ by two or more shingles accounts for at least two of the allowed differences.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from docktide.llm import ragged
from docktide.llm.hashing import GOLDEN, mixed, string_hashes


@dataclass(frozen=True)
class Sets:
    """Sets of 64-bit shingle hashes, each sorted in ascending order."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "Sets":
        """Build the set of distinct `width`-word shingles for each ASCII-lowercased text.

        A text with at least one word but fewer than `width` produces a single shingle.
        """
        words, word_offsets = ragged.split_words(pc.ascii_lower(texts))
        num_words = np.diff(word_offsets)
        # Zero-pad between texts so that a short text still fills one shingle.
        padded_hashes = np.insert(
            string_hashes(words), np.repeat(word_offsets[1:], width), 0
        )
        rolling_hashes = np.zeros(len(padded_hashes) - width + 1, np.uint64)
        for position in range(width):
            rolling_hashes *= GOLDEN
            rolling_hashes += padded_hashes[position : position + len(rolling_hashes)]
        hashes = mixed(rolling_hashes)

        starts = word_offsets[:-1] + width * np.arange(len(texts))
        counts = np.maximum(num_words - width + 1, num_words > 0)
        for start, count in zip(starts.tolist(), counts.tolist()):
            hashes[start : start + count].sort()
        shingles = hashes[ragged.concat_ranges(starts, counts)]
        offsets = ragged.lengths_to_offsets(counts)
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][counts > 0]] = True
        return cls(
            shingles[is_first],
            ragged.lengths_to_offsets(ragged.row_sums(is_first, offsets)),
        )

    @classmethod
    def of_binary(cls, serialized: pa.Array) -> "Sets":
        """Deserialize sets from the output of `binary`."""
        data, offsets = ragged.strings_to_bytes(serialized)
        return cls(data.view("<u8"), offsets // 8)

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def binary(self) -> pa.Array:
        """Serialize each set to a byte string."""
        return ragged.bytes_to_strings(self.shingles, 8 * self.offsets).view(
            pa.large_binary()
        )

    def keys(self) -> np.ndarray:
        """Return a 64-bit key per set that distinguishes it from similar sets."""
        return ragged.row_sums(self.shingles, self.offsets, np.uint64).view(np.int64)

    def fingerprints(self) -> pa.Array:
        """Return a 128-bit fingerprint per set that identifies it across a corpus."""
        rows = np.split(self.shingles, self.offsets[1:-1])
        return pa.array(
            [blake2b(row, digest_size=16).digest() for row in rows], pa.binary()
        )

    def take(self, rows: np.ndarray) -> "Sets":
        """Return the sets at the given row indices."""
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return Sets(
            self.shingles[ragged.concat_ranges(starts, sizes)],
            ragged.lengths_to_offsets(sizes),
        )


@dataclass(frozen=True)
class SegmentPartition:
    """The sets in `rows`, each partitioned into the segments of one size band.

    A subset's signature is the sum of its shingle hashes plus a seed for the band and segment, so
    deleting a shingle is a subtraction. `offsets` delimits each set's segments in `signatures`.
    """

    rows: np.ndarray
    bands: np.ndarray
    offsets: np.ndarray
    signatures: np.ndarray
    shingles: np.ndarray
    segment_of: np.ndarray

    def deletions(self) -> np.ndarray:
        """Return, for each shingle, the signature of its segment's subset with it removed."""
        return self.signatures[self.segment_of] - self.shingles


@dataclass(frozen=True)
class ShingleSimilarity:
    """Jaccard similarity threshold for sets of `width`-word shingles.

    Two sets are similar if 100 * intersection >= `percent` * union.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent from 1 to 100")

    def links(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Return whether each pair meets the threshold, given its overlap and summed set sizes."""
        return 100 * intersection_sizes >= self.percent * (
            size_sums - intersection_sizes
        )

    def differences_to_smaller(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference with a similar set of equal or smaller size."""
        return 2 * sizes * (100 - self.percent) // (100 + self.percent)

    def differences(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference with any similar set compared in a given band."""
        max_differences = sizes * (100 - self.percent) // self.percent
        return np.minimum(
            max_differences, self.differences_to_smaller(self._band_tops[bands])
        )

    def partitions(self, sets: Sets) -> Iterator[SegmentPartition]:
        """Partition each non-empty set in its own band, then in each higher band it can match in.

        A pair is compared in the larger set's size band, so both sets use the same segments.
        """
        sizes = sets.sizes
        bands = np.searchsorted(self._band_tops, sizes)
        max_bands = np.searchsorted(self._band_tops, sizes * 100 // self.percent)
        while len(rows := np.flatnonzero((sizes > 0) & (bands <= max_bands))):
            yield self._partition(sets.take(rows), rows, bands[rows])
            bands = bands + 1

    @cached_property
    def _band_tops(self) -> np.ndarray:
        upper_bounds = [1]
        while upper_bounds[-1] < 1 << 40:
            upper_bounds.append(upper_bounds[-1] * 3 // 2 + 1)
        return np.array(upper_bounds)

    def _partition(
        self, sets: Sets, rows: np.ndarray, bands: np.ndarray
    ) -> SegmentPartition:
        # Extra segments let a set skip its empty and most frequent subsets.
        segment_counts = (
            self.differences_to_smaller(self._band_tops[bands]) * 9 // 8 + 3
        )
        offsets = ragged.lengths_to_offsets(segment_counts)
        sizes = sets.sizes
        high_bits = (sets.shingles >> 33).view(np.int64)
        segment_ids = (high_bits * np.repeat(segment_counts, sizes) >> 31) + np.repeat(
            offsets[:-1], sizes
        )
        signatures = mixed(ragged.concat_ranges(bands << 40, segment_counts))
        np.add.at(signatures, segment_ids, sets.shingles)
        return SegmentPartition(
            rows, bands, offsets, signatures, sets.shingles, segment_ids
        )
