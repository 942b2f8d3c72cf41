"""Shard format: token ids bit-packed at a fixed width, in independently readable blocks.

All numbers are little-endian. A shard contains, in order:

    blocks          up to `block_ids` ids of `bits` bits, LSB first, padded to a multiple of 64 ids
    block offsets   int64: the byte offset of each block, and the end of the last one
    doc offsets     int64: the token offset of each document, and the end of the last one
    doc ids         int64: the id of each document
    footer          uint64 each: bits, block_ids, blocks, documents; then the magic bytes `DTOKENS1`
"""

import struct
from typing import BinaryIO

import numpy as np

from docktide.llm import ragged

BLOCK_IDS = 1 << 16

_MAGIC = b"DTOKENS1"
_FOOTER = struct.Struct("<4Q8s")
# At any bit width, this many ids fill a whole number of 64-bit words.
_GROUP_SIZE = 64


def required_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id in a vocabulary."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids at `bits` bits each, zero-padded to a multiple of 64 ids."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(
            f"ids from {ids.min()} to {ids.max()} do not fit in {bits} bits"
        )
    groups = np.pad(ids, (0, -len(ids) % _GROUP_SIZE)).reshape(-1, _GROUP_SIZE)
    words = np.zeros((bits, len(groups)), "<u8")
    for i, column in enumerate(groups.T.astype(np.uint64, order="C")):
        word_index, shift = divmod(i * bits, 64)
        words[word_index] |= column << shift
        if shift + bits > 64:
            words[word_index + 1] |= column >> 64 - shift
    return words.T.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Decode the ids written by `pack`, including padding."""
    ids = np.empty((len(packed) // bits, 8), np.uint32)
    padded = packed + bytes(bits + 8)
    # Eight ids fill `bits` bytes, so every eighth id starts at the same bit offset within a byte.
    for i in range(8):
        byte_offset, shift = divmod(i * bits, 8)
        words = np.ndarray(len(ids), "<u8", padded, offset=byte_offset, strides=(bits,))
        ids[:, i] = words >> shift & (1 << bits) - 1
    return ids.ravel()


class ShardWriter:
    """Appends documents to an open file, buffering less than one block of ids between calls."""

    def __init__(self, file: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, np.int32)
        self._block_sizes: list[int] = []
        self._doc_ids = [np.empty(0, np.int64)]
        self._lengths = [np.empty(0, np.int64)]

    def add(
        self, doc_ids: np.ndarray, token_ids: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Append documents, given their ids, concatenated token ids and token counts."""
        self._doc_ids.append(np.array(doc_ids))
        self._lengths.append(lengths)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> tuple[np.ndarray, int]:
        """Write the last block, index and footer. Return the document ids and total token count."""
        if len(self._pending):
            self._write_block()
        doc_ids = np.concatenate(self._doc_ids)
        doc_offsets = ragged.lengths_to_offsets(np.concatenate(self._lengths))
        for section in (
            ragged.lengths_to_offsets(self._block_sizes),
            doc_offsets,
            doc_ids,
        ):
            self._file.write(section.astype("<i8").tobytes())
        footer_fields = (
            self._bits,
            self._block_ids,
            len(self._block_sizes),
            len(doc_ids),
        )
        self._file.write(_FOOTER.pack(*footer_fields, _MAGIC))
        return doc_ids, int(doc_offsets[-1])

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        self._block_sizes.append(self._file.write(pack(block, self._bits)))


class ShardReader:
    """Random access to an open shard. Only the blocks containing the requested ids are read."""

    def __init__(self, file: BinaryIO):
        self._file = file
        footer_offset = file.seek(0, 2) - _FOOTER.size
        footer = self._read(max(footer_offset, 0), _FOOTER.size)
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("the file is not a complete token shard")
        self.bits, self._block_ids, num_blocks, num_docs, _ = _FOOTER.unpack(footer)
        index_size = 8 * (num_blocks + 2 * num_docs + 2)
        index = np.frombuffer(self._read(footer_offset - index_size, index_size), "<i8")
        self._blocks, self.doc_offsets, self.doc_ids = np.split(
            index, [num_blocks + 1, num_blocks + num_docs + 2]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`."""
        if not 0 <= start <= stop <= self.doc_offsets[-1]:
            raise IndexError(f"the shard has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        bounds = self._blocks[first_block : -(-stop // self._block_ids) + 1].tolist()
        packed_blocks = (
            self._read(begin, end - begin) for begin, end in zip(bounds, bounds[1:])
        )
        blocks = [
            unpack(packed, self.bits)[: self._block_ids] for packed in packed_blocks
        ]
        return np.concatenate([np.empty(0, np.uint32), *blocks])[
            offset : offset + stop - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with the given `doc_id`."""
        doc_index = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[doc_index : doc_index + 1]:
            raise KeyError(doc_id)
        return self.ids(*self.doc_offsets[doc_index : doc_index + 2])

    def _read(self, offset: int, size: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(size)
