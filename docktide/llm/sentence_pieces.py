"""Encode and decode text with a SentencePiece model, using streaming Viterbi search to encode.

The `sentencepiece` library supplies the vocabulary and normalisation rules. The search comes from
`docktide.llm.viterbi` and produces the same IDs as the library for both BPE and unigram models.
Every segmentation has a boundary between two characters that are never adjacent in a piece, such as
at the end of a word. Texts are pre-split there, and each distinct fragment is encoded once.
"""

import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from docktide.llm import ragged
from docktide.llm.cluster import with_computed_columns
from docktide.llm.columns import sanitize_text
from docktide.llm.fragments import FragmentCache, split_into_fragments
from docktide.llm.viterbi import MergeOrderViterbi, StreamingViterbi

# SentencePiece constants: the whitespace marker, the penalty for an unknown character relative to
# the lowest piece score, and the model file's protobuf field numbers and enum values.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_PIECES, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM, _BPE = 2, 3, 1, 2

_CACHE_BYTES = 8 << 20
# Encoding uses roughly 20 times the input size in memory.
_SLICE_BYTES = 1 << 20
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame, model_file: str, text_col: str = "text"
) -> DataFrame:
    """Encode each full text and add `ids`, `n_tokens` and `round_trip`, without a shuffle.

    `round_trip` is true if decoding the IDs reproduces the text, and false where the model's
    normalisation is lossy. No BOS or EOS ID is added. Null and empty texts have no IDs, duplicate
    rows are preserved, and existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = broadcast_model.value.encode(texts)
        return {
            "ids": ragged.to_list_array(ids, offsets),
            "n_tokens": np.diff(offsets),
            "round_trip": pc.equal(broadcast_model.value.decode(ids, offsets), texts),
        }

    schema = {"ids": "array<int>", "n_tokens": "long", "round_trip": "boolean"}
    return with_computed_columns(
        docs, sanitize_text(text_col), encode_batch, schema, _SLICE_BYTES
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids_col: str = "ids", text_col: str = "text"
) -> DataFrame:
    """Decode each array of token IDs into `text_col`, overwriting the column if it exists.

    A null array decodes to an empty string. Control IDs are skipped, null and out-of-range IDs
    decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(PieceModel(model_file))

    def decode_batch(id_lists: pa.Array) -> dict:
        ids, offsets = ragged.flatten_lists(id_lists)
        return {
            text_col: broadcast_model.value.decode(
                ids.fill_null(-1).to_numpy(), offsets
            )
        }

    return with_computed_columns(
        df, F.col(ids_col).cast("array<long>"), decode_batch, {text_col: "string"}
    )


class PieceModel:
    """A SentencePiece model whose lookup tables are built lazily in the process that uses them."""

    def __init__(self, model_file: str):
        self._content = Path(model_file).read_bytes()
        fields = _parse_protobuf_fields(self._content)
        trainer_spec = _parse_protobuf_fields(b"".join(fields.get(_TRAINER_SPEC, [])))
        self._type = trainer_spec.get(_MODEL_TYPE, [_UNIGRAM])[-1]
        if self._type not in (_UNIGRAM, _BPE):
            raise ValueError(f"{model_file} is neither a unigram nor a BPE model")
        if any(
            _parse_protobuf_fields(piece).get(_PIECE_TYPE) == [_USER_DEFINED]
            for piece in fields[_PIECES]
        ):
            raise ValueError(
                f"{model_file} has user-defined pieces, which bypass the search"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token IDs and per-text offsets."""
        normalized = map(self._processor.normalize, texts.to_pylist())
        unescaped = [text.replace(_SPACE_MARKER, " ") for text in normalized]
        ids, offsets = self._memo.joined(
            *split_into_fragments(
                pa.array(unescaped, pa.string()), self._sure_boundaries
            )
        )
        if self._byte_ids:
            return ids, offsets
        # Without byte fallback, consecutive unknown characters collapse into one unknown piece.
        is_repeated_unk = (ids == self._processor.unk_id()) & (ids == np.roll(ids, 1))
        is_repeated_unk[offsets[offsets < len(ids)]] = False
        return ids[~is_repeated_unk], offsets - ragged.lengths_to_offsets(
            ragged.row_sums(is_repeated_unk, offsets)
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row of token IDs into text."""
        vocab_size = len(self._processor)
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._processor.unk_id())
        nonempty_positions = np.append(np.flatnonzero(self._has_text[ids]), len(ids))
        first_positions = nonempty_positions[
            np.searchsorted(nonempty_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size

        data, byte_offsets = ragged.strings_to_bytes(self._surfaces.take(ids))
        row_bytes = (
            ragged.bytes_to_strings(data, byte_offsets[offsets])
            .view(pa.large_binary())
            .to_pylist()
        )
        return pa.array(map(_decode_utf8, row_bytes), pa.string())

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _ids(self) -> dict[str, int]:
        """Piece-to-ID mapping for pieces that can match text, with whitespace markers unescaped."""
        processor = self._processor
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        normal_ids = (
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in reserved_checks)
        )
        return {
            processor.id_to_piece(id_).replace(_SPACE_MARKER, " "): id_
            for id_ in normal_ids
        }

    @cached_property
    def _byte_ids(self) -> list[int]:
        """The token ID of each byte, or an empty list if the model has no byte fallback."""
        ids = [self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if self._processor.is_byte(ids[0]) else []

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Surface forms as bytes, by ID: all mid-text forms, then all start-of-text forms."""
        initial_forms = [
            self._processor.decode([id_]).encode()
            for id_ in range(len(self._processor))
        ]
        for byte, id_ in enumerate(self._byte_ids):
            initial_forms[id_] = bytes([byte])
        mid_text_forms = initial_forms.copy()
        for piece, id_ in self._ids.items():
            mid_text_forms[id_] = piece.encode()
        return pa.array(mid_text_forms + initial_forms, pa.large_binary())

    @cached_property
    def _has_text(self) -> np.ndarray:
        return pc.binary_length(self._surfaces).to_numpy() > 0

    def _search(self) -> StreamingViterbi:
        scores = {
            piece: self._processor.get_score(id_) for piece, id_ in self._ids.items()
        }
        if self._type == _BPE:
            return MergeOrderViterbi(scores)
        return StreamingViterbi(scores, min(scores.values()) - _UNKNOWN_PENALTY)

    @cached_property
    def _memo(self) -> FragmentCache:
        # Avoid a reference cycle between cache and model, so both are freed as soon as a job ends.
        viterbi = self._search()
        vocab = self._ids
        byte_ids = self._byte_ids
        unknown_id = self._processor.unk_id()

        def encode_fragment(fragment: str) -> list[int]:
            ids = []
            for piece in viterbi.pieces(fragment):
                if piece in vocab or not byte_ids:
                    ids.append(vocab.get(piece, unknown_id))
                else:
                    ids += [byte_ids[byte] for byte in piece.encode()]
            return ids

        list_type = pa.list_(pa.int32())
        return FragmentCache(
            lambda fragments: pa.array(map(encode_fragment, fragments), list_type),
            _CACHE_BYTES,
        )

    @cached_property
    def _is_parted(self) -> np.ndarray:
        """Lookup table by little-endian byte pair: true if no piece or character spans the pair."""
        is_boundary = np.ones((256, 256), bool)
        is_boundary[0x80:0xC0] = False
        for piece_bytes in map(str.encode, self._ids):
            is_boundary[list(piece_bytes[1:]), list(piece_bytes[:-1])] = False
        return is_boundary.ravel()

    def _sure_boundaries(self, data: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(self._is_parted[data[1:].astype(np.uint16) << 8 | data[:-1]])
            + 1
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", content.decode(errors="surrogateescape"))


def _parse_protobuf_fields(message: bytes) -> dict[int, list]:
    """Parse protobuf values by field number, since the library does not expose the model type."""
    fields, offset = {}, 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while message[offset] & 0x80:
            value, shift, offset = (
                value | (message[offset] & 0x7F) << shift,
                shift + 7,
                offset + 1,
            )
        offset += 1
        return value | message[offset - 1] << shift

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            value = read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            value, offset = message[offset : offset + length], offset + length
        fields.setdefault(field_number, []).append(value)
    return fields
