"""Byte-level BPE tokenizer that loads a rank file and uses SentencePiece to apply the merges.

SentencePiece BPE always merges the adjacent pair with the highest score, leftmost first. Using
negated ranks as scores makes this equivalent to byte-level BPE, so no training is needed. The model
is serialised from the ranks, with a placeholder character for each byte and no normalisation.
"""

import struct
from base64 import b64decode
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from sentencepiece import SentencePieceProcessor

from tripflow.llm.corpus import text_or_empty
from tripflow.llm.ragged import RaggedArray
from tripflow.llm.segments import SegmentCache, encode_each
from tripflow.llm.tasks import map_column_slices

# Pre-tokens: contractions, then words, numbers and punctuation with one leading space, then spaces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Map bytes to code points starting at U+0100, which have no special meaning in SentencePiece.
_BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(256)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}

# Field numbers and enum values from the SentencePiece model's protobuf schema.
_MODEL_PIECE = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


def _encode_varint(value: int) -> bytes:
    high_bits, low_bits = divmod(value, 128)
    return (
        bytes([low_bits | 128]) + _encode_varint(high_bits)
        if high_bits
        else bytes([low_bits])
    )


def _encode_protobuf_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CODE_POINT)


def read_ranks(path: str) -> list[bytes]:
    """Read a file of `<base64 token> <rank>` lines and return the tokens sorted by rank."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranked = sorted((int(rank), b64decode(token)) for token, rank in lines)
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(
            f"The ranks in {path} must run from 0 without gaps or repeats."
        )
    if len({token for _, token in ranked if len(token) == 1}) < 256:
        raise ValueError(f"{path} must have a token for every single byte.")
    return [token for _, token in ranked]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a SentencePiece model with ranks as piece ids. Its `<unk>` piece is never used."""
    pieces = [
        _encode_protobuf_field(_PIECE_TEXT, _token_to_piece(token).encode())
        + _encode_protobuf_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
        + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
    )
    normalizer_spec = _encode_protobuf_field(_NORMALIZER_NAME, b"identity") + b"".join(
        _encode_protobuf_field(flag, 0)
        for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
    )
    return (
        b"".join(_encode_protobuf_field(_MODEL_PIECE, piece) for piece in pieces)
        + _encode_protobuf_field(
            _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
        )
        + _encode_protobuf_field(_MODEL_NORMALIZER, normalizer_spec)
    )


class _Codec:
    """Worker-side encoder and decoder. Only the serialised model and the pattern are broadcast."""

    def __init__(self, model: bytes, pattern: str):
        self._model, self._pattern = model, pattern

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _ranks(self) -> dict[str, int]:
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        return {piece: rank for rank, piece in enumerate(pieces)}

    @cached_property
    def _token_bytes(self) -> RaggedArray:
        tokens = [
            piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
            for piece in self._ranks
        ]
        return RaggedArray.from_lists(tokens, np.uint8)

    @cached_property
    def _cache(self) -> SegmentCache:
        return SegmentCache(self._encode_texts)

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        finditer = regex.compile(self._pattern).finditer
        pretokens = [
            [_token_to_piece(match[0].encode()) for match in finditer(text)]
            for text in texts
        ]
        unique_pieces = list({piece for pieces in pretokens for piece in pieces})
        encoded = dict(
            zip(unique_pieces, self._processor.encode(unique_pieces, num_threads=1))
        )
        # A pre-token in the vocabulary encodes to its own id, even if no merges produce it.
        encoded |= {
            piece: [self._ranks[piece]]
            for piece in unique_pieces
            if piece in self._ranks
        }
        return [
            [rank for piece in pieces for rank in encoded[piece]]
            for pieces in pretokens
        ]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        # Segment and pre-token boundaries are only guaranteed to align for the default pattern.
        if self._pattern == SPLIT_PATTERN:
            return self._cache.encode(texts).to_arrow()
        return encode_each(self._encode_texts, texts).to_arrow()

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        ids = RaggedArray.from_arrow(id_lists)
        if ((ids.values < 0) | (ids.values >= len(self._token_bytes))).any():
            raise ValueError("Some ids are not in the vocabulary.")
        tokens = self._token_bytes.take(ids.values)
        return RaggedArray(tokens.values, tokens.offsets[ids.offsets]).to_bytes()


class ByteBpe:
    """Column functions for BPE encoding and decoding with a rank file. Neither causes a shuffle.

    Rows are processed independently, so duplicates get identical results. Texts are never
    truncated, and special tokens are treated as ordinary text. Letter and number character classes
    follow the Unicode version of the `regex` package.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        model = serialise_model(read_ranks(ranks_path))
        self._codec = spark.sparkContext.broadcast(_Codec(model, pattern))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids. Null or empty text yields an empty array."""
        codec = self._codec
        return map_column_slices(
            lambda texts: codec.value.encode(texts), text_or_empty(text), "array<int>"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. A null array yields empty bytes; unknown ids raise an error.

        The result is binary because a partial token sequence may end inside a multi-byte character.
        """
        codec = self._codec
        return map_column_slices(
            lambda id_lists: codec.value.decode(id_lists), ids, "binary"
        )
