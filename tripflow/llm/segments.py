"""Cache token ids by text segment to avoid re-encoding repeated text.

Tokenizers that split on words never merge across the start of a word or into trailing punctuation.
Texts are split at these boundaries into *segments*, nearly all of which are cache hits.
"""

from collections.abc import Callable, Sequence
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.ragged import RaggedArray
from tripflow.llm.tasks import slices

EncodeTexts = Callable[[list[str]], Sequence[Sequence[int]]]

CACHE_BYTES = 32 << 20
_BYTES_PER_CALL = 1 << 20

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_SPACE, _VISIBLE, _LETTER, _STOP = 1, 2, 4, 8


def _build_byte_classes() -> np.ndarray:
    classes = np.zeros(256, np.uint8)
    classes[[byte for byte in range(0x21, 256) if byte not in _SPACE_LEAD_BYTES]] = (
        _VISIBLE
    )
    classes[list(b" \n")] |= _SPACE
    classes[list(ascii_letters.encode())] |= _LETTER
    classes[list(b".,;:!?")] |= _STOP
    return classes


def split_segments(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return a flat, ordered array of all segments, and each text's offsets into that array."""
    utf8 = RaggedArray.from_bytes(texts)
    classes = _build_byte_classes()[utf8.values]
    before, after = classes[:-1], classes[1:]
    is_boundary = np.zeros(len(classes) + 1, bool)
    is_boundary[:-2] = (before & _SPACE > 0) & (after & _VISIBLE > 0)
    # A trailing space must not be treated as the prefix of the next text's first word.
    is_boundary[utf8.offsets[1:] - 1] = False
    is_boundary[1:-1] |= (before & _LETTER > 0) & (after & _STOP > 0)
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = RaggedArray(utf8.values, boundaries).to_bytes().view(pa.string())
    return segments, np.searchsorted(boundaries, utf8.offsets)


def encode_each(encode: EncodeTexts, texts: pa.StringArray) -> RaggedArray:
    """Encode every text, using small batches to limit the number of live Python objects."""
    batches = (
        texts[row_slice].to_numpy(False).tolist()
        for row_slice in slices(texts, _BYTES_PER_CALL)
    )
    return RaggedArray.joined(
        [RaggedArray.from_lists(encode(batch), np.int32) for batch in batches]
    )


class SegmentCache:
    """An LFU cache of token ids by segment. Evicts down to half of `most_bytes` on exceeding it."""

    def __init__(self, encode: EncodeTexts, most_bytes: int = CACHE_BYTES):
        self._encode = encode
        self._most_bytes = most_bytes
        self._segments = pa.array([], pa.string())
        self._ids = RaggedArray.from_lists([], np.int32)
        self._uses = np.zeros(0, np.int32)

    def encode(self, texts: pa.StringArray) -> RaggedArray:
        segments, text_offsets = split_segments(texts)
        dict_encoded = segments.dictionary_encode()
        cache_indices = self._entries_of(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices).take(dict_encoded.indices.to_numpy())
        self._shrink()
        return RaggedArray(ids.values, ids.offsets[text_offsets])

    def _entries_of(self, distinct_segments: pa.StringArray) -> np.ndarray:
        input_indices = (
            pc.index_in(self._segments, value_set=distinct_segments)
            .fill_null(-1)
            .to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        self._uses[hit_indices] += 1

        misses = distinct_segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._segments) + np.arange(len(misses))
        self._ids = RaggedArray.joined([self._ids, encode_each(self._encode, misses)])
        self._segments = pa.concat_arrays([self._segments, misses])
        self._uses = np.concatenate([self._uses, np.ones(len(misses), np.int32)])
        return cache_indices

    def _shrink(self) -> None:
        entry_bytes = (
            pc.binary_length(self._segments).to_numpy() + 4 * self._ids.lengths + 16
        )
        if entry_bytes.sum() <= self._most_bytes:
            return
        by_frequency = np.argsort(-self._uses, kind="stable")
        retained_indices = by_frequency[
            np.cumsum(entry_bytes[by_frequency]) <= self._most_bytes // 2
        ]
        self._segments, self._ids = self._segments.take(
            retained_indices
        ), self._ids.take(retained_indices)
        self._uses = (self._uses[retained_indices] + 1) // 2
