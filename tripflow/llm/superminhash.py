"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Standard MinHash draws an independent value for every slot. In SuperMinHash each element visits the
slots in its own random permutation, and its value for the j-th slot visited lies in [j, j + 1). One
element is therefore unlikely to hold the minimum in several slots, which lowers the variance of the
estimate. Once all slots of a set are filled, later visits cannot lower them, so the loop exits early.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tripflow.llm.ragged import RaggedArray, mix64
from tripflow.llm.words import split_words

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_EMPTY_SLOT = np.iinfo(np.uint64).max
# The low bits of each 64-bit draw select the slot. The rest form the value's fractional part.
_SLOT_BITS = 24


def build_shingle_sets(texts: pa.StringArray, shingle_size: int) -> RaggedArray:
    """Return each text's distinct shingles of `shingle_size` words, as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    vocabulary, words = split_words(texts)
    word_bytes = vocabulary.view(pa.binary()).to_numpy(False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(vocabulary)
    )[words.values]
    positions = words.positions()
    remaining_words = np.repeat(words.lengths, words.lengths) - positions
    shingle_hashes = word_hashes.copy()
    for step in range(1, shingle_size):
        extended_hashes = mix64(shingle_hashes[:-step]) + word_hashes[step:]
        np.copyto(
            shingle_hashes[:-step],
            extended_hashes,
            where=remaining_words[:-step] > step,
        )

    shingles = RaggedArray(shingle_hashes, words.offsets).where(
        (remaining_words >= shingle_size) | (positions == 0)
    )
    for text_shingles in shingles:
        text_shingles.sort()
    is_first_occurrence = shingles.positions() == 0
    is_first_occurrence[1:] |= shingles.values[1:] != shingles.values[:-1]
    return shingles.where(is_first_occurrence)


def compute_signatures(sets: RaggedArray, num_slots: int) -> np.ndarray:
    """Compute one signature of `num_slots` values per set.

    The probability that two signatures match in a slot equals the sets' Jaccard similarity.
    """
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    elements, set_indices = sets.values, sets.owners()
    is_active_set = sets.lengths > 0
    # Fisher-Yates shuffle state for each element that needs more than one iteration.
    permutations, row_offsets = None, None
    for rank in range(num_slots):
        draws = mix64(elements + (rank + 1) * _GOLDEN_GAMMA % 2**64)
        low_bits = (draws & (2**_SLOT_BITS - 1)).view(np.int64)
        slots = swap_indices = rank + (low_bits * (num_slots - rank) >> _SLOT_BITS)
        if rank > 0:
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        values = (draws >> _SLOT_BITS) | (rank << (64 - _SLOT_BITS))
        np.minimum.at(signatures.reshape(-1), set_indices * num_slots + slots, values)

        is_active_set[is_active_set] = (
            signatures[is_active_set].max(axis=1) == _EMPTY_SLOT
        )
        if not is_active_set.any():
            break
        is_active_element = is_active_set[set_indices]
        elements = elements[is_active_element]
        set_indices = set_indices[is_active_element]
        if rank > 0:
            row_offsets = row_offsets[is_active_element]
        else:
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
            )
            row_offsets = np.arange(len(elements)) * num_slots
            permutations[row_offsets + swap_indices[is_active_element]] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each of `num_bands` equal LSH bands to a 64-bit key, salted to differ between bands."""
    num_sets, num_slots = signatures.shape
    salted = mix64(signatures + mix64(np.arange(1, num_slots + 1, dtype=np.uint64)))
    return (
        salted.reshape(num_sets, num_bands, num_slots // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )
