"""Map documents to Hilbert curve keys so that documents with similar tokens sort close together."""

from functools import cache

import numpy as np

from tripflow.llm.ragged import RaggedArray, mix64

HASHED_FEATURES = 1_024
DIMENSIONS = 6
BITS_PER_DIMENSION = 10


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below 2 ** `bits`.

    Follows Skilling, "Programming the Hilbert curve" (2004): rotate and reflect each level of the
    grid into a canonical orientation, then decode the interleaved bits as a Gray code.
    """
    axes = points.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level) & 1 == 1
            swap_mask = np.where(should_reflect, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(should_reflect, low_bits_mask, swap_mask)
            axis ^= swap_mask
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = (keys << 1) | ((keys ^ (axis >> level)) & 1)
    return keys


@cache
def _build_projection_matrix() -> np.ndarray:
    """Build a deterministic random projection matrix with entries of +1 and -1.

    Each column sums to 0, so an offset common to all features has no effect.
    """
    hashes = mix64(np.arange(1, HASHED_FEATURES * DIMENSIONS + 1, dtype=np.uint64))
    ranks = hashes.reshape(HASHED_FEATURES, DIMENSIONS).argsort(axis=0)
    return np.where(ranks % 2 == 0, 1, -1)


def compute_document_curve_keys(token_ids: RaggedArray) -> np.ndarray:
    """Return the Hilbert key of each non-empty token id list, independent of the other lists."""
    features = (mix64(token_ids.values.astype(np.uint64)) % HASHED_FEATURES).astype(
        np.int64
    )
    flat_indices = token_ids.owners() * HASHED_FEATURES + features
    counts = np.bincount(
        flat_indices, minlength=len(token_ids) * HASHED_FEATURES
    ).reshape(len(token_ids), -1)
    # Square roots keep frequent tokens from dominating. Integer sums are identical on any machine.
    vectors = np.sqrt(counts << 8).astype(np.int64)
    projected = (
        vectors @ _build_projection_matrix() / np.sqrt(token_ids.lengths << 8)[:, None]
    )
    # Map to (0, 1), with the highest resolution in the range where most documents fall.
    normalised = 0.5 + 0.5 * projected / (0.5 + np.abs(projected))
    return compute_hilbert_keys(
        (normalised * (1 << BITS_PER_DIMENSION)).astype(np.int64), BITS_PER_DIMENSION
    )
