"""Variable-length numeric lists, stored as flat values and offsets for vectorised numpy operations."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import Self

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive list, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class RaggedArray:
    """An array of lists where list i is `values[offsets[i]:offsets[i + 1]]` and `offsets[0]` is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lists(cls, lists: Sequence[Sequence[int]], dtype: type) -> Self:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return cls(
            np.fromiter(chain.from_iterable(lists), dtype), lengths_to_offsets(lengths)
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        """Convert an Arrow list array, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(
        cls, strings: pa.StringArray | pa.BinaryArray, dtype: str = "u1"
    ) -> Self:
        """Create a zero-copy view of a string or binary array, interpreting its bytes as `dtype`."""
        _, byte_offsets, data = strings.buffers()
        byte_offsets = np.frombuffer(
            byte_offsets, np.int32, len(strings) + 1, 4 * strings.offset
        )
        values = np.frombuffer(data or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(
            values, (byte_offsets - byte_offsets[0]).astype(np.int64) // values.itemsize
        )

    @classmethod
    def joined(cls, arrays: Sequence[Self]) -> Self:
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of each value's parent list."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return each value's position within its list."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def take(self, indices: np.ndarray) -> Self:
        """Select the lists at `indices`, which may contain duplicates."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(starts - offsets[:-1], lengths) + np.arange(
            offsets[-1]
        )
        return type(self)(self.values[value_indices], offsets)

    def where(self, mask: np.ndarray) -> Self:
        """Filter the values within each list by a flat boolean mask."""
        return type(self)(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def ended_by(self, value: int) -> Self:
        """Return a copy with `value` appended to each list."""
        values = np.insert(self.values, self.offsets[1:], value)
        return type(self)(values, self.offsets + np.arange(len(self.offsets)))

    def sums(self, dtype: type) -> np.ndarray:
        """Sum each list. Values that are row vectors are summed column-wise."""
        totals = np.zeros((len(self), *self.values.shape[1:]), dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_bytes(self, dtype: str = "u1") -> pa.BinaryArray:
        """Serialise each list to one binary value, encoding its elements as `dtype`."""
        values = np.ascontiguousarray(self.values, dtype)
        byte_offsets = pa.array(self.offsets * values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, byte_offsets, pa.py_buffer(values)]
        )
