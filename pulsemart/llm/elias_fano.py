"""Elias-Fano encoding of sorted integers, with vectorized lookups."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class EliasFano:
    """A sorted sequence of ``n`` values below ``u``, using about ``2 + log2(u / n)`` bits each.

    The low ``width`` bits of each value are bit-packed into ``low``. For the high bits, value ``i``
    sets bit ``i + (value >> width)`` of ``high``. All three fields are byte arrays and may be views
    of a memory-mapped file. The first read builds an index of the high bits, which is cached for
    the lifetime of the object.
    """

    width: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode ascending values from 0 to 2 ** 56. Duplicates are allowed."""
        values = values.astype("<i8")
        max_value = int(values[-1]) if len(values) else 0
        width = max((max_value // max(len(values), 1)).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), 1, width, bitorder="little"
        )
        low = np.append(
            np.packbits(bits.ravel(), bitorder="little"), np.zeros(8, np.uint8)
        )
        high = np.zeros(len(values) + (max_value >> width) + 2, bool)
        high[np.arange(len(values)) + (values >> width)] = True
        return cls(np.array([width], np.uint8), low, np.packbits(high))

    def arrays(self) -> list[np.ndarray]:
        """Return the underlying byte arrays."""
        return [self.width, self.low, self.high]

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        high = self._high_parts[indices].astype(np.int64)
        return high << int(self.width[0]) | self._low_bits(indices)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return the first index of each non-negative value, or -1 if it is not present.

        The high bits select a bucket, and a binary search on the low bits finds the value's lower
        bound within that bucket.
        """
        width = int(self.width[0])
        offsets = self._stretches
        bucket = np.minimum(values >> width, len(offsets) - 2)
        low_bits = values & (1 << width) - 1
        indices = offsets[bucket].astype(np.int64)
        sizes = offsets[bucket + 1] - indices
        active = np.flatnonzero(sizes > 1)
        start, size, target = indices[active], sizes[active], low_bits[active]
        while len(active):
            for _ in range(3):
                half = size >> 1
                start += half * (self._low_bits(start + half - 1) < target)
                size -= half
            indices[active] = start
            unresolved = np.flatnonzero(size > 1)
            active, start, size, target = (
                x[unresolved] for x in (active, start, size, target)
            )
        return np.where(
            (sizes > 0) & (self._low_bits(indices) == low_bits), indices, -1
        )

    @cached_property
    def _high_parts(self) -> np.ndarray:
        return _zeros_before_set_bits(self.high)

    @cached_property
    def _stretches(self) -> np.ndarray:
        """Start offset of each bucket of values sharing a high part. The last bucket is empty."""
        return np.append(np.int32(0), _zeros_before_set_bits(~self.high))

    def _low_bits(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.width[0])
        chunks = np.ndarray(len(self.low) - 7, "<i8", self.low, strides=(1,))
        bit_offsets = indices * np.int64(width)
        return chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << width) - 1


def _zeros_before_set_bits(bits: np.ndarray) -> np.ndarray:
    """Count the zero bits preceding each set bit."""
    positions = np.flatnonzero(np.unpackbits(bits).view(bool)).astype(np.int32)
    return positions - np.arange(len(positions), dtype=np.int32)
