"""Text batches stored in one UTF-8 byte buffer, with 64-bit hashing of words and shingles."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsemart.llm.arrays import (
    balanced_slices,
    gather_spans,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

# Tasks process texts in blocks of about this size to bound memory usage.
BLOCK_BYTES = 1 << 19

WHITESPACE = b" \t\n\v\f\r"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Second-to-last byte of every non-ASCII whitespace character and of SentencePiece's space marker.
_UNICODE_SPACE_PENULTIMATE_BYTES = b"\x80\x81\x96\x9a\xc2"


@dataclass(frozen=True)
class Texts:
    """A batch of texts in one buffer, where text ``i`` is ``data[offsets[i] : offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from an Arrow string or binary column. Nulls become empty texts."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if column.null_count:
            column = column.fill_null(b"")
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def from_sizes(cls, data: np.ndarray, sizes: np.ndarray) -> "Texts":
        """Build a batch from a buffer of consecutive texts with the given byte lengths."""
        return cls(data, sizes_to_offsets(sizes))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each text in bytes."""
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return a zero-copy Arrow array of the texts."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> list[str]:
        """Decode the texts, substituting replacement characters for invalid UTF-8."""
        encoded = self.to_arrow().to_numpy(zero_copy_only=False)
        return [text.decode(errors="replace") for text in encoded]

    def part(self, rows: slice) -> "Texts":
        """Return a contiguous slice of the texts."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def blocks(self, block_bytes: int = BLOCK_BYTES) -> Iterator["Texts"]:
        """Iterate over blocks of roughly equal byte size, never splitting a text."""
        return map(self.part, balanced_slices(self.sizes, block_bytes))

    def spans(self, starts: np.ndarray, sizes: np.ndarray) -> "Texts":
        """Extract the given byte spans as a new batch, one text per span."""
        return Texts(gather_spans(self.data, starts, sizes), sizes_to_offsets(sizes))

    def take(self, indices: np.ndarray) -> "Texts":
        """Return the texts at the given indices."""
        return Texts.of(self.to_arrow().take(indices))

    def equals(self, other: "Texts") -> np.ndarray:
        """Return a mask of element-wise equality with ``other``."""
        return pc.equal(self.to_arrow(), other.to_arrow()).to_numpy(
            zero_copy_only=False
        )

    def deduplicated(self) -> tuple["Texts", np.ndarray]:
        """Return the distinct texts in order of appearance, and each text's index into them."""
        encoded = self.to_arrow().dictionary_encode()
        return Texts.of(encoded.dictionary), encoded.indices.to_numpy()

    def translated(self, table: bytes) -> "Texts":
        """Return a copy with every byte ``b`` replaced by ``table[b]``."""
        return Texts(
            np.frombuffer(self.data.tobytes().translate(table), np.uint8), self.offsets
        )

    def lowered(self) -> "Texts":
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return self.translated(bytes(range(256)).lower())

    def among(self, values: bytes) -> np.ndarray:
        """Return a mask of the bytes in the buffer that are in ``values``."""
        return self.translated(bytes(byte in values for byte in range(256))).data.view(
            bool
        )

    def cut_after_words(self, delimiters: bytes = b"") -> tuple["Texts", np.ndarray]:
        """Split the texts before each space that follows a character known not to be whitespace.

        Among the extra ``delimiters``, whitespace splits like a space, while punctuation splits
        only after an ASCII letter. Returns the fragments and each text's offsets into them.
        """
        positions = np.flatnonzero(self.among(b" " + delimiters))
        current, prev, second_prev = (
            self.data[np.maximum(positions - lag, 0)] for lag in range(3)
        )
        maybe_unicode_space = (prev > 0x7F) & np.isin(
            second_prev, list(_UNICODE_SPACE_PENULTIMATE_BYTES)
        )
        after_non_space = (prev > ord(" ")) & ~maybe_unicode_space
        after_letter = (prev | 0x20) - ord("a") < 26
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[
            positions[np.where(current <= ord(" "), after_non_space, after_letter)]
        ] = True
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(self.data, boundaries), np.searchsorted(boundaries, self.offsets)


@dataclass(frozen=True)
class Words:
    """Word spans and hashes. Text ``i`` has word indices ``offsets[i]`` to ``offsets[i + 1] - 1``."""

    texts: Texts
    starts: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes = WHITESPACE) -> "Words":
        """Split texts into maximal runs of non-separator bytes. Separators must be ASCII."""
        in_word = ~texts.among(separators)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
        offsets = np.searchsorted(starts, texts.offsets)
        return cls(
            texts, starts, sizes, offsets, span_hashes(texts.data, starts, sizes)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self))

    def shingles(self, width: int) -> np.ndarray:
        """Hash the ``width``-word shingle starting at each word, truncated at the end of its text."""
        remaining = self.remaining()
        shingles = self.hashes.copy()
        for step in range(1, min(width, len(self))):
            extended = mix64(shingles[:-step] * _HASH_MULTIPLIER + self.hashes[step:])
            np.copyto(shingles[:-step], extended, where=remaining[:-step] > step)
        return shingles


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a zero-padded, little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all the bytes of each span."""
    windows = uint64_windows(data)
    hashes = mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    extra_chunks = (sizes[long_spans] - 1) // 8
    span_idx = long_spans[parent_indices(extra_chunks)]
    byte_offsets = 8 * concat_ranges(np.ones_like(extra_chunks), extra_chunks)
    chunks = (
        windows[starts[span_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_idx] - byte_offsets, 8)]
    )
    chunk_hashes = mix64(chunks ^ byte_offsets.astype(np.uint64) * _HASH_MULTIPLIER)
    hashes[long_spans] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
    )
    return hashes + sizes.astype(np.uint64) * _HASH_MULTIPLIER


def map_blocks(
    func: Callable[[Texts], pa.Array], column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> pa.Array:
    """Apply ``func``, which returns one value per text, to an Arrow column block by block."""
    texts = Texts.of(column)
    return pa.concat_arrays([*map(func, texts.blocks(block_bytes))] or [func(texts)])


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin hash, modulo 2 ** 64, of every window of ``width`` bytes."""
    byte_hashes = (data + np.uint64(1)) * _HASH_MULTIPLIER
    hashes, size = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        hashes = hashes[:-size] * pow(_HASH_MULTIPLIER, size, 1 << 64) + hashes[size:]
        size *= 2
        if bit == "1":
            hashes = hashes[:-1] * _HASH_MULTIPLIER + byte_hashes[size:]
            size += 1
    return hashes
