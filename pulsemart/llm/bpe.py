"""Byte-level BPE on padded NumPy matrices.

Texts are pre-tokenized into pieces, and the unique pieces of each block are bucketed by length.
Each bucket has a padded matrix of token ids and a matrix with the merge rank of each adjacent pair.
In each iteration, every row merges its leftmost lowest-ranked pair and shifts the remaining tokens
left. Only the two new pairs are looked up in the hash table, and finished rows are removed.
"""

import base64
import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from pulsemart.llm.arrays import (
    balanced_slices,
    gather_spans,
    list_sums,
    mix64,
    sizes_to_offsets,
    concat_ranges,
)
from pulsemart.llm.columns import doc_id, utf8_bytes
from pulsemart.llm.texts import Texts

# The pre-tokenization pattern the rank files were trained with. No match contains a space after a
# non-whitespace character, so texts can safely be split at those positions first.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BUCKET_WIDTHS = (0, 6, 9, 12, 16, 24, 48, 128, 512)
_NO_MERGE = np.iinfo(np.int32).max
_BLOCK_BYTES = 4 << 20


def encode_documents(
    documents_df: DataFrame, ranks_file: str, decode: bool = False
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``token_ids`` for each document, without special tokens.

    ``token_ids`` holds little-endian unsigned 32-bit integers, the format training loaders expect.
    If ``decode`` is set, the ids are also decoded into the binary column ``decoded``.
    ``ranks_file`` is a .tiktoken file that is read on the driver and sent to the tasks.

    A null or empty text has no tokens. Duplicate rows and rows with a null id are encoded normally,
    and extra columns are ignored. Pieces over 512 bytes are merged by the same rule using a heap,
    because one iteration per merge would take quadratic time.
    """
    codec = BytePairCodec.from_file(ranks_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in _iter_blocks(batches):
            tokens, offsets = codec.encode(texts)
            packed = Texts(tokens.astype("<u4").view(np.uint8), 4 * offsets)
            columns = {
                "doc_id": doc_ids,
                "n_tokens": np.diff(offsets),
                "token_ids": _to_binary_array(packed),
            }
            if decode:
                columns["decoded"] = _to_binary_array(codec.decode(tokens, offsets))
            yield pa.record_batch(columns)

    schema = (
        "doc_id long, n_tokens long, token_ids binary" + ", decoded binary" * decode
    )
    return documents_df.select(doc_id(), utf8_bytes()).mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``token_ids`` and return ``doc_id`` and the binary column ``decoded``.

    A null ``token_ids`` decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    codec = BytePairCodec.from_file(ranks_file)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, packed in _iter_blocks(batches):
            if (packed.sizes % 4).any():
                raise ValueError("token_ids must hold four bytes for each token")
            texts = codec.decode(packed.data.copy().view("<u4"), packed.offsets // 4)
            yield pa.record_batch(
                {"doc_id": doc_ids, "decoded": _to_binary_array(texts)}
            )

    packed_df = encoded_df.select(doc_id(), utf8_bytes("token_ids"))
    return packed_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


class MergeRankTable:
    """A linear-probing hash table that maps token pairs to their merge rank."""

    def __init__(self, left: np.ndarray, right: np.ndarray, ranks: np.ndarray) -> None:
        self._mask = (4 << len(ranks).bit_length()) - 1
        self._keys = np.full(self._mask + 1, -1, np.int64)
        self._ranks = np.full(self._mask + 1, _NO_MERGE, np.int32)
        keys, slots = self._locate(left, right)
        while len(keys):
            is_empty = self._keys[slots] < 0
            self._keys[slots[is_empty]] = keys[is_empty]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = ranks[inserted]
            keys = keys[~inserted]
            ranks = ranks[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair, or ``_NO_MERGE`` if the pair cannot be merged."""
        keys, slots = self._locate(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys >= 0) & (slot_keys != keys[pending])]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._ranks[slots]

    def _locate(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right
        return keys, (mix64(keys.view(np.uint64)) & self._mask).view(np.int64)


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE encoder and decoder for a vocabulary in which a token's id is also its merge rank."""

    ids: dict[bytes, int]
    tokens: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: MergeRankTable

    @classmethod
    def from_file(cls, ranks_file: str) -> "BytePairCodec":
        """Load a codec from a file with one Base64-encoded token and its rank per line."""
        fields = Path(ranks_file).read_bytes().split()
        return cls.from_ranks(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
        )

    @classmethod
    def from_ranks(cls, vocab: dict[bytes, int]) -> "BytePairCodec":
        """Build a codec from a token-to-rank mapping, which must include every single byte."""
        id_to_token = {rank: token for token, rank in vocab.items()}
        tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        merges = [
            (vocab[token[:split]], vocab[token[split:]], rank)
            for token, rank in vocab.items()
            for split in range(1, len(token))
            if token[:split] in vocab and token[split:] in vocab
        ]
        byte_ids = np.array([vocab[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            vocab,
            tokens,
            byte_ids,
            MergeRankTable(*np.array(merges, np.int32).reshape(-1, 3).T),
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flat token ids and per-text offsets."""
        fragments, text_offsets = texts.cut_after_words()
        fragments, fragment_indices = fragments.deduplicated()
        pieces, fragment_offsets = _pretokenize(fragments)
        pieces, piece_indices = pieces.deduplicated()
        encoded_fragments = _concat_token_ids(
            *self._encode_pieces(pieces), piece_indices, fragment_offsets
        )
        return _concat_token_ids(*encoded_fragments, fragment_indices, text_offsets)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> Texts:
        """Decode lists of token ids into bytes."""
        token_bytes = self.tokens.take(ids)
        if token_bytes.null_count:
            raise IndexError("a token id is not in the vocabulary")
        tokens = Texts.of(token_bytes)
        return Texts(tokens.data, tokens.offsets[offsets])

    def _encode_pieces(self, pieces: Texts) -> tuple[np.ndarray, np.ndarray]:
        # Token ids overwrite each piece's byte ids in place, since there are never more tokens
        # than bytes.
        ids = self.byte_ids[pieces.data]
        starts = pieces.offsets[:-1]
        counts = pieces.sizes
        vocab_ids = pc.index_in(pieces.to_arrow(), self.tokens).fill_null(-1).to_numpy()
        ids[starts[vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]
        counts[vocab_ids >= 0] = 1
        sizes = np.where(vocab_ids >= 0, 0, counts)
        for prev_width, width in pairwise(_BUCKET_WIDTHS):
            bucket = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            for batch in balanced_slices(np.full(len(bucket), width), 1 << 17):
                self._merge_matrix(ids, starts, counts, bucket[batch], width)
        for piece in np.flatnonzero(sizes > _BUCKET_WIDTHS[-1]):
            merged_ids = self._merge_long(
                pieces.part(slice(piece, piece + 1)).data.tobytes()
            )
            ids[starts[piece] : starts[piece] + len(merged_ids)] = merged_ids
            counts[piece] = len(merged_ids)
        return gather_spans(ids, starts, counts), sizes_to_offsets(counts)

    def _merge_matrix(
        self,
        ids: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        rows: np.ndarray,
        width: int,
    ) -> None:
        """Fully merge the pieces indexed by ``rows``, updating ``ids`` and ``counts`` in place."""
        # The last column is always padding, so index -1 also pads the left of the first column.
        pad_id = len(self.tokens)
        columns = np.arange(width + 1)
        matrix = np.full((len(rows), width + 1), pad_id, np.int32)
        matrix[columns < counts[rows, None]] = gather_spans(
            ids, starts[rows], counts[rows]
        )
        ranks = np.full(matrix.shape, _NO_MERGE, np.int32)
        has_next = matrix[:, 1:] != pad_id
        ranks[:, :-1][has_next] = self.pairs.ranks(
            matrix[:, :-1][has_next], matrix[:, 1:][has_next]
        )
        while len(rows):
            pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(rows)), pos]
            active = merged_ids != _NO_MERGE
            finished, tokens = rows[~active], matrix[~active]
            ids[concat_ranges(starts[finished], counts[finished])] = tokens[
                tokens != pad_id
            ]
            rows, matrix, ranks, pos, merged_ids = (
                x[active] for x in (rows, matrix, ranks, pos, merged_ids)
            )

            row_idx = np.arange(len(rows))
            shift_mask = columns[:-1] > pos[:, None]
            matrix[:, :-1] = np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
            ranks[:, :-1] = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            matrix[row_idx, pos] = merged_ids
            ranks[row_idx, pos - 1] = self.pairs.ranks(
                matrix[row_idx, pos - 1], merged_ids
            )
            ranks[row_idx, pos] = self.pairs.ranks(merged_ids, matrix[row_idx, pos + 1])
            counts[rows] -= 1

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece using a heap and a doubly linked list of tokens keyed by start offset."""
        size = len(piece)
        end = list(range(1, size + 2))
        previous = list(range(-1, size))
        candidates: list[tuple[int, int, int, int]] = []

        def push_candidate(left: int) -> None:
            if left >= 0 and (right := end[left]) < size:
                if (rank := self.ids.get(piece[left : end[right]])) is not None:
                    heapq.heappush(candidates, (rank, left, right, end[right]))

        for left in range(size):
            push_candidate(left)
        while candidates:
            _, left, right, stop = heapq.heappop(candidates)
            if end[left] == right and end[right] == stop:
                end[left], end[right], previous[stop] = stop, 0, left
                push_candidate(previous[left])
                push_candidate(left)
        return [self.ids[piece[left : end[left]]] for left in range(size) if end[left]]


def _pretokenize(fragments: Texts) -> tuple[Texts, np.ndarray]:
    """Split fragments with ``SPLIT_PATTERN`` and return the pieces and per-fragment offsets."""
    find_all = regex.compile(SPLIT_PATTERN).findall
    pieces, counts = [], []
    for block in fragments.blocks(1 << 14):
        matches = [*map(find_all, block.to_strings())]
        pieces.append(pa.array([*chain.from_iterable(matches)], pa.string()))
        counts += map(len, matches)
    return Texts.of(pa.chunked_array(pieces, pa.string())), sizes_to_offsets(
        np.array(counts, np.int64)
    )


def _concat_token_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Gather the token id lists at ``indices`` and concatenate them within each group."""
    selected = pa.LargeListArray.from_arrays(offsets, ids).take(indices)
    counts = np.diff(selected.offsets.to_numpy())
    return selected.values.to_numpy(), sizes_to_offsets(
        list_sums(counts, group_offsets)
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Texts]]:
    for batch in batches:
        doc_ids = batch.column(0)
        texts = Texts.of(batch.column(1))
        for rows in balanced_slices(texts.sizes, _BLOCK_BYTES):
            yield doc_ids[rows], texts.part(rows)


def _to_binary_array(texts: Texts) -> pa.BinaryArray:
    return texts.to_arrow().cast(pa.binary())
