"""Remove long duplicate substrings using suffix arrays built by prefix-free parsing.

A *window* is a substring of the minimum duplicate length. Equal windows are adjacent in the suffix
array, and all occurrences outside the earliest document are removed.

The corpus suffix array is built in independent shards. Equal windows have the same *anchor*
(minimizer), the lowest rolling hash of their half-length substrings, which serves as the shard key.
Consecutive windows with the same anchor are shuffled together as a *segment*. Anchors are counted
first, so only segments whose anchor occurs in several documents are shuffled. This makes each
shard's text highly repetitive, the case prefix-free parsing is designed for. Hashes are only used
for partitioning; matches are always determined by comparing bytes.
"""

from collections.abc import Generator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsemart.llm.arrays import (
    distinct,
    factorize,
    list_sums,
    mix64,
    parent_indices,
    concat_ranges,
    run_start_mask,
)
from pulsemart.llm.columns import doc_id, utf8_bytes
from pulsemart.llm.packs import (
    Exchange,
    Packs,
    ShardRequest,
    frequency_exchange,
    frequency_request,
)
from pulsemart.llm.prefix_free import PrefixFreeParse
from pulsemart.llm.texts import (
    Texts,
    uint64_windows,
    list_array,
    rolling_hashes,
    span_hashes,
    struct_array,
)

_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, "
    "kept binary"
)
_HASH_BATCH_SIZE = 1 << 15


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    pack_bytes: int = 4 << 20,
    hot_documents: int = 1 << 15,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` bytes that occur in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (the removed byte ranges, end
    exclusive), ``kept`` (the remaining bytes) and ``document`` (the input row with a null text).
    Duplicates are detected on the original input and never span documents. ``whole_characters``
    extends each span to character boundaries, so that ``kept`` is valid UTF-8.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching. To limit skew, the windows of an anchor
    found in more than ``hot_documents`` documents are sharded by their own hash instead.
    """
    if min_bytes < 8:
        raise ValueError("a repeat must be at least 8 bytes long")
    metadata = F.struct("*").withField("text", F.lit(None).cast("string"))
    rows = documents.select(
        doc_id(), utf8_bytes().alias("text"), metadata.alias("document")
    )
    packs = Packs(rows, pack_bytes)
    shape = _SegmentLayout(min_bytes)
    duplicate_exchange = Exchange(
        asked=(
            (np.uint8, (shape.segment_bytes,)),
            np.min_scalar_type(shape.windows),
            np.int64,
        ),
        answered=(np.uint8, (-(-shape.windows // 8),)),
        respond=partial(_mark_duplicate_windows, shape),
        shards=packs.count,
    )
    return packs.converse(
        partial(_deduplicate_pack, shape, hot_documents, whole_characters),
        [frequency_exchange(packs.count), duplicate_exchange],
        StructType.fromDDL(_RESULT_SCHEMA).add(packs.schema["document"]),
    )


def deduplicate_text(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove duplicate substrings from ``text`` and drop documents that become empty as a result.

    All columns are preserved. A null ``text`` becomes an empty string.
    """
    deduped_df = remove_duplicate_substrings(
        documents, min_bytes, whole_characters=True
    )
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    document = F.col("document").withField("text", F.col("kept").cast("string"))
    return retained_df.select(document.alias("document")).select("document.*")


@dataclass(frozen=True)
class _SegmentLayout:
    window_bytes: int

    @property
    def anchor_bytes(self) -> int:
        return (self.window_bytes - 1) // 2

    @property
    def windows(self) -> int:
        """Number of anchor positions per window, which is also the maximum windows per segment."""
        return self.window_bytes - self.anchor_bytes + 1

    @property
    def segment_bytes(self) -> int:
        return self.windows + self.window_bytes - 1


@dataclass(frozen=True)
class _Segments:
    """Ranges of consecutive windows in a pack's bytes, ordered by document id."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    ids: np.ndarray

    def __getitem__(self, index: np.ndarray) -> "_Segments":
        return _Segments(
            *(x[index] for x in (self.starts, self.windows, self.keys, self.ids))
        )

    def split(self, max_windows: np.ndarray | int) -> "_Segments":
        """Split the segments so that each has at most ``max_windows`` windows."""
        n_parts = -(-self.windows // max_windows)
        parents = self[parent_indices(n_parts)]
        max_windows = np.repeat(np.broadcast_to(max_windows, n_parts.shape), n_parts)
        offsets = concat_ranges(np.zeros_like(n_parts), n_parts) * max_windows
        windows = np.minimum(parents.windows - offsets, max_windows)
        return _Segments(parents.starts + offsets, windows, parents.keys, parents.ids)

    def originals(self, texts: Texts, shape: _SegmentLayout) -> np.ndarray:
        """Return, for each segment, the index of the first segment with identical bytes."""
        _, inverse = texts.spans(
            self.starts, self.windows + shape.window_bytes - 1
        ).deduplicated()
        return np.flatnonzero(run_start_mask(np.maximum.accumulate(inverse)))[inverse]

    def mark_copies(self, is_duplicate: np.ndarray, originals: np.ndarray) -> None:
        """Flag all windows of copies in later documents; other copies inherit the original's flags."""
        is_copy = originals != np.arange(len(originals))
        copies = self[is_copy]
        sources = self[originals[is_copy]]
        in_later_doc = np.repeat(copies.ids > sources.ids, copies.windows)
        inherited = is_duplicate[concat_ranges(sources.starts, copies.windows)]
        is_duplicate[concat_ranges(copies.starts, copies.windows)] = (
            in_later_doc | inherited
        )


def _deduplicate_pack(
    shape: _SegmentLayout, hot_documents: int, whole_characters: bool, rows: pa.Table
) -> Generator[ShardRequest, np.ndarray, pa.Table]:
    texts = Texts.of(rows["text"])
    # Rows with a null id are sorted last.
    ids = rows["doc_id"].drop_null().to_numpy()
    segments = _build_anchored_segments(texts.part(slice(0, len(ids))), ids, shape)
    anchors, anchor_idx = factorize(segments.keys)
    anchor_doc_pairs = distinct(
        anchor_idx.astype(np.int64) << 32 | np.cumsum(run_start_mask(segments.ids))
    )
    freq_levels = (
        yield frequency_request(anchors, np.bincount(anchor_doc_pairs >> 32))
    )[anchor_idx]

    shared = segments[freq_levels > 0]
    is_hot = freq_levels[freq_levels > 0] > np.log2(hot_documents)
    shared_originals = shared.originals(texts, shape)
    unique_idx = distinct(shared_originals)
    splits = shared[unique_idx].split(np.where(is_hot[unique_idx], 1, shape.windows))
    is_hot_split = np.repeat(
        is_hot[unique_idx], np.where(is_hot[unique_idx], shared.windows[unique_idx], 1)
    )
    sizes = np.full(is_hot_split.sum(), shape.window_bytes)
    splits.keys[is_hot_split] = span_hashes(
        texts.data, splits.starts[is_hot_split], sizes
    )
    split_originals = splits.originals(texts, shape)
    candidates = splits[distinct(split_originals)]

    padded = np.concatenate([texts.data, np.zeros(shape.segment_bytes, np.uint8)])
    content = sliding_window_view(padded, shape.segment_bytes)[candidates.starts]
    content *= _segment_mask(candidates.windows, shape)
    duplicate_bits = yield ShardRequest(
        candidates.keys, [content, candidates.windows, candidates.ids]
    )

    is_duplicate = np.zeros(len(texts.data), bool)
    segment_idx, window_idx = np.nonzero(np.unpackbits(duplicate_bits, axis=1))
    is_duplicate[candidates.starts[segment_idx] + window_idx] = True
    splits.mark_copies(is_duplicate, split_originals)
    shared.mark_copies(is_duplicate, shared_originals)
    return _remove_spans(
        rows, texts, *_covered_spans(texts, is_duplicate, shape, whole_characters)
    )


def _build_anchored_segments(
    texts: Texts, ids: np.ndarray, shape: _SegmentLayout
) -> _Segments:
    """Group all windows of the texts into segments of consecutive windows with the same anchor."""
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(texts.data) - shape.window_bytes + 1, _HASH_BATCH_SIZE):
        # Each block after the first starts with the last window of the previous block.
        block = texts.data[start : start + _HASH_BATCH_SIZE + shape.window_bytes]
        min_hashes = rolling_hashes(block, shape.anchor_bytes)
        width = 1
        while width < shape.windows:
            step = min(width, shape.windows - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        positions = np.flatnonzero(run_start_mask(min_hashes))[1 if start else 0 :]
        change_points.append(start + positions)
        anchors.append(mix64(min_hashes[positions]))
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    ends = np.maximum(texts.offsets[1:] - shape.window_bytes + 1, texts.offsets[:-1])
    boundaries = distinct(np.concatenate([change_points, texts.offsets, ends]))
    text_idx = parent_indices(np.diff(np.searchsorted(boundaries, texts.offsets)))
    in_bounds = boundaries[:-1] < ends[text_idx]
    starts = boundaries[:-1][in_bounds]
    keys = anchors[np.searchsorted(change_points, starts, "right") - 1]
    return _Segments(
        starts, np.diff(boundaries)[in_bounds], keys, ids[text_idx[in_bounds]]
    ).split(shape.windows)


def _mark_duplicate_windows(
    shape: _SegmentLayout, content: np.ndarray, windows: np.ndarray, ids: np.ndarray
) -> np.ndarray:
    """Return a bitmask per segment in a shard, flagging windows that also occur under a smaller id."""
    windows = windows.astype(np.int64)
    texts = Texts.from_sizes(
        content[_segment_mask(windows, shape)], windows + shape.window_bytes - 1
    )
    suffixes = PrefixFreeParse.of(texts).suffix_array(windows)

    chunks = uint64_windows(texts.data)
    is_group_start = np.zeros(len(suffixes), bool)
    for offset in {*range(0, shape.window_bytes - 8, 8), shape.window_bytes - 8}:
        is_group_start |= run_start_mask(chunks[offset:][suffixes])
    starts = np.flatnonzero(is_group_start)
    segment_idx = parent_indices(texts.sizes)[suffixes]
    doc_ids = ids[segment_idx]
    min_doc_ids = np.minimum.reduceat(doc_ids, starts)
    in_later_doc = doc_ids > np.repeat(
        min_doc_ids, np.diff(starts, append=len(suffixes))
    )

    is_duplicate = np.zeros((len(texts), shape.windows), bool)
    is_duplicate[
        segment_idx[in_later_doc],
        suffixes[in_later_doc] - texts.offsets[segment_idx[in_later_doc]],
    ] = True
    return np.packbits(is_duplicate, axis=1)


def _segment_mask(windows: np.ndarray, shape: _SegmentLayout) -> np.ndarray:
    """Return a mask of the non-padding bytes in a matrix with one segment per row."""
    return np.arange(shape.segment_bytes) < (windows + shape.window_bytes - 1)[:, None]


def _covered_spans(
    texts: Texts,
    is_duplicate: np.ndarray,
    shape: _SegmentLayout,
    whole_characters: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge duplicate windows into maximal spans within each text; return their starts and ends."""
    edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
    starts = edges[::2]
    ends = edges[1::2] + shape.window_bytes - 1
    if whole_characters:
        is_continuation = np.append(texts.data >> 6 == 2, False)
        is_continuation[texts.offsets] = False
        for _ in range(3):
            starts = starts - is_continuation[starts]
            ends = ends + is_continuation[ends]
    is_span_start = run_start_mask(np.searchsorted(texts.offsets, starts, "right"))
    is_span_start[1:] |= starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _remove_spans(
    rows: pa.Table, texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    offsets = np.searchsorted(starts, texts.offsets)
    n_removed = list_sums(ends - starts, offsets)
    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    deduped_texts = Texts.from_sizes(texts.data[keep_mask], texts.sizes - n_removed)
    doc_starts = np.repeat(texts.offsets[:-1], np.diff(offsets))
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": texts.sizes,
            "n_removed": n_removed,
            "spans": list_array(
                struct_array(start=starts - doc_starts, end=ends - doc_starts), offsets
            ),
            "kept": deduped_texts.to_arrow().cast(pa.binary()),
            "document": rows["document"],
        }
    )
