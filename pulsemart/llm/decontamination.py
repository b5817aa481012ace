"""Benchmark decontamination using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A document can contain the window only if it contains every shingle, so the rarest shingle is
enough as the prefix and serves as the join key. Each match gives a candidate start position for
the window. Candidates are dropped if the document is too short or the window would extend past
either end; the rest are verified byte for byte.

The benchmark is indexed in size-bounded blocks that are shipped to the tasks, so a passage shared
by millions of documents does not become a hot key. With a single block, the corpus is never
shuffled. With multiple blocks, only the hits are materialized, and the corpus is shuffled once to
join with them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.functions.values import pushdown_barrier
from pulsemart.llm.arrays import (
    balanced_slices,
    distinct,
    factorize,
    find,
    gather_spans,
    list_sums,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)
from pulsemart.llm.columns import doc_id, utf8_bytes
from pulsemart.llm.steps import stored
from pulsemart.llm.texts import Texts, Words, map_blocks, list_array, struct_array

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())

_SHINGLE_WORDS = 3
_CANDIDATE_BATCH_SIZE = 1 << 14
_HIT_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find the words in each document that are covered by a matching benchmark window.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of an item, or the whole item if it is shorter. Returns
    ``doc_id``, ``n_words``, ``n_hit``, ``hit_words`` (zero-based word positions), ``item_ids``
    (distinct, as sorted strings), ``contaminated`` (at least one word and at least ``min_percent``
    percent of the words match) and the input row as ``document``.

    Null and empty texts have no words and no windows. Benchmark rows that share an ``item_id`` are
    treated as one item; a row with a null ID still matches but is omitted from ``item_ids``. An
    empty benchmark produces no hits. The corpus is scanned twice per ``block_bytes`` of benchmark
    text.
    """
    docs_df = documents.select(doc_id(), F.struct("*").alias("document"))
    text = utf8_bytes("document.text")

    def search_block(block: DataFrame) -> DataFrame:
        windows = _Windows.of(block.toArrow(), window_words)
        index = _PrefixIndex.of(
            windows, _count_corpus_shingles(documents, windows.shingles)
        )
        return docs_df.withColumn("hits", pushdown_barrier(_find_hits(index, text)))

    *earlier, last = _split_benchmark(benchmark, block_bytes)
    earlier_hits = [_materialize_hits(search_block(block)) for block in earlier]
    hits_df = (
        _merge_hits(search_block(last), earlier_hits) if earlier else search_block(last)
    )

    n_hit = F.size("hits.hit_words").cast("long")
    return hits_df.select(
        "doc_id",
        "hits.n_words",
        n_hit.alias("n_hit"),
        F.sort_array("hits.hit_words").alias("hit_words"),
        F.sort_array("hits.item_ids").alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("hits.n_words"))).alias(
            "contaminated"
        ),
        "document",
    )


@dataclass(frozen=True)
class _Shingles:
    """Sorted shingle hashes for the given widths, with a bitmap to prefilter most non-matches."""

    hashes: np.ndarray
    widths: tuple[int, ...]
    bitmap: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, widths: tuple[int, ...]) -> "_Shingles":
        bitmap = np.zeros(16 << len(hashes).bit_length(), bool)
        bitmap[hashes.view(np.int64) & len(bitmap) - 1] = True
        return cls(hashes, widths, bitmap)

    def occurrences(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and IDs of the matching shingles for each width."""
        remaining = words.remaining()
        for width in self.widths:
            hashes = words.shingles(width)
            starts = np.flatnonzero(
                self.bitmap[hashes.view(np.int64) & len(self.bitmap) - 1]
            )
            shingle_ids = find(self.hashes, hashes[starts])
            matched = (shingle_ids >= 0) & (remaining[starts] >= width)
            yield starts[matched], shingle_ids[matched]


@dataclass(frozen=True)
class _Windows:
    """Deduplicated benchmark windows. ``spelled`` holds their text, with a space after each word."""

    spelled: Texts
    n_words: np.ndarray
    item_ids: pa.Array
    items: pa.ListArray
    shingles: _Shingles
    shingles_of: pa.ListArray

    @classmethod
    def of(cls, benchmark: pa.Table, window_words: int) -> "_Windows":
        words = Words.of(Texts.of(benchmark["text"]).lowered(), _SEPARATORS)
        n_windows = np.maximum(words.counts - window_words + 1, words.counts > 0)
        row_idx = parent_indices(n_windows)
        starts = concat_ranges(words.offsets[:-1], n_windows)
        n_words = np.minimum(words.counts, window_words)[row_idx]
        texts, window_ids = _join_words(words, starts, n_words).deduplicated()
        unique_idx = np.unique(window_ids, return_index=True)[1]
        starts = starts[unique_idx]
        n_words = n_words[unique_idx]

        encoded_ids = benchmark["item_id"].combine_chunks().dictionary_encode()
        item_idx = encoded_ids.indices.fill_null(-1).to_numpy()[row_idx]
        items = _collect_distinct(
            window_ids[item_idx >= 0], item_idx[item_idx >= 0], len(texts)
        )

        # An item shorter than the shingle width becomes a single, narrower shingle.
        widths = np.minimum(n_words, _SHINGLE_WORDS)
        n_shingles = n_words - widths + 1
        hashes, shingle_ids = factorize(words.shingles(_SHINGLE_WORDS))
        window_shingles = list_array(
            gather_spans(shingle_ids, starts, n_shingles), sizes_to_offsets(n_shingles)
        )
        shingles = _Shingles.of(hashes, tuple(distinct(widths).tolist()))
        return cls(
            texts, n_words, encoded_ids.dictionary, items, shingles, window_shingles
        )


@dataclass(frozen=True)
class _PrefixIndex:
    """Inverted index of windows by their rarest shingle, with its position in each window."""

    prefixes: _Shingles
    offsets: np.ndarray
    position: np.ndarray
    spelled: Texts
    n_words: np.ndarray
    items: pa.ListArray
    item_ids: pa.Array

    @classmethod
    def of(cls, windows: _Windows, corpus_counts: np.ndarray) -> "_PrefixIndex":
        shingle_ids = windows.shingles_of.values.to_numpy()
        offsets = windows.shingles_of.offsets.to_numpy()
        by_freq = np.lexsort(
            (np.bincount(shingle_ids, minlength=len(corpus_counts)), corpus_counts)
        )
        ranks = np.argsort(by_freq).astype(np.int32)[shingle_ids]
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        min_idx = np.flatnonzero(ranks == np.repeat(min_ranks, np.diff(offsets)))
        position = min_idx[np.searchsorted(min_idx, offsets[:-1])] - offsets[:-1]
        rarest = by_freq[min_ranks]

        # Prune windows with a shingle that never occurs in the corpus, since they cannot match.
        candidates = np.flatnonzero(corpus_counts[rarest])
        prefixes, prefix_ids = factorize(windows.shingles.hashes[rarest[candidates]])
        order = candidates[np.argsort(prefix_ids)]
        return cls(
            _Shingles.of(prefixes, windows.shingles.widths),
            sizes_to_offsets(np.bincount(prefix_ids)),
            position[order],
            windows.spelled.take(order),
            windows.n_words[order],
            windows.items.take(order),
            windows.item_ids,
        )

    def search(self, texts: Texts) -> pa.StructArray:
        """Return the word count, matched word positions and matching item IDs for each text."""
        words = Words.of(texts.lowered(), _SEPARATORS)
        word_to_text = parent_indices(words.counts)
        hit_mask = np.zeros(len(words), bool)
        pairs = [np.zeros(0, np.int64)]
        for starts, window_ids in self._occurrences(words, word_to_text):
            hit_mask[concat_ranges(starts, self.n_words[window_ids])] = True
            pairs.append(
                distinct(word_to_text[starts].astype(np.int64) << 32 | window_ids)
            )
        pairs = distinct(np.concatenate(pairs))
        window_items = self.items.take(pairs & 0xFFFFFFFF)
        text_idx = np.repeat(pairs >> 32, window_items.value_lengths().to_numpy())
        items = _collect_distinct(
            text_idx, window_items.flatten().to_numpy(), len(texts)
        )
        hit_idx = np.flatnonzero(hit_mask)
        positions = (hit_idx - words.offsets[word_to_text[hit_idx]]).astype(np.int32)
        return struct_array(
            n_words=words.counts,
            hit_words=list_array(positions, np.searchsorted(hit_idx, words.offsets)),
            item_ids=list_array(self.item_ids.take(items.values), items.offsets),
        )

    def _occurrences(
        self, words: Words, word_to_text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and window IDs of verified matches, in bounded batches."""
        for prefix_starts, prefix_ids in self.prefixes.occurrences(words):
            n_candidates = self.offsets[prefix_ids + 1] - self.offsets[prefix_ids]
            for batch in balanced_slices(n_candidates, _CANDIDATE_BATCH_SIZE):
                window_ids = concat_ranges(
                    self.offsets[prefix_ids[batch]], n_candidates[batch]
                )
                word_idx = np.repeat(prefix_starts[batch], n_candidates[batch])
                starts = word_idx - self.position[window_ids]
                text_idx = word_to_text[word_idx]
                max_starts = words.offsets[text_idx + 1] - self.n_words[window_ids]
                in_bounds = (words.offsets[text_idx] <= starts) & (starts <= max_starts)
                starts = starts[in_bounds]
                window_ids = window_ids[in_bounds]
                candidate_texts = _join_words(words, starts, self.n_words[window_ids])
                is_match = candidate_texts.equals(self.spelled.take(window_ids))
                yield starts[is_match], window_ids[is_match]


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark and split it into one or more blocks of about ``block_bytes``."""
    items = benchmark.select(
        F.col("item_id").cast("string"), utf8_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text") + 16)).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    return [items.filter(block_id == i) for i in range(n_blocks)]


def _row_key() -> Column:
    """Build a document's join key. Including the ID keeps duplicate texts from causing skew."""
    return F.concat_ws(" ", "doc_id", F.sha2(utf8_bytes("document.text"), 256)).alias(
        "row_key"
    )


def _materialize_hits(hits_df: DataFrame) -> DataFrame:
    """Materialize the non-empty hits, with one row per join key and without the document text."""
    matched_df = hits_df.filter(F.size("hits.hit_words") > 0)
    return stored(
        matched_df.select(
            _row_key(), *(f"hits.{name}" for name in _HIT_COLUMNS)
        ).distinct()
    )


def _merge_hits(hits_df: DataFrame, other_hits: list[DataFrame]) -> DataFrame:
    """Merge the materialized hits from other benchmark blocks into ``hits_df``."""
    agg_exprs = [F.flatten(F.collect_list(name)).alias(name) for name in _HIT_COLUMNS]
    other_df = reduce(DataFrame.union, other_hits).groupBy("row_key").agg(*agg_exprs)
    hits = F.col("hits")
    for name in _HIT_COLUMNS:
        hits = hits.withField(
            name, F.coalesce(F.array_union(f"hits.{name}", name), f"hits.{name}")
        )
    joined_df = hits_df.select("*", _row_key()).join(
        other_df.hint("merge"), "row_key", "left"
    )
    return joined_df.select("doc_id", "document", hits.alias("hits"))


def _count_corpus_shingles(documents: DataFrame, shingles: _Shingles) -> np.ndarray:
    """Count the occurrences of each shingle across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shingles.hashes), np.int64)
        for batch in batches:
            for texts in Texts.of(batch.column(0)).blocks():
                for _, shingle_ids in shingles.occurrences(
                    Words.of(texts.lowered(), _SEPARATORS)
                ):
                    np.add.at(counts, shingle_ids, 1)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch({"shingle": seen_ids, "n": counts[seen_ids]})

    partial_df = documents.select(utf8_bytes()).mapInArrow(
        count_partition, "shingle long, n long"
    )
    totals = partial_df.groupBy("shingle").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(shingles.hashes), np.int64)
    counts[totals["shingle"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _find_hits(index: _PrefixIndex, text: Column) -> Column:
    @F.arrow_udf("n_words long, hit_words array<int>, item_ids array<string>")
    def hits_udf(column: pa.Array) -> pa.Array:
        return map_blocks(index.search, column)

    return hits_udf(text)


def _join_words(words: Words, starts: np.ndarray, counts: np.ndarray) -> Texts:
    """Concatenate each range of words into one text, with a space after every word."""
    chunks = []
    for batch in balanced_slices(counts, 1 << 16):
        word_idx = concat_ranges(starts[batch], counts[batch])
        tokens = words.texts.spans(words.starts[word_idx], words.sizes[word_idx])
        sizes = list_sums(tokens.sizes + 1, sizes_to_offsets(counts[batch]))
        joined = np.insert(tokens.data, tokens.offsets[1:], ord(" "))
        chunks.append(Texts(joined, sizes_to_offsets(sizes)).to_arrow())
    return Texts.of(pa.chunked_array(chunks, pa.large_binary()))


def _collect_distinct(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect the distinct values for each of ``n_groups`` groups."""
    pairs = distinct(group_ids.astype(np.int64) << 32 | values)
    return list_array(
        pairs & 0xFFFFFFFF, np.searchsorted(pairs >> 32, np.arange(n_groups + 1))
    )
