"""One shard of a Kneser-Ney trigram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

The trie is rooted at the middle word of a trigram, so it holds everything smoothing needs:

    middle word -- bigrams: next word, probability
         +-------- contexts: previous word, back-off weight -- trigrams: next word, probability

    hot context -- successors: next word, probability

Each level stores ascending parent pointers and child ids, both Elias-Fano encoded, plus one byte
per child for a quantised logarithm. A trigram's next word is stored relative to its context, as its
index among the words that follow the middle word, which takes far fewer bits.

When the trigrams of a word or context span several shards, each shard estimates from the counts
aggregated over all shards (``GlobalCounts``), so the probabilities match an unsharded model.
"""

import mmap
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pulsemart.llm.arrays import (
    factorize,
    find,
    mix64,
    sizes_to_offsets,
    run_start_mask,
)
from pulsemart.llm.elias_fano import EliasFano

# Probabilities and weights are stored as costs: -log10, quantised to this many steps per unit.
STEPS_PER_DECADE = 16

# The kinds of global counts. Each is keyed by two word ids; a WORD count uses the same id twice.
WORD, BIGRAM, CONTEXT = range(3)
COUNT_COLUMNS = ("kind", "first", "second", "n", "successors")

_NUM_ARRAYS = 35
_QUERY_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class Trigrams:
    """A columnar batch of trigrams, each given as three word ids. May contain duplicates.

    ``counts`` is the frequency in the training data. ``crowded`` is nonzero if the context is hot,
    meaning it is spread over all shards. ``unigram`` is the last word's unigram probability.
    """

    before: np.ndarray
    middle: np.ndarray
    after: np.ndarray
    counts: np.ndarray
    crowded: np.ndarray
    unigram: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> "Trigrams":
        return Trigrams(*(column[rows] for column in vars(self).values()))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct word ids and the trigrams as three rows of indices into them."""
        ids, codes = factorize(np.concatenate([self.before, self.middle, self.after]))
        return ids.astype(np.int64), codes.reshape(3, -1)


def context_keys(before: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Hash pairs of word ids to 56-bit keys."""
    return (mix64(mix64(~before.astype(np.uint64)) + middle) >> 8).view(np.int64)


def quantize_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to one-byte costs."""
    return np.clip(np.rint(-STEPS_PER_DECADE * np.log10(probabilities)), 0, 255).astype(
        np.uint8
    )


def partial_counts(trigrams: Trigrams) -> pa.Table:
    """Compute one shard's partial counts for the bigrams and hot contexts of these trigrams.

    Each trigram belongs to exactly one shard, so partial counts can be summed. Trigrams that are
    only queried contribute 0.
    """
    words, (before, middle, after) = trigrams.words()
    bigram_keys, bigram_idx = factorize(_pack_pair(middle, after))
    trigram_keys, trigram_idx = factorize(_pack_pair(bigram_idx, before))
    counts = np.bincount(trigram_idx, trigrams.counts)
    is_hot = np.zeros(len(trigram_keys), bool)
    is_hot[trigram_idx] = trigrams.crowded
    (bigram_idx, before), (middle, after) = _unpack_pair(trigram_keys), _unpack_pair(
        bigram_keys
    )
    contexts, context_idx = factorize(
        _pack_pair(before[is_hot], middle[bigram_idx[is_hot]])
    )
    context_before, context_middle = _unpack_pair(contexts)
    columns = [
        (np.full(len(bigram_keys), BIGRAM), np.full(len(contexts), CONTEXT)),
        (words[middle], words[context_before]),
        (words[after], words[context_middle]),
        (np.bincount(bigram_idx, counts > 0), np.bincount(context_idx, counts[is_hot])),
        (np.zeros(len(bigram_keys)), np.bincount(context_idx, counts[is_hot] > 0)),
    ]
    return pa.table(
        [np.concatenate(parts).astype(np.int64) for parts in columns], COUNT_COLUMNS
    )


class GlobalCounts:
    """Lookup of counts aggregated over all shards, built from a table of ``COUNT_COLUMNS``.

    For a bigram, ``n`` is its continuation count. For a word or context, ``n`` is the sum of its
    children's counts and ``successors`` is the number of children.
    """

    def __init__(self, table: pa.Table | None = None) -> None:
        kind, first, second, *counts = (
            np.zeros(0, np.int64) if table is None else table[name].to_numpy()
            for name in COUNT_COLUMNS
        )
        self._words, codes = factorize(np.concatenate([first, second]))
        self._keys, key_idx = factorize(self._key(kind, *np.split(codes, 2)))
        self._counts = np.zeros((2, len(self._keys) + 1), np.int64)
        self._counts[:, key_idx] = counts

    def counts(self, kind: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return ``n`` and ``successors`` for each id pair as two rows, with 0 if it is missing."""
        key_idx = np.full(len(first), -1)
        first = find(self._words, first.astype(np.int64))
        matched = np.flatnonzero(first >= 0)
        second = find(self._words, second[matched].astype(np.int64))
        matched = matched[second >= 0]
        second = second[second >= 0]
        key_idx[matched] = find(self._keys, self._key(kind, first[matched], second))
        return self._counts[:, key_idx]

    @staticmethod
    def _key(
        kind: int | np.ndarray, first: np.ndarray, second: np.ndarray
    ) -> np.ndarray:
        return _pack_pair(3 * first + kind, second)


@dataclass(frozen=True)
class Level:
    """One trie level: the children of all nodes in the level above, each with an id and a cost.

    Ids are ascending within each parent. They are stored offset by the previous parent's last
    value, which makes the whole level a single ascending sequence.
    """

    pointers: EliasFano
    ids: EliasFano
    costs: np.ndarray

    @classmethod
    def of(
        cls, parents: np.ndarray, ids: np.ndarray, costs: np.ndarray, n_parents: int
    ) -> "Level":
        """Encode children that are sorted by parent and id."""
        gaps = np.where(run_start_mask(parents), ids + 1, np.diff(ids, prepend=0))
        pointers = sizes_to_offsets(np.bincount(parents, minlength=n_parents))
        return cls(EliasFano.of(pointers), EliasFano.of(sizes_to_offsets(gaps)), costs)

    def children(
        self, parents: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the node index and sibling rank for each (parent, id) pair, or -1 if missing."""
        valid = np.flatnonzero((parents >= 0) & (ids >= 0))
        start, end = self.pointers.at(np.stack([parents[valid], parents[valid] + 1]))
        matches = self.ids.find(self.ids.at(start) + ids[valid] + 1) - 1
        is_child = (matches >= start) & (matches < end)
        nodes, ranks = np.full((2, len(parents)), -1)
        nodes[valid[is_child]], ranks[valid[is_child]] = (
            matches[is_child],
            (matches - start)[is_child],
        )
        return nodes, ranks

    def arrays(self) -> list[np.ndarray]:
        """Return the level's underlying byte arrays."""
        return [*self.pointers.arrays(), *self.ids.arrays(), self.costs]


@dataclass(frozen=True)
class NgramTrie:
    """The trigram trie of one shard. Words are identified by their vocabulary ids."""

    word_back_offs: np.ndarray
    words: EliasFano
    crowded: EliasFano
    successors: Level
    bigrams: Level
    contexts: Level
    trigrams: Level

    @classmethod
    def of(
        cls,
        trigrams: Trigrams,
        discounts: tuple[float, float],
        global_counts: GlobalCounts | None = None,
    ) -> "NgramTrie":
        """Build the trie from the trigrams observed in training.

        ``discounts`` are subtracted from the bigram continuation counts and the trigram counts,
        respectively. ``global_counts`` already include this shard's counts and override them.
        """
        observed = trigrams[trigrams.counts > 0]
        global_counts = global_counts or GlobalCounts()
        words, (before, middle, after) = observed.words()
        bigram_keys, bigram_idx = factorize(_pack_pair(middle, after))
        contexts, context_idx = factorize(_pack_pair(middle, before))
        trigram_keys, trigram_idx = factorize(_pack_pair(context_idx, bigram_idx))
        bigram_parents, bigram_words = _unpack_pair(bigram_keys)
        trigram_parents, trigram_bigrams = _unpack_pair(trigram_keys)

        unigram_probs = np.empty(len(bigram_keys))
        unigram_probs[bigram_idx] = observed.unigram
        continuations = np.bincount(trigram_bigrams)
        global_stats = global_counts.counts(WORD, words, words)
        stats = _parent_totals(bigram_parents, continuations, global_stats)
        split_idx = np.flatnonzero(global_stats[0][bigram_parents])
        split_bigrams = words[bigram_parents[split_idx]], words[bigram_words[split_idx]]
        continuations[split_idx] = global_counts.counts(BIGRAM, *split_bigrams)[0]
        word_back_offs = _backoff_weights(stats, discounts[0])
        bigram_probs = _interpolate_probabilities(
            continuations, stats[:, bigram_parents], unigram_probs, discounts[0]
        )

        counts, (context_middle, context_before) = np.bincount(
            trigram_idx, observed.counts
        ), _unpack_pair(contexts)
        is_hot = np.zeros(len(contexts), bool)
        global_stats = np.zeros((2, len(contexts)))
        is_hot[context_idx] = observed.crowded
        global_stats[:, is_hot] = global_counts.counts(
            CONTEXT, words[context_before[is_hot]], words[context_middle[is_hot]]
        )
        stats = _parent_totals(trigram_parents, counts, global_stats)
        lower_probs = bigram_probs[trigram_bigrams]
        costs = quantize_probabilities(
            _interpolate_probabilities(
                counts, stats[:, trigram_parents], lower_probs, discounts[1]
            )
        )

        hot_mask = is_hot[trigram_parents]
        hot_parents = trigram_parents[hot_mask]
        hot_children = words[bigram_words[trigram_bigrams[hot_mask]]]
        hot_keys = context_keys(
            words[context_before[hot_parents]],
            words[context_middle[hot_parents]].astype(np.uint64),
        )
        first_sibling = sizes_to_offsets(np.bincount(bigram_parents))[
            bigram_parents[trigram_bigrams]
        ]
        sibling_ranks = trigram_bigrams - first_sibling
        return cls(
            quantize_probabilities(word_back_offs),
            EliasFano.of(words),
            *_build_hot_context_levels(hot_keys, hot_children, costs[hot_mask]),
            Level.of(
                bigram_parents,
                bigram_words,
                quantize_probabilities(bigram_probs),
                len(words),
            ),
            Level.of(
                context_middle,
                context_before,
                quantize_probabilities(_backoff_weights(stats, discounts[1])),
                len(words),
            ),
            Level.of(
                trigram_parents[~hot_mask],
                sibling_ranks[~hot_mask],
                costs[~hot_mask],
                len(contexts),
            ),
        )

    def image(self) -> bytes:
        """Serialize the trie as a header of array offsets followed by the arrays."""
        arrays = [self.word_back_offs, *self.words.arrays(), *self.crowded.arrays()]
        for level in (self.successors, self.bigrams, self.contexts, self.trigrams):
            arrays += level.arrays()
        return b"".join([sizes_to_offsets([*map(len, arrays)]).astype("<i8"), *arrays])

    @classmethod
    def mapped(cls, buffer: bytes | mmap.mmap) -> "NgramTrie":
        """Load a serialized trie as a zero-copy view of a memory-mapped buffer.

        Plain bytes are first copied into an anonymous mapping, outside the task's heap.
        """
        if not isinstance(buffer, mmap.mmap):
            content = buffer
            buffer = mmap.mmap(-1, len(buffer))
            buffer.write(content)
        offsets = np.frombuffer(buffer, "<i8", _NUM_ARRAYS + 1)
        body = np.frombuffer(buffer, np.uint8, offset=offsets.nbytes)
        arrays = iter(np.split(body, offsets[1:-1]))

        def read_sequence() -> EliasFano:
            return EliasFano(next(arrays), next(arrays), next(arrays))

        roots = [next(arrays), read_sequence(), read_sequence()]
        return cls(
            *roots,
            *(Level(read_sequence(), read_sequence(), next(arrays)) for _ in range(4)),
        )

    def costs(
        self, trigrams: Trigrams, remote: "Elsewhere | None" = None
    ) -> np.ndarray:
        """Return the cost of each trigram's last word given the first two.

        This is the stored cost of the longest matching n-gram plus the back-off weights of the
        longer contexts. ``remote`` supplies the bigrams and weights stored only in other shards.
        """
        starts = range(0, len(trigrams.after), _QUERY_BATCH_SIZE)
        batches = (trigrams[i : i + _QUERY_BATCH_SIZE] for i in starts)
        costs = np.concatenate([self._backed_off(batch, remote) for batch in batches])
        hot_idx = np.flatnonzero(trigrams.crowded)
        hot_trigrams = trigrams[hot_idx]
        context_idx = self.crowded.find(
            context_keys(hot_trigrams.before, hot_trigrams.middle)
        )
        successor_idx, _ = self.successors.children(
            context_idx, hot_trigrams.after.astype(np.int64)
        )
        costs[hot_idx[successor_idx >= 0]] = self.successors.costs[
            successor_idx[successor_idx >= 0]
        ]
        return costs

    def _backed_off(self, trigrams: Trigrams, remote: "Elsewhere | None") -> np.ndarray:
        words, codes = trigrams.words()
        before, middle, after = self.words.find(words)[codes]
        bigram_idx, sibling_ranks = self.bigrams.children(middle, after)
        context_idx, _ = self.contexts.children(middle, before)
        trigram_idx, _ = self.trigrams.children(context_idx, sibling_ranks)

        costs = quantize_probabilities(trigrams.unigram).astype(np.uint16)
        costs[middle >= 0] += self.word_back_offs[middle[middle >= 0]]
        costs[bigram_idx >= 0] = self.bigrams.costs[bigram_idx[bigram_idx >= 0]]
        if remote:
            remote_idx = np.flatnonzero(
                (bigram_idx < 0) & remote.is_split(trigrams.middle)
            )
            costs[remote_idx] = remote.bigram_costs(trigrams[remote_idx])
            remote_idx = np.flatnonzero((context_idx < 0) & (trigrams.crowded != 0))
            costs[remote_idx] += remote.context_costs(trigrams[remote_idx])
        costs[context_idx >= 0] += self.contexts.costs[context_idx[context_idx >= 0]]
        costs[trigram_idx >= 0] = self.trigrams.costs[trigram_idx[trigram_idx >= 0]]
        return costs


@dataclass(frozen=True)
class Elsewhere:
    """Recomputes the costs that other shards store for split words and hot contexts."""

    pooled: GlobalCounts
    discounts: tuple[float, float]
    is_split: Callable[[np.ndarray], np.ndarray]

    def bigram_costs(self, trigrams: Trigrams) -> np.ndarray:
        """Return the cost of each trigram's last word given only its middle word."""
        stats = self.pooled.counts(WORD, trigrams.middle, trigrams.middle)
        counts, _ = self.pooled.counts(BIGRAM, trigrams.middle, trigrams.after)
        seen = counts > 0
        unigram_probs = trigrams.unigram
        discount = self.discounts[0]
        costs = quantize_probabilities(unigram_probs).astype(
            np.uint16
        ) + quantize_probabilities(_backoff_weights(stats, discount))
        costs[seen] = quantize_probabilities(
            _interpolate_probabilities(
                counts[seen], stats[:, seen], unigram_probs[seen], discount
            )
        )
        return costs

    def context_costs(self, trigrams: Trigrams) -> np.ndarray:
        """Return the back-off cost of each trigram's context."""
        stats = self.pooled.counts(CONTEXT, trigrams.before, trigrams.middle)
        return quantize_probabilities(_backoff_weights(stats, self.discounts[1]))


def _build_hot_context_levels(
    keys: np.ndarray, after: np.ndarray, costs: np.ndarray
) -> tuple[EliasFano, Level]:
    """Encode the hot context keys and their successors in this shard."""
    contexts, context_idx = factorize(keys)
    order = np.lexsort((after, context_idx))
    successors = Level.of(context_idx[order], after[order], costs[order], len(contexts))
    return EliasFano.of(contexts), successors


def _parent_totals(
    parents: np.ndarray, counts: np.ndarray, global_stats: np.ndarray
) -> np.ndarray:
    """Return each parent's total count and number of children, preferring global over local."""
    local_stats = [
        np.bincount(parents, weights, global_stats.shape[1])
        for weights in (counts, None)
    ]
    return np.where(global_stats > 0, global_stats, local_stats)


def _backoff_weights(stats: np.ndarray, discount: float) -> np.ndarray:
    """Return the probability mass that each parent reserves for the lower-order model."""
    totals, n_children = stats
    return np.where(n_children > 0, discount * n_children / np.maximum(totals, 1), 1.0)


def _interpolate_probabilities(
    counts: np.ndarray, stats: np.ndarray, lower_probs: np.ndarray, discount: float
) -> np.ndarray:
    """Return the smoothed probabilities of observed children, given their parents' ``stats``."""
    totals, n_children = stats
    return (counts - discount + discount * n_children * lower_probs) / totals


def _pack_pair(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _unpack_pair(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys >> 32).astype(np.int32), keys.astype(np.int32)
