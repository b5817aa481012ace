"""Suffix array construction for repetitive text using prefix-free parsing (Boucher et al., 2019).

Texts are split into overlapping phrases that start and end with a trigger: a short byte window
whose rolling hash is below a threshold. No phrase suffix longer than a trigger is a proper prefix
of another. Text suffixes are therefore ordered by their leading phrase suffixes, with ties broken
by the phrases that follow. Only the dictionary of distinct phrases and the much shorter sequence
of phrase ids (the parse) need to be sorted.
"""

from dataclasses import dataclass

import numpy as np

from pulsemart.llm.arrays import sizes_to_offsets, concat_ranges
from pulsemart.llm.suffixes import span_ranks, suffix_ranks
from pulsemart.llm.texts import Texts, rolling_hashes

_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class PrefixFreeParse:
    """Parsed texts. Phrase ``i`` is dictionary entry ``parse[i]``, at byte offset ``starts[i]``."""

    texts: Texts
    dictionary: Texts
    parse: np.ndarray
    starts: np.ndarray
    phrases_per_text: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, trigger_bytes: int = 4, spacing: int = 12
    ) -> "PrefixFreeParse":
        """Parse texts. About one in ``spacing`` windows of ``trigger_bytes`` bytes is a trigger."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        for start in range(0, len(texts.data), _HASH_BATCH_SIZE):
            block = texts.data[start : start + _HASH_BATCH_SIZE + trigger_bytes - 1]
            is_trigger = rolling_hashes(block, trigger_bytes) < (1 << 64) // spacing
            is_boundary[start : start + len(is_trigger)] = is_trigger
        tail_sizes = np.minimum(texts.sizes, trigger_bytes - 1)
        is_boundary[concat_ranges(texts.offsets[1:] - tail_sizes, tail_sizes)] = False
        is_boundary[texts.offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        phrase_counts = np.diff(np.searchsorted(boundaries, texts.offsets))
        ends = np.minimum(
            boundaries[1:] + trigger_bytes, np.repeat(texts.offsets[1:], phrase_counts)
        )
        dictionary, parse = texts.spans(
            boundaries[:-1], ends - boundaries[:-1]
        ).deduplicated()
        return cls(texts, dictionary, parse, boundaries[:-1], phrase_counts)

    def suffix_array(self, suffix_counts: np.ndarray) -> np.ndarray:
        """Return the first ``suffix_counts[i]`` positions of each text ``i``, sorted by suffix.

        A suffix does not extend past the end of its text.
        """
        dictionary = self.dictionary
        phrase_counts = self.phrases_per_text
        limits = np.repeat(self.texts.offsets[:-1] + suffix_counts, phrase_counts)
        phrase_strides = np.diff(self.starts, append=len(self.texts.data))
        suffixes_per_phrase = np.clip(limits - self.starts, 0, phrase_strides)

        # Rank the dictionary suffixes, limited to whole entries and the requested suffixes.
        suffixes_per_entry = np.ones(len(dictionary), np.int64)
        np.maximum.at(suffixes_per_entry, self.parse, suffixes_per_phrase)
        starts = concat_ranges(dictionary.offsets[:-1], suffixes_per_entry)
        sizes = np.repeat(dictionary.offsets[1:], suffixes_per_entry) - starts
        dictionary_ranks = span_ranks(dictionary.data, starts, sizes)
        entry_offsets = sizes_to_offsets(suffixes_per_entry)[self.parse]

        # Rank the suffixes of the parse, with each phrase replaced by its dictionary rank.
        remaining = np.repeat(
            sizes_to_offsets(phrase_counts)[1:], phrase_counts
        ) - np.arange(len(self.parse))
        parse_ranks = suffix_ranks(dictionary_ranks[entry_offsets], remaining)
        next_ranks = np.where(remaining > 1, np.roll(parse_ranks, -1) + 1, 0)

        sort_keys = (
            dictionary_ranks[concat_ranges(entry_offsets, suffixes_per_phrase)] << 32
        )
        sort_keys |= np.repeat(next_ranks, suffixes_per_phrase)
        return concat_ranges(self.starts, suffixes_per_phrase)[np.argsort(sort_keys)]
