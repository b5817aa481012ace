"""Multi-token prefix signatures for a Jaccard similarity join (based on Wang et al., 2016).

Tokens are ordered by frequency class, rarest first. A rare token is a signature on its own. Tokens
in a frequent class are hashed into groups, and a signature is a combination of ``k`` tokens from
one group, which is far more selective than any single one. Two sets can share ``k - 1`` tokens per
group without sharing a signature, so the prefix is extended by that many tokens per group. This
guarantees that sets meeting the similarity threshold share a prefix signature.

The number of groups scales with set size in power-of-two tiers, which limits the number of groups
and combinations. A set emits signatures for its own tier and for the lower tiers it could match.
"""

from collections.abc import Iterator

import numpy as np

from pulsemart.llm.arrays import (
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
)

# A token stores its frequency class in the high bits and its hash in the remaining bits.
CLASS_SHIFT = 60

# Entry i is the class of a token in up to 2 ** i documents; 7 beyond that. Class 0 is unique.
_CLASS_BY_LEVEL = np.array([0, 1, 2, 3, 4, 5, 6, 6, 6, 6, 6, 7], np.int64)

# Number of tokens per signature, indexed by frequency class.
_TOKENS_PER_SIGNATURE = np.array([1, 1, 1, 1, 1, 1, 2, 3])


def encode_frequency_class(hashes: np.ndarray, log2_counts: np.ndarray) -> np.ndarray:
    """Combine hashes with their frequency classes into tokens that sort in prefix order."""
    classes = _CLASS_BY_LEVEL.take(log2_counts, mode="clip")
    return classes << CLASS_SHIFT | (hashes >> 64 - CLASS_SHIFT).view(np.int64)


def min_required_overlap(sizes: np.ndarray, threshold_pct: int) -> np.ndarray:
    """Return the minimum number of tokens each set must share with another to meet the threshold."""
    return -(-sizes * threshold_pct // 100)


def prefix_signatures(
    tokens: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, threshold_pct: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (signatures, set indices, maximum match sizes).

    ``tokens`` holds each set's sorted tokens without the unique ones, while ``sizes`` counts them
    all. At the first signature two similar sets share, neither exceeds the other's maximum match
    size, because earlier prefix tokens cannot contribute to the overlap (positional filtering).
    """
    tiers = _floor_log2(sizes)
    min_tiers = _floor_log2(min_required_overlap(sizes, threshold_pct))
    for tier_offset in range(int((tiers - min_tiers).max(initial=0)) + 1):
        active_sets = np.flatnonzero(tiers - tier_offset >= min_tiers)
        counts = np.diff(offsets)[active_sets]
        set_tokens = tokens[concat_ranges(offsets[active_sets], counts)]
        set_idx = active_sets[parent_indices(counts)]

        # Use few enough groups that the minimum overlap must complete a combination in one of them.
        min_sizes = 1 << np.maximum(tiers - tier_offset, 0)
        n_groups = (
            (min_required_overlap(min_sizes, threshold_pct) - 1)
            // (_TOKENS_PER_SIGNATURE - 1).sum()
        )[set_idx]
        arity = np.where(
            n_groups > 0, _TOKENS_PER_SIGNATURE[set_tokens >> CLASS_SHIFT], 1
        )
        group_ids = (set_tokens >> CLASS_SHIFT - 30 & (1 << 30) - 1) * n_groups >> 30
        is_group_start = run_start_mask(set_idx, set_tokens >> CLASS_SHIFT, group_ids)
        group_start = np.maximum.accumulate(np.arange(len(set_tokens)) * is_group_start)

        ends_signature = np.arange(len(set_tokens)) - group_start >= arity - 1
        running_count = sizes_to_offsets(ends_signature)
        n_unique = sizes[active_sets] - counts
        n_unmatched = running_count[:-1] + np.repeat(
            n_unique - running_count[sizes_to_offsets(counts)[:-1]], counts
        )
        max_overlap = sizes[set_idx] - n_unmatched
        in_prefix = ends_signature & (
            max_overlap >= min_required_overlap(sizes, threshold_pct)[set_idx]
        )
        if tier_offset:
            in_prefix &= _TOKENS_PER_SIGNATURE[set_tokens >> CLASS_SHIFT] > 1
        max_match_size = (
            max_overlap * (100 + threshold_pct) // threshold_pct - sizes[set_idx]
        )

        # Extend each prefix token with every combination of earlier tokens in its group.
        last_idx = np.flatnonzero(in_prefix)
        signatures = mix64(set_tokens[last_idx].view(np.uint64))
        first_idx = last_idx
        n_needed = arity[last_idx] - 1
        while len(last_idx):
            is_complete = n_needed == 0
            yield signatures[is_complete].view(np.int64), set_idx[
                last_idx[is_complete]
            ], max_match_size[last_idx[is_complete]]
            min_idx = group_start[last_idx] + n_needed - 1
            n_choices = np.where(is_complete, 0, first_idx - min_idx)
            first_idx = concat_ranges(min_idx, n_choices)
            parent_idx = parent_indices(n_choices)
            signatures = mix64(
                signatures[parent_idx] + set_tokens[first_idx].view(np.uint64)
            )
            last_idx = last_idx[parent_idx]
            n_needed = n_needed[parent_idx] - 1


def _floor_log2(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64) - 1
