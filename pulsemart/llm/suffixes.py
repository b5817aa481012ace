"""Suffix sorting in NumPy. An item's rank is the number of smaller items, so ties share a rank."""

import numpy as np

from pulsemart.llm.arrays import run_start_mask
from pulsemart.llm.texts import uint64_windows


def suffix_ranks(
    symbols: np.ndarray, suffix_lengths: np.ndarray, depth: int | None = None
) -> np.ndarray:
    """Rank the suffixes of concatenated integer sequences using prefix doubling.

    The suffix at ``i`` has ``suffix_lengths[i]`` symbols, of which at most ``depth`` are compared.
    """
    ranks = np.zeros(len(symbols), np.int64)
    tied = _refine_ranks(ranks, np.arange(len(symbols)), symbols)
    prefix_len = 1
    depth = depth or len(symbols) + 1
    while len(tied) and prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        next_ranks = np.where(
            suffix_lengths[tied] > step, ranks.take(tied + step, mode="clip") + 1, 0
        )
        tied = _refine_ranks(ranks, tied, ranks[tied] << 32 | next_ranks)
        prefix_len += step
        tied = tied[suffix_lengths[tied] >= prefix_len]
    return ranks


def span_ranks(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rank short byte spans by radix sort, packing as many bytes as fit with a rank in each key."""
    windows = uint64_windows(data)
    ranks = np.zeros(len(starts), np.int64)
    step = min(6, (60 - len(starts).bit_length()) // 8)
    masks = np.array(
        [(1 << 8 * step) - (1 << 8 * max(step - n, 0)) for n in range(step + 2)]
    )
    tied, prefix_len = np.arange(len(starts)), 0
    while len(tied):
        remaining = np.minimum(sizes[tied] - prefix_len, step + 1)
        chunk = (windows[starts[tied] + prefix_len].byteswap() >> 64 - 8 * step).view(
            np.int64
        )
        tied = _refine_ranks(
            ranks,
            tied,
            (ranks[tied] << 8 * step | chunk & masks[remaining]) << 3 | remaining,
        )
        prefix_len += step
        tied = tied[sizes[tied] > prefix_len]
    return ranks


def _refine_ranks(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Break ties in ``ranks`` in place and return the indices that are still tied.

    The sort keys must preserve the existing order between groups of tied items.
    """
    order = np.argsort(keys)
    tied, positions = tied[order], np.arange(len(tied), dtype=np.int32)
    old_ranks = ranks[tied]
    is_run_start = run_start_mask(keys[order])
    group_start, subgroup_start = (
        np.maximum.accumulate(positions * mask)
        for mask in (run_start_mask(old_ranks), is_run_start)
    )
    ranks[tied] = old_ranks + (subgroup_start - group_start)
    is_run_start[:-1] &= is_run_start[1:]
    return tied[~is_run_start]
