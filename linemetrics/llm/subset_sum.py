"""Choose how many documents of each length to select so that their total length meets a budget."""

from collections.abc import Iterator

import numpy as np

# Budget reserved for the exact search, in addition to the length of the longest document.
MAX_EXACT_BUDGET = 1 << 16


def fit_budget(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    seed: int = 0,
    exact_budget: int = MAX_EXACT_BUDGET,
) -> np.ndarray:
    """Return how many of the ``counts`` documents to select for each distinct positive length.

    All but a reserve is allocated proportionally, which preserves the length distribution. A
    bounded knapsack over the remaining documents then gets as close as possible to the remaining
    budget, preferring the lower total on ties. The search size is independent of corpus size.
    """
    reserved = exact_budget + int(lengths.max(initial=0))
    selected = _allocate_proportionally(lengths, counts, max(budget - reserved, 0))
    return selected + _solve_subset_sum(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate at most ``budget``, carrying rounding remainders over to shorter lengths."""
    selected = np.zeros_like(counts)
    total = int(lengths @ counts)
    cumulative = 0
    allocated = 0
    for length_idx in np.argsort(-lengths):
        length = int(lengths[length_idx])
        count = int(counts[length_idx])
        cumulative += length * count
        selected[length_idx] = quota = min(
            count, (budget * cumulative // total - allocated) // length
        )
        allocated += quota * length
    return selected


def _binary_split(count: int) -> Iterator[int]:
    """Yield powers of two and a remainder whose subset sums cover every integer up to ``count``."""
    size = 1
    while count > 0:
        yield min(size, count)
        count, size = count - size, 2 * size


def _solve_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    # The empty subset is off by the budget, so no sum of twice the budget or more can be closer.
    reachable = np.arange(max(2 * budget, 1)) == 0
    backpointers = np.zeros(len(reachable), np.int32)
    items = [
        (length_idx, size)
        for length_idx in np.random.default_rng(seed).permutation(np.argsort(lengths))
        for size in _binary_split(
            min(counts[length_idx], (len(reachable) - 1) // lengths[length_idx])
        )
    ]
    # The search stops at the first exact match, so try one document of every length first.
    items.sort(key=lambda item: item[1])
    for item_idx, (length_idx, size) in enumerate(items):
        weight = size * lengths[length_idx]
        new_totals = weight + np.flatnonzero(reachable[:-weight] & ~reachable[weight:])
        reachable[new_totals], backpointers[new_totals] = True, item_idx
        if reachable[budget]:
            break

    totals = np.flatnonzero(reachable)
    remaining = totals[np.abs(totals - budget).argmin()]
    selected = np.zeros_like(counts)
    while remaining:
        length_idx, size = items[backpointers[remaining]]
        selected[length_idx] += size
        remaining -= size * lengths[length_idx]
    return selected
