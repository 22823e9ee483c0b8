"""Bin packing on a histogram of item sizes.

Bins with identical contents are stored as one *pattern* with a count, and each step processes
identical cases in bulk. Runtime and output size are therefore bounded by the bin capacity,
regardless of the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from itertools import chain, repeat

# Maps a bin's item sizes, in descending order, to the number of bins with that pattern.
Patterns = Counter[tuple[int, ...]]


def _max_pair_sum(sizes: list[int], limit: int) -> int:
    """Return the largest sum of two sizes within ``limit``. ``sizes`` must be sorted ascending."""
    low, high, best = 0, len(sizes) - 1, 0
    while low < high:
        if sizes[low] + sizes[high] > limit:
            high -= 1
        else:
            best = max(best, sizes[low] + sizes[high])
            low = low + 1
    return best


def _find_dominant_items(sizes: list[int], free_space: int) -> tuple[int, ...] | None:
    """Find a dominant set of at most two items that fits in ``free_space``, or return ``None``.

    ``sizes`` must be sorted ascending. Set A dominates set B if B can be partitioned into subsets
    that each fit within a distinct item of A. The two sets can then be swapped in any packing, so
    some optimal packing contains the dominant one.
    """
    sizes = sizes[: bisect_right(sizes, free_space)]
    if not sizes:
        return ()
    largest = sizes[-1]
    if largest == free_space or len(sizes) == 1 or sizes[0] + sizes[1] > free_space:
        return (largest,)
    if len(sizes) > 2 and sum(sizes[:3]) <= free_space:
        return None
    if _max_pair_sum(sizes, free_space) <= largest:
        return (largest,)
    num_feasible = bisect_right(sizes, free_space - largest, hi=len(sizes) - 1)
    next_sizes = sizes[num_feasible : num_feasible + 2]
    if num_feasible and (len(next_sizes) < 2 or sum(next_sizes) > free_space):
        return largest, sizes[num_feasible - 1]
    return None


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[Patterns, Counter[int]]:
    """Fix bins of up to three items from an optimal packing; return them and the remaining items.

    Applies the reduction from Martello and Toth, "Lower bounds and reduction procedures for the bin
    packing problem" (1990), until convergence. Removing items only eliminates alternatives, so a
    dominant pattern is applied as many times as the remaining item counts allow.
    """
    remaining = +Counter(counts)
    fixed_patterns = Patterns()

    def expand_sizes() -> list[int]:
        # Four copies per size suffice: dominance checks use at most one item and three others.
        return list(
            chain.from_iterable(
                repeat(size, min(remaining[size], 4)) for size in sorted(remaining)
            )
        )

    sizes, prev_num_patterns = expand_sizes(), None
    while prev_num_patterns != len(fixed_patterns):
        prev_num_patterns = len(fixed_patterns)
        for size in sorted(remaining, reverse=True):
            while remaining[size]:
                i = bisect_left(sizes, size)
                dominant_items = _find_dominant_items(
                    sizes[:i] + sizes[i + 1 :], capacity - size
                )
                if dominant_items is None:
                    break
                bin_items = Counter((size, *dominant_items))
                num_bins = min(remaining[item] // n for item, n in bin_items.items())
                fixed_patterns[
                    tuple(sorted(bin_items.elements(), reverse=True))
                ] += num_bins
                remaining.subtract(
                    {item: n * num_bins for item, n in bin_items.items()}
                )
                sizes = expand_sizes()
    return fixed_patterns, +remaining


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> Patterns:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    # Entries are (free_space, contents, num_bins), fullest first; the last holds the empty bins.
    bin_groups = [(capacity, (), sum(counts.values()))]
    for size, n in sorted(counts.items(), reverse=True):
        while n:
            free_space, contents, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (size,))
            )
            # The selected bin remains the best fit until no more items of this size fit.
            per_bin = min(free_space // size, n)
            filled = min(num_bins, n // per_bin)
            insort(
                bin_groups,
                (free_space - per_bin * size, contents + (size,) * per_bin, filled),
            )
            if filled < num_bins:
                insort(bin_groups, (free_space, contents, num_bins - filled))
            n -= per_bin * filled
    patterns = Patterns()
    for _, contents, num_bins in bin_groups:
        if contents:
            patterns[contents] += num_bins
    return patterns
