"""Bin packing on a histogram of sizes: Martello and Toth's reduction, then best fit decreasing.

Bins with identical contents are processed together, so the running time depends only on the bin
capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins, with contents run-length encoded as ``(size, count)``."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def pack_histogram(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items into bins, given the item count for each size from 1 to ``capacity``."""
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Given two bins that share an item, A dominates B if B's other items can be partitioned so that
    each subset fits in place of one of A's other items. A bin that dominates all others is fixed
    in the solution. Removing items only eliminates alternatives, so the same pattern is repeated
    as many times as the item counts allow.
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for size in remaining.sizes[::-1]:
            while remaining.counts[size] and (
                contents := _find_dominant_bin(remaining, size, capacity)
            ):
                runs = tuple(sorted(Counter(contents).items(), reverse=True))
                num_bins = min(
                    remaining.counts[item_size] // count for item_size, count in runs
                )
                remaining.change(contents, -num_bins)
                fixed_patterns.append(BinPattern(runs, num_bins))
                changed = True
    return fixed_patterns, {size: remaining.counts[size] for size in remaining.sizes}


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    by_free_space = [(capacity, BinPattern((), sum(histogram.values())))]
    for size in sorted(histogram, reverse=True):
        num_unpacked = histogram[size]
        while num_unpacked:
            free_space, (runs, num_bins) = by_free_space.pop(
                bisect_left(by_free_space, (size,))
            )
            # The chosen bin remains the best fit until no more items of this size fit in it.
            per_bin = min(free_space // size, num_unpacked)
            num_filled = min(num_bins, num_unpacked // per_bin)
            insort(
                by_free_space,
                (
                    free_space - per_bin * size,
                    BinPattern((*runs, (size, per_bin)), num_filled),
                ),
            )
            if num_filled < num_bins:
                insort(
                    by_free_space, (free_space, BinPattern(runs, num_bins - num_filled))
                )
            num_unpacked -= num_filled * per_bin
    return [pattern for _, pattern in by_free_space if pattern.runs]


class _RemainingItems:
    """A sorted multiset of the sizes of items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def change(self, sizes: Iterable[int], delta: int) -> None:
        for size in sizes:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += delta
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def largest(self, limit: int) -> int:
        """Return the largest size that is at most ``limit``, or 0 if there is none."""
        index = bisect_right(self.sizes, limit)
        return self.sizes[index - 1] if index else 0

    def can_fit(self, num_items: int, free_space: int, above: int = 0) -> bool:
        """Return whether ``num_items`` items larger than ``above`` can share ``free_space``."""
        smallest = list(islice(self._ascending(above, num_items), num_items))
        return len(smallest) == num_items and sum(smallest) <= free_space

    def fullest_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the pair that best fills ``free_space``; ties go to the largest size gap."""
        best: tuple[int, ...] = ()
        for smaller in self.sizes[: bisect_right(self.sizes, free_space // 2)]:
            larger = self.largest(free_space - smaller)
            if (
                larger > smaller or self.counts[smaller] > 1
            ) and larger + smaller > sum(best):
                best = (larger, smaller)
        return best

    def _ascending(self, above: int, max_count: int) -> Iterator[int]:
        start = bisect_right(self.sizes, above)
        for size in self.sizes[start : start + max_count]:
            yield from [size] * min(self.counts[size], max_count)


def _find_dominant_bin(
    remaining: _RemainingItems, size: int, capacity: int
) -> tuple[int, ...] | None:
    """Return the contents of a bin that dominates all others with an item of ``size``, or None."""
    remaining.change([size], -1)
    completion = _find_dominant_completion(remaining, capacity - size)
    remaining.change([size], 1)
    return None if completion is None else (size, *completion)


def _find_dominant_completion(
    remaining: _RemainingItems, free_space: int
) -> tuple[int, ...] | None:
    largest = remaining.largest(free_space)
    if not largest:
        return ()
    if largest == free_space:
        return (largest,)
    if remaining.can_fit(3, free_space):
        return None
    pair = remaining.fullest_pair(free_space)
    if sum(pair) <= largest:
        return (largest,)
    # In this case, every other feasible pair is element-wise no larger than this one.
    if pair[0] == largest and not remaining.can_fit(2, free_space, above=pair[1]):
        return pair
    return None
