"""Bin completion (Korf, 2003) over a histogram of lengths.

The search uses only the item count for each length, so its size depends on the bin capacity rather
than the corpus size. A plan is a list of bin patterns, each with the number of bins that use it.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np

BinPattern = tuple[int, ...]
PackingPlan = list[tuple[BinPattern, int]]

MAX_SEARCH_STEPS = 5_000_000

# Up to this many items, direct enumeration is faster than computing all reachable subset sums.
_FEW_PIECES = 2


def plan_bins(
    histogram: Mapping[int, int], capacity: int, steps: int = MAX_SEARCH_STEPS
) -> PackingPlan:
    """Pack items of length 1 to ``capacity`` into the fewest bins found within a search budget of ``steps``.

    The plan always includes every item and never uses more bins than best-fit decreasing. It is
    optimal if the search completes within the budget.
    """
    return _BranchAndBoundSearch(
        [histogram.get(length, 0) for length in range(capacity + 1)], steps
    ).run()


def count_bins(plan: PackingPlan) -> int:
    """Count the bins that a plan uses."""
    return sum(n_bins for _, n_bins in plan)


def best_fit_decreasing(counts: list[int]) -> PackingPlan:
    """Place each item, longest first, in the fullest bin it fits in; ``counts[n]`` items have length n."""
    capacity = len(counts) - 1
    bins_by_free_space: list[tuple[int, BinPattern, int]] = [
        (capacity, (), sum(counts))
    ]
    for length in range(capacity, 0, -1):
        remaining = counts[length]
        while remaining:
            free_space, pattern, n_bins = bins_by_free_space.pop(
                bisect_left(bins_by_free_space, (length,))
            )
            per_bin = min(free_space // length, remaining)
            bins_used = min(n_bins, remaining // per_bin)
            insort(
                bins_by_free_space,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    bins_used,
                ),
            )
            if bins_used < n_bins:
                insort(bins_by_free_space, (free_space, pattern, n_bins - bins_used))
            remaining -= bins_used * per_bin
    return [(pattern, n_bins) for _, pattern, n_bins in bins_by_free_space if pattern]


def waste_lower_bound(counts: list[int]) -> int:
    """Return a lower bound on waste: the space that shorter items cannot fill next to items longer than half a bin."""
    item_counts = np.array(counts)
    gap_sizes = np.arange(len(counts) // 2)
    return int(
        np.cumsum(gap_sizes * (item_counts[::-1] - item_counts)[gap_sizes]).max()
    )


class _SearchBudgetExceeded(Exception):
    """Raised when the search exceeds its step budget."""


class _BranchAndBoundSearch:
    """Depth-first branch and bound; each node completes the bin containing the longest remaining item."""

    def __init__(self, counts: list[int], steps: int):
        self.counts = counts
        self.capacity = len(counts) - 1
        self.steps = steps
        self.total = sum(length * count for length, count in enumerate(counts))
        self.incumbent = best_fit_decreasing(counts)
        self.incumbent_bins = count_bins(self.incumbent)
        self.path: PackingPlan = []
        self.waste = 0

    def run(self) -> PackingPlan:
        stack = [self._branches()]
        min_bins = -(-(self.total + waste_lower_bound(self.counts)) // self.capacity)
        max_depth = 0
        try:
            while stack and self.incumbent_bins > min_bins:
                if branch := next(stack[-1], None):
                    self.path.append(branch)
                    self._take(*branch)
                    stack.append(self._branches())
                    continue
                if len(self.path) > max_depth or not any(self.counts):
                    max_depth = max(max_depth, len(self.path))
                    self._spend(self.capacity)
                    self._finish_by_best_fit()
                stack.pop()
                if self.path:
                    pattern, n_bins = self.path.pop()
                    self._take(pattern, -n_bins)
        except _SearchBudgetExceeded:
            self._finish_by_best_fit()
        return self.incumbent

    def _finish_by_best_fit(self) -> None:
        plan = self.path + best_fit_decreasing(self.counts)
        if count_bins(plan) < self.incumbent_bins:
            self.incumbent, self.incumbent_bins = plan, count_bins(plan)

    def _take(self, pattern: BinPattern, n_bins: int) -> None:
        for length in pattern:
            self.counts[length] -= n_bins
        self.waste += (self.capacity - sum(pattern)) * n_bins

    def _spare_room(self) -> int:
        """Return the additional waste allowed in a plan that uses one bin fewer than the incumbent."""
        return (self.incumbent_bins - 1) * self.capacity - self.total - self.waste

    def _spend(self, steps: int) -> None:
        self.steps -= steps
        if self.steps < 0:
            raise _SearchBudgetExceeded

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield each pattern for as many bins as the remaining items allow, then for one bin as a fallback."""
        self._spend(self.capacity // 16 + 1)
        min_waste = waste_lower_bound(self.counts)
        if not any(self.counts) or min_waste > self._spare_room():
            return
        for pattern in self._fillings(min_waste):
            max_bins = min(
                self.counts[length] // copies
                for length, copies in Counter(pattern).items()
            )
            yield pattern, max_bins
            if max_bins > 1:
                yield pattern, 1

    def _fillings(self, min_waste: int) -> Iterator[BinPattern]:
        """Yield the undominated patterns containing the longest item, ordered by least waste, then fewest items."""
        longest = next(
            length for length in range(self.capacity, 0, -1) if self.counts[length]
        )
        free_space = self.capacity - longest
        if free_space and self._is_left(free_space, (longest,)):
            yield longest, free_space
            return
        shortest = next(length for length, count in enumerate(self.counts) if count)
        reachable = cache(lambda: self._reachable_sums(longest, free_space))
        for total in range(free_space, -1, -1):
            for n_items in range(-(-total // longest), total // shortest + 1):
                self._spend(1)
                if n_items > _FEW_PIECES and not reachable() >> total & 1:
                    break
                for pattern in self._extensions((longest,), total, n_items, shortest):
                    if max(free_space - total, min_waste) > self._spare_room():
                        return
                    if self._is_undominated(pattern):
                        yield pattern

    def _is_left(self, length: int, pattern: BinPattern) -> bool:
        return self.counts[length] > pattern.count(length)

    def _reachable_sums(self, longest: int, free_space: int) -> int:
        """Return a bitset in which bit n is set if a subset of the items, excluding the longest one, sums to n."""
        self._spend(min(longest, free_space))
        reachable, mask = 1, (2 << free_space) - 1
        for length in range(1, min(longest, free_space) + 1):
            remaining = min(
                self.counts[length] - (length == longest), free_space // length
            )
            step = 1
            while remaining > 0:
                reachable |= (reachable << length * min(step, remaining)) & mask
                remaining, step = remaining - step, step * 2
        return reachable

    def _extensions(
        self, pattern: BinPattern, total: int, n_items: int, shortest: int
    ) -> Iterator[BinPattern]:
        """Add ``n_items`` items that sum to ``total``, trying balanced lengths first to save short items for last."""
        if not n_items:
            yield pattern
            return
        longest = pattern[-1] if len(pattern) == 1 else pattern[-1] - 1
        for length in range(
            -(-total // n_items), min(longest, total - (n_items - 1) * shortest) + 1
        ):
            self._spend(1)
            if available := self.counts[length] - (length == pattern[0]):
                min_copies = max(total - n_items * (length - 1), 1)
                for copies in range(min_copies, min(available, n_items) + 1):
                    residual = total - copies * length
                    n_remaining = n_items - copies
                    if residual >= n_remaining * shortest:
                        self._spend(1)
                        yield from self._extensions(
                            pattern + (length,) * copies,
                            residual,
                            n_remaining,
                            shortest,
                        )

    def _is_undominated(self, pattern: BinPattern) -> bool:
        """Return True if no unpacked item could be added, or could replace items whose total length is no greater."""
        slack = self.capacity - sum(pattern)
        lengths, subset_sums = set(), set()
        for length in pattern[1:]:
            subset_sums |= {total + length for total in lengths | subset_sums}
            lengths.add(length)
        self._spend((len(lengths) + len(subset_sums) + 1) * (slack + 1))
        dominating = {
            total + extra
            for total in {0} | lengths | subset_sums
            for extra in range(1, slack + 1)
        } | subset_sums
        return not any(self._is_left(length, pattern) for length in dominating)
