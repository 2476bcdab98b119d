"""Bin completion (Korf, "An Improved Algorithm for Optimal Bin Packing", 2003) on a histogram.

Items of equal length are interchangeable, so the input is a count per length and the solution is a
bin count per *pattern*. The problem size depends on the bin capacity, not on the number of items.
"""

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np

BinPattern = tuple[int, ...]
PackingPlan = Counter[BinPattern]

SEARCH_STEPS = 2_000_000


def plan_bins(counts: np.ndarray, steps: int = SEARCH_STEPS) -> PackingPlan:
    """Pack ``counts[length]`` items of each length into as few bins as the search can find.

    The bin capacity is the last index of the histogram. The search starts from a best-fit plan and
    only accepts improvements. It stops when the plan is proven optimal or the ``steps`` budget is
    exhausted; every item is packed in either case.
    """
    return _BinCompletionSearch(counts, steps).improve(best_fit(counts))


def best_fit(counts: np.ndarray) -> PackingPlan:
    """Pack by best-fit decreasing: put each item, longest first, in the fullest bin it fits."""
    capacity = len(counts) - 1
    bins: dict[int, list[tuple[BinPattern, int]]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_bins(pattern: BinPattern, n_bins: int) -> None:
        free_space = capacity - sum(pattern)
        bins[free_space].append((pattern, n_bins))
        bisect.insort(free_spaces, free_space)

    add_bins((), int(counts.sum()))
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space = free_spaces.pop(bisect.bisect_left(free_spaces, length))
            pattern, n_bins = bins[free_space].pop()
            items_per_bin = min(free_space // length, remaining)
            bins_used = min(n_bins, remaining // items_per_bin)
            if bins_used < n_bins:
                add_bins(pattern, n_bins - bins_used)
            add_bins(pattern + (length,) * items_per_bin, bins_used)
            remaining -= items_per_bin * bins_used
    return _as_plan(entry for entries in bins.values() for entry in entries if entry[0])


def bin_count_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count from total item length plus unavoidable waste."""
    capacity = len(counts) - 1
    free_spaces = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        free_spaces * (counts[capacity - free_spaces] - counts[free_spaces])
    ).max()
    return -int((-counts @ np.arange(capacity + 1) - waste) // capacity)


def is_dominated(completion: BinPattern, waste: int, available_mask: int) -> bool:
    """Check whether an unused item could be added, or replace part of the completion, and fit.

    A dominated completion can never beat the one containing that item. ``available_mask`` has a
    bit set for each length that is still available.
    """
    single_sums, multi_sums = 0, 0
    for length in completion:
        multi_sums |= (multi_sums | single_sums) << length
        single_sums |= 1 << length
    replacements = (multi_sums | single_sums | 1) << 1 if waste else 0
    covered = 1
    while step := max(min(covered, waste - covered), 0):
        replacements = replacements | replacements << step
        covered = covered + step
    return bool((replacements | multi_sums) & available_mask)


def _as_plan(entries: Iterable[tuple[BinPattern, int]]) -> PackingPlan:
    plan = PackingPlan()
    for pattern, n_bins in entries:
        plan[pattern] += n_bins
    return plan


class _BinCompletionSearch:
    """Depth-first branch and bound. Each node completes the bin of the longest remaining item."""

    _STEPS_PER_NODE = 50
    _CHOICES_COMPARED = 64

    def __init__(self, counts: np.ndarray, steps: int):
        self._counts = counts.copy()
        self._capacity = len(counts) - 1
        self._steps = steps
        self._used = self._best = 0

    def improve(self, incumbent: PackingPlan) -> PackingPlan:
        self._best, lower_bound = incumbent.total(), bin_count_lower_bound(self._counts)
        path: list[tuple[BinPattern, int]] = []
        branches = [self._branches()]
        while branches and self._best > lower_bound and self._steps > 0:
            if len(path) == len(branches):
                pattern, n_bins = path.pop()
                self._take(pattern, -n_bins)
            if (branch := next(branches[-1], None)) is None:
                branches.pop()
                continue
            self._steps -= self._STEPS_PER_NODE
            self._take(*branch)
            path.append(branch)
            min_remaining_bins = bin_count_lower_bound(self._counts)
            if self._used + min_remaining_bins >= self._best:
                continue
            if min_remaining_bins:
                branches.append(self._branches())
            else:
                self._best, incumbent = self._used, _as_plan(path)
        return incumbent

    def _take(self, pattern: BinPattern, n_bins: int) -> None:
        self._used += n_bins
        for length in pattern:
            self._counts[length] -= n_bins

    def _branches(self) -> Iterator[tuple[BinPattern, int]]:
        """Yield each undominated pattern containing the longest item, least waste first.

        Each pattern is tried first with the maximum number of bins, which makes the search depth
        independent of the item count, and then with one bin, which keeps the search complete.
        """
        counts = self._counts
        longest = int(np.flatnonzero(counts)[-1])
        free_space = self._capacity - longest
        candidate_lengths = np.flatnonzero(counts[: free_space + 1]).tolist()
        supply = {
            length: int(counts[length]) - (length == longest)
            for length in candidate_lengths
        }
        supply = {length: count for length, count in supply.items() if count}
        if not supply or free_space in supply:
            # If an item fits exactly, or none fits at all, that pattern dominates all others.
            pattern = (longest, free_space) if supply else (longest,)
            yield pattern, self._most_bins(pattern)
            return

        total = int(counts @ np.arange(len(counts)))
        available_mask = sum(1 << n for n in supply)
        subset_sums = _SubsetSums(supply, free_space)
        self._steps -= len(supply)
        for waste in range(free_space + 1):
            for completion in self._plentiful_first(
                subset_sums.making(free_space - waste), supply
            ):
                allowed_waste = (self._best - 1 - self._used) * self._capacity - total
                if self._steps < 0 or waste > allowed_waste:
                    return
                exhausted = sum(
                    1 << n
                    for n, uses in Counter(completion).items()
                    if uses == supply[n]
                )
                if not is_dominated(completion, waste, available_mask & ~exhausted):
                    pattern = (longest, *completion)
                    for n_bins in sorted({self._most_bins(pattern), 1}, reverse=True):
                        yield pattern, n_bins

    def _plentiful_first(
        self, subsets: Iterator[BinPattern], supply: dict[int, int]
    ) -> Iterator[BinPattern]:
        """Sort each batch of subsets to prefer common lengths, saving rare ones for later bins."""
        while batch := list(islice(subsets, self._CHOICES_COMPARED)):
            self._steps -= sum(map(len, batch)) + len(batch)
            yield from sorted(
                batch, key=lambda subset: sum(1 / supply[n] for n in subset)
            )

    def _most_bins(self, pattern: BinPattern) -> int:
        return min(
            int(self._counts[length]) // uses
            for length, uses in Counter(pattern).items()
        )


class _SubsetSums:
    """Enumerates subsets of the available lengths with a given sum, pruning unreachable sums."""

    def __init__(self, supply: dict[int, int], max_sum: int):
        self._stock = supply
        self._lengths = sorted(supply)
        # Entry i is a bitset of the sums reachable with the i shortest lengths.
        self._reachable, mask = [1], (2 << max_sum) - 1
        for length in self._lengths:
            sums = self._reachable[-1]
            count = min(supply[length], max_sum // length)
            chunk = 1
            while chunk := min(chunk, count):
                sums = (sums | sums << chunk * length) & mask
                count = count - chunk
                chunk = 2 * chunk
            self._reachable.append(sums)

    def making(self, target: int) -> Iterator[BinPattern]:
        """Yield all subsets that sum to ``target``, starting with the two-item subsets."""
        for length in reversed(
            self._lengths[: bisect.bisect_right(self._lengths, target // 2)]
        ):
            if self._stock.get(target - length, 0) > (2 * length == target):
                yield target - length, length
        yield from (
            items
            for items in self._choices(target, len(self._lengths))
            if len(items) != 2
        )

    def _choices(self, target: int, n_lengths: int) -> Iterator[BinPattern]:
        if target == 0:
            yield ()
            return
        for i in reversed(
            range(bisect.bisect_right(self._lengths, target, hi=n_lengths))
        ):
            if not self._reachable[i + 1] >> target & 1:
                return
            length = self._lengths[i]
            for uses in range(min(self._stock[length], target // length), 0, -1):
                if self._reachable[i] >> (remainder := target - uses * length) & 1:
                    yield from (
                        (length,) * uses + tail for tail in self._choices(remainder, i)
                    )
