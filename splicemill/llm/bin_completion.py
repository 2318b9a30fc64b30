"""Solve bin packing for one pool of lengths by branch and bound.

The method is from Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). Sets of lengths
and of sums are stored as integer bitsets, where bit n is set if n is in the set.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Put each length, longest first, into the fullest bin that still has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_bits = 0
    for length in sorted(lengths, reverse=True):
        if feasible_bits := residual_bits >> length:
            residual = length + (feasible_bits & -feasible_bits).bit_length() - 1
            best_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_bits ^= 1 << residual
        else:
            residual, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_residual[residual - length].append(best_bin)
        residual_bits |= 1 << (residual - length)
    return bins


def pack_by_bin_completion(
    lengths: list[int], capacity: int, max_steps: int
) -> list[list[int]]:
    """Search for a packing with fewer bins than best-fit decreasing, completing one bin at a time.

    A branch is pruned once it wastes more capacity than a packing with one bin fewer could. The
    result is optimal if the search finishes within ``max_steps`` bin completions; otherwise it is
    the best packing found so far.
    """
    incumbent = best_fit_decreasing(lengths, capacity)
    total_length = sum(lengths)
    remaining = _RemainingItems(lengths, capacity, max_steps)
    stack: list[tuple[list[int], int]] = []
    waste = n_tried = 0
    while (max_waste := (len(incumbent) - 1) * capacity - total_length) >= 0:
        if not remaining.present or remaining.steps_left <= 0:
            greedy_bins = best_fit_decreasing(remaining.counts.elements(), capacity)
            incumbent = min(
                incumbent,
                [completion for completion, _ in stack] + greedy_bins,
                key=len,
            )
        if remaining.steps_left <= 0:
            break
        if completion := next(
            islice(remaining.fillings(max_waste - waste), n_tried, None), None
        ):
            remaining.change(completion, -1)
            stack.append((completion, n_tried + 1))
            waste = waste + capacity - sum(completion)
            n_tried = 0
        elif stack:
            completion, n_tried = stack.pop()
            remaining.change(completion, +1)
            waste -= capacity - sum(completion)
        else:
            break
    return incumbent


class _RemainingItems:
    """The multiset of lengths that have not been packed yet."""

    def __init__(self, lengths: list[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.counts = Counter(lengths)
        self.present = sum(1 << length for length in self.counts)

    def change(self, lengths: list[int], delta: int) -> None:
        for length in lengths:
            self.counts[length] += delta
            self.present |= 1 << length
            if not self.counts[length]:
                del self.counts[length]
                self.present ^= 1 << length

    def fillings(self, max_waste: int) -> Iterator[list[int]]:
        """Yield the undominated completions of the bin with the longest item, fullest first."""
        if max_waste < 0 or not self.present:
            return
        longest = self.present.bit_length() - 1
        residual = self.capacity - longest
        self.steps_left -= 1
        if residual == 0 or self._has([longest, residual]):
            yield [longest, residual] if residual else [longest]
            return
        # Try the most balanced pairs first, saving short items to fill gaps in later bins.
        for shorter in range(residual // 2, max(residual - longest, 1) - 1, -1):
            if shorter in self.counts and residual - shorter in self.counts:
                if self._has(completion := [longest, residual - shorter, shorter]):
                    yield completion

        available = {
            n: self.counts[n] - (n == longest)
            for n in sorted(self.counts)
            if n <= residual
        }
        candidates = [(length, count) for length, count in available.items() if count]
        subset_sums = _reachable_sums(candidates, residual)
        for waste in range(min(max_waste, residual) + 1):
            for subset in _enumerate_subsets(
                candidates, subset_sums, len(candidates), residual - waste
            ):
                self.steps_left -= 1
                already_yielded = waste == 0 and len(subset) == 2
                if not already_yielded and not self._dominated(longest, subset, waste):
                    yield [longest, *subset]
                if self.steps_left <= 0:
                    return

    def _has(self, lengths: list[int]) -> bool:
        return all(self.counts[length] >= lengths.count(length) for length in lengths)

    def _dominated(self, longest: int, subset: list[int], waste: int) -> bool:
        """Return whether an unused item could be added to the bin or replace items it dominates."""
        unused_bits = self.present
        for length, count in Counter([longest, *subset]).items():
            if count == self.counts[length]:
                unused_bits ^= 1 << length
        single_item_sums = multi_item_sums = 0
        for length in subset:
            multi_item_sums |= (single_item_sums | multi_item_sums) << length
            single_item_sums |= 1 << length
        all_sums = 1 | single_item_sums | multi_item_sums
        return bool(multi_item_sums & unused_bits) or any(
            all_sums << gain & unused_bits for gain in range(1, waste + 1)
        )


def _reachable_sums(candidates: list[tuple[int, int]], max_sum: int) -> list[int]:
    """Return, for each n, the bitset of subset sums up to ``max_sum`` of the first n candidates."""
    subset_sums, mask = [1], (2 << max_sum) - 1
    for length, count in candidates:
        reachable = subset_sums[-1]
        for _ in range(min(count, max_sum // length)):
            reachable |= reachable << length & mask
        subset_sums.append(reachable)
    return subset_sums


def _enumerate_subsets(
    candidates: list[tuple[int, int]],
    subset_sums: list[int],
    n_candidates: int,
    target: int,
) -> Iterator[list[int]]:
    """Yield subsets of the first ``n_candidates`` that sum to ``target``, longest items first."""
    if target == 0:
        yield []
        return
    while subset_sums[n_candidates] >> target & 1:
        n_candidates -= 1
        length, count = candidates[n_candidates]
        for n_copies in range(min(count, target // length), 0, -1):
            for rest in _enumerate_subsets(
                candidates, subset_sums, n_candidates, target - n_copies * length
            ):
                yield [length] * n_copies + rest
