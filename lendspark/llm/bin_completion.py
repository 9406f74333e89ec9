"""Bin packing by bin completion (Korf, 2002 and 2003) for a bounded pool of item lengths.

The branch-and-bound search fills one bin at a time, starting from the largest remaining item. It
branches only on undominated completions, and prunes a branch once its waste rules out improving on
the best solution so far. Best-fit decreasing provides the initial solution.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

Bin = Sequence[int]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(best_fit_index)
        bins[bin_index].append(length)
        insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Compute a bin count lower bound from total length plus unavoidable waste in large-item bins."""
    sorted_lengths = sorted(lengths)
    waste = carryover = start = 0
    for large_item in reversed(
        sorted_lengths[bisect_right(sorted_lengths, capacity // 2) :]
    ):
        free_space = capacity - large_item
        end = bisect_right(sorted_lengths, free_space)
        carryover += sum(sorted_lengths[start:end]) - free_space
        waste = waste + max(-carryover, 0)
        carryover = max(carryover, 0)
        start = end
    return -(-(sum(sorted_lengths) + waste) // capacity)


def pack_by_bin_completion(
    lengths: Sequence[int], capacity: int, steps: int
) -> list[Bin]:
    """Pack lengths from 1 to `capacity`, optimally unless the `steps` budget is exhausted.

    The result always contains every length and never uses more bins than best-fit decreasing.
    """
    best_bins = best_fit_decreasing(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    total_length = sum(lengths)
    state = _SearchState(lengths, capacity, steps)
    current_bins: list[Bin] = []
    stack = [(state.fillings(), 0)]
    while stack and len(best_bins) > lower_bound:
        completions, parent_waste = stack[-1]
        if len(current_bins) == len(stack):
            state.put_back(current_bins.pop())
        completion = next(completions, None)
        if state.steps <= 0:
            remaining_bins = best_fit_decreasing(state.counts.elements(), capacity)
            return min(best_bins, current_bins + remaining_bins, key=len)
        # Completions are ordered by waste, so prune the branch at the first one over the limit.
        max_waste = (len(best_bins) - 1) * capacity - total_length
        if (
            completion is None
            or (waste := parent_waste + capacity - sum(completion)) > max_waste
        ):
            stack.pop()
            continue
        state.take(completion)
        current_bins.append(completion)
        if state.sizes:
            stack.append((state.fillings(), waste))
        else:
            best_bins = list(current_bins)
    return best_bins


class _SearchState:
    """Tracks the unpacked items and the remaining search step budget."""

    def __init__(self, lengths: Iterable[int], capacity: int, steps: int):
        self.counts = Counter(lengths)
        self.sizes = sorted(self.counts)
        self.capacity = capacity
        self.steps = steps

    def take(self, items: Bin) -> None:
        for size in items:
            self.counts[size] -= 1
            if not self.counts[size]:
                del self.sizes[bisect_left(self.sizes, size)]

    def put_back(self, items: Bin) -> None:
        for size in items:
            if not self.counts[size]:
                insort(self.sizes, size)
            self.counts[size] += 1

    def fillings(self) -> Iterator[Bin]:
        """Yield the undominated bin completions containing the largest item, fullest first.

        Ties favor fewer and more evenly sized items, which saves small items for the gaps left at
        the end. The unpacked items must be restored before this generator is resumed.
        """
        largest = self.sizes[-1]
        free_space = self.capacity - largest
        subset_sums = self._totals(free_space)
        while subset_sums and self.steps > 0:
            total = subset_sums.bit_length() - 1
            subset_sums ^= 1 << total
            for count in range(-(-total // largest), total // self.sizes[0] + 1):
                for completion in self._additions(largest, total, count):
                    if not self._dominated(completion, free_space - total):
                        yield completion
                        if count == 1 and total == free_space:
                            return

    def _totals(self, free_space: int) -> int:
        """Return a bitset of the subset sums up to `free_space`, excluding the largest item."""
        subset_sums, mask = 1, (2 << free_space) - 1
        for size in self.sizes:
            if subset_sums >> size == mask >> size:
                break
            for _ in range(
                min(self.counts[size] - (size == self.sizes[-1]), free_space // size)
            ):
                subset_sums |= (subset_sums << size) & mask
        return subset_sums

    def _additions(self, largest: int, total: int, count: int) -> Iterator[Bin]:
        """Yield bins of `largest` plus `count` items summing to `total`, each sorted descending."""
        stack = [((largest,), total, 0)]
        while stack and self.steps > 0:
            self.steps -= 1
            items, remaining, min_size = stack.pop()
            open_slots = count + 1 - len(items)
            if not open_slots:
                yield items
                continue
            index = bisect_left(self.sizes, max(-(-remaining // open_slots), min_size))
            max_size = min(items[-1], remaining - (open_slots - 1) * self.sizes[0])
            if index < len(self.sizes) and (size := self.sizes[index]) <= max_size:
                stack.append((items, remaining, size + 1))
                if self.counts[size] > items.count(size):
                    stack.append(((*items, size), remaining - size, 0))

    def _dominated(self, completion: Bin, slack: int) -> bool:
        """Check whether an excluded item could be added, or replace a smaller item or several."""
        item_sizes, multi_item_sums = set(), set()
        for size in completion[1:]:
            multi_item_sums |= {total + size for total in item_sizes | multi_item_sums}
            item_sizes.add(size)
        size_ranges = [(total + 1, total + slack) for total in item_sizes | {0}]
        size_ranges += [(total, total + slack) for total in multi_item_sums]
        return any(
            self.counts[size] > completion.count(size)
            for low, high in size_ranges
            for size in self.sizes[
                bisect_left(self.sizes, low) : bisect_right(self.sizes, high)
            ]
        )
