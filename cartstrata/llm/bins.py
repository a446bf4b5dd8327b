"""Bin packing for one group of items: best fit, then local search by exchanges."""

import random
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np

ItemSubset = tuple[int, ...]


def assign_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset. Equal-sized items are placed in input order."""
    placements = []
    for bin_index, items in enumerate(minimize_bins(sizes.tolist(), capacity)):
        offset = 0
        for size in items:
            placements.append((size, bin_index, offset))
            offset += size
    assignments = np.empty((len(sizes), 3), np.int64)
    assignments[np.argsort(sizes, kind="stable")] = np.reshape(
        sorted(placements), (-1, 3)
    )
    return assignments[:, 1], assignments[:, 2]


def minimize_bins(sizes: list[int], capacity: int) -> list[list[int]]:
    """Pack items into as few bins as best fit and local search can find.

    Starts from best-fit decreasing and retries in shuffled order unless the lower bound is reached.
    Best-fit decreasing tends to use up the small items that later exchanges would need.
    """
    sizes = sorted(sizes, reverse=True)
    bins = improve_packing(pack_best_fit(sizes, capacity), capacity)
    if len(bins) * capacity - sum(sizes) < capacity:
        return bins
    random.Random(0).shuffle(sizes)
    return min(bins, improve_packing(pack_best_fit(sizes, capacity), capacity), key=len)


def pack_best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Put each item in turn into the fullest bin that has room for it."""
    bins, bins_by_free_space = [], defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    for size in sizes:
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            free_space_mask ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, items = capacity, []
            bins.append(items)
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_mask |= 1 << free_space - size
    return bins


def improve_packing(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange items between underfull bins and drop any bins that become empty.

    A bin takes an item from a less full one, or swaps one for one, one for two or two for one,
    always increasing its own load. Each exchange raises the sum of squared loads, which guarantees
    termination and concentrates free space in the emptiest bins. The search stops early once the
    bin count reaches its lower bound.
    """
    full_bins, changed = [], True
    while True:
        full_bins += [items for items in bins if sum(items) == capacity]
        bins = [items for items in bins if items and sum(items) < capacity]
        if not changed or len(bins) * capacity - sum(map(sum, bins)) < capacity:
            return full_bins + bins
        bins.sort(key=sum, reverse=True)
        changed = _run_exchange_pass(bins, capacity)


def _run_exchange_pass(bins: list[list[int]], capacity: int) -> bool:
    """Fill each bin from later bins and return whether any items moved.

    ``bins`` must be sorted by descending load.
    """
    candidates, changed = _ExchangeCandidates(), False
    for bin_index, items in enumerate(bins):
        candidates.add(bin_index, items)
    for bin_index, items in enumerate(bins):
        candidates.remove(bin_index, items)
        while items and (
            exchange := candidates.best_exchange(items, capacity - sum(items))
        ):
            outgoing, donor, incoming = exchange
            if sum(items) + sum(incoming) - sum(outgoing) <= sum(bins[donor]):
                break
            candidates.remove(donor, bins[donor])
            _move_items(outgoing, items, bins[donor])
            _move_items(incoming, bins[donor], items)
            candidates.add(donor, bins[donor])
            changed = True
    return changed


class _ExchangeCandidates:
    """Index of the item subsets available for exchange, keyed by item count and total size."""

    def __init__(self):
        self._holders: dict[tuple[int, int], dict[int, ItemSubset]] = defaultdict(dict)
        self._totals = {
            1: 0,
            2: 0,
        }  # Per item count, bit t is set while some subset sums to t.

    def add(self, bin_index: int, items: list[int]) -> None:
        for (count, total), subset in _enumerate_subsets(items).items():
            self._holders[count, total][bin_index] = subset
            self._totals[count] |= 1 << total

    def remove(self, bin_index: int, items: list[int]) -> None:
        for count, total in _enumerate_subsets(items):
            subsets_by_bin = self._holders[count, total]
            del subsets_by_bin[bin_index]
            self._totals[count] ^= (not subsets_by_bin) << total

    def best_exchange(
        self, items: list[int], free_space: int
    ) -> tuple[ItemSubset, int, ItemSubset] | None:
        """Find the exchange that fills the most of ``free_space``.

        Returns (outgoing items, donor bin index, incoming items), or None if no exchange helps.
        """
        best_gain, best = 0, None
        for outgoing in ((), *_enumerate_subsets(items).values()):
            for count in (1, 2) if len(outgoing) == 1 else (1,):
                gain = (
                    self._totals[count] >> sum(outgoing) + 1 & (1 << free_space) - 1
                ).bit_length()
                if gain > best_gain:
                    best_gain = gain
                    best = (outgoing, self._holders[count, sum(outgoing) + gain])
        if best is None:
            return None
        outgoing, subsets_by_bin = best
        emptiest_bin = max(subsets_by_bin)
        return outgoing, emptiest_bin, subsets_by_bin[emptiest_bin]


def _enumerate_subsets(items: list[int]) -> dict[tuple[int, int], ItemSubset]:
    """Return a one- or two-item subset of ``items`` for each possible (count, total size)."""
    sizes = sorted(set(items))
    subsets = {(1, size): (size,) for size in sizes}
    for first, second in combinations_with_replacement(sizes, 2):
        if first != second or items.count(first) > 1:
            subsets[2, first + second] = (first, second)
    return subsets


def _move_items(subset: ItemSubset, source: list[int], target: list[int]) -> None:
    for size in subset:
        source.remove(size)
        target.append(size)
