"""Bin packing for one bounded pool: best-fit decreasing, then swaps between underfull bins."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's bin, assigning items longest first to the fullest bin they fit in."""
    bins = np.empty(len(lengths), np.int64)
    num_bins = 0
    # Bit n of the mask is set if some bin has exactly n units of free space.
    bins_by_gap, gap_mask = defaultdict(list), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fit_mask := gap_mask >> length:
            gap = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_gap[gap].pop()
            gap_mask ^= (not bins_by_gap[gap]) << gap
        else:
            gap = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item] = bin_id
        bins_by_gap[gap - length].append(bin_id)
        gap_mask |= 1 << (gap - length)
    return bins


class _SwapPass:
    """One local-search pass that applies the best swaps to each underfull bin, fullest first."""

    def __init__(self, lengths: np.ndarray, bins: np.ndarray, capacity: int) -> None:
        self.lengths = lengths
        self.bins = bins
        self.capacity = capacity
        self.fill = np.bincount(bins, lengths).astype(np.int64)

    def run(self) -> bool:
        """Update ``bins`` in place and return whether any item moved."""
        moved, exhausted = False, set()
        for bin_id in np.argsort(-self.fill, kind="stable").tolist():
            while 0 < self.fill[bin_id] < self.capacity:
                items = np.flatnonzero(self.bins == bin_id)
                items = items[np.argsort(self.lengths[items], kind="stable")]
                # Bins with identical item lengths have the same candidate swaps.
                signature = self.lengths[items].tobytes()
                if signature in exhausted or not self._exchange(bin_id, items):
                    exhausted.add(signature)
                    break
                moved = True
        return moved

    def _offers(self, items: np.ndarray) -> dict[int, tuple[int, ...]]:
        """Return subsets of zero to two length-sorted ``items``, keyed by total length."""
        lengths = self.lengths[items]
        in_first_two = np.arange(len(items)) - np.searchsorted(lengths, lengths) < 2
        length_by_item = dict(
            zip(items[in_first_two].tolist(), lengths[in_first_two].tolist())
        )
        subsets = (
            subset
            for size in (2, 1, 0)
            for subset in combinations(length_by_item, size)
        )
        return {sum(map(length_by_item.get, subset)): subset for subset in subsets}

    def _exchange(self, bin_id: int, items: np.ndarray) -> bool:
        """Swap up to two items for one in another bin if that raises the sum of squared fills."""
        bin_fill = self.fill[bin_id]
        other_fills = self.fill[self.bins]
        is_eligible = (self.bins != bin_id) & (other_fills < self.capacity)
        best_gain, best_swap = 0, None
        for outgoing_length, outgoing in self._offers(items).items():
            delta = self.lengths - outgoing_length
            fits = (delta <= self.capacity - bin_fill) & (
                other_fills - delta <= self.capacity
            )
            candidates = np.flatnonzero(fits & is_eligible)
            gains = delta[candidates] * (
                bin_fill + delta[candidates] - other_fills[candidates]
            )
            if gains.max(initial=0) > best_gain:
                best_gain = gains.max()
                best_swap = (outgoing_length, outgoing, candidates[gains.argmax()])
        if best_swap:
            outgoing_length, outgoing, incoming = best_swap
            other_bin = self.bins[incoming]
            self.bins[list(outgoing)], self.bins[incoming] = other_bin, bin_id
            self.fill[bin_id] += self.lengths[incoming] - outgoing_length
            self.fill[other_bin] -= self.lengths[incoming] - outgoing_length
        return bool(best_swap)


def improve_by_swaps(
    lengths: np.ndarray, bins: np.ndarray, capacity: int
) -> np.ndarray:
    """Improve a packing with moves and one-for-one or two-for-one swaps between underfull bins.

    Each step increases the sum of squared fills, which concentrates free space in the emptiest
    bins until they can be dropped. The search stops when no improving step remains or the bin
    count reaches the lower bound given by the total length.
    """
    bins = bins.copy()
    min_bins = math.ceil(lengths.sum() / capacity)
    while np.count_nonzero(fill := np.bincount(bins, lengths)) > min_bins:
        movable_items = np.flatnonzero(fill[bins] < capacity)
        swap_pass = _SwapPass(lengths[movable_items], bins[movable_items], capacity)
        if not swap_pass.run():
            break
        bins[movable_items] = swap_pass.bins
    return bins


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin, numbered consecutively from 0, and its offset within that bin."""
    improved = improve_by_swaps(
        lengths, best_fit_decreasing(lengths, capacity), capacity
    )
    bins = np.unique(improved, return_inverse=True)[1]
    order = np.argsort(bins, kind="stable")
    prefix_sums = np.cumsum(lengths[order]) - lengths[order]
    offsets = np.empty_like(lengths)
    offsets[order] = (
        prefix_sums - prefix_sums[np.searchsorted(bins[order], bins[order])]
    )
    return bins, offsets
