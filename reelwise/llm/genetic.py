"""A single island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A packing is an array that maps each item to a bin, numbered contiguously from 0. Genes are whole
bins: crossover and mutation inject or remove bins, then a swap-based local search refines the child.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np

from reelwise.llm.ragged import LOW_32

_UNPLACED = -1
_MAX_INJECTED_BINS = 8
_MAX_DISSOLVED_BINS = 4
_SWAP_PARTNERS = 160

# Relative noise on item lengths, used to vary the item order for part of the initial population.
_INITIAL_POPULATION_NOISE = 0.15


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of a fixed ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, seed: Sequence[int]):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self._random = np.random.default_rng(seed)
        self._fewest_possible = lower_bound(self.lengths, capacity)

    def founders(self, size: int) -> list[np.ndarray]:
        """Build the initial population, stopping early if a packing is optimal.

        Starts with best-fit decreasing, then alternates exact-fill and randomized best fit.
        """
        population = [self._blurred_best_fit(0.0)]
        while len(population) < size and not self._is_optimal(population[-1]):
            if len(population) % 2:
                population.append(self._exact_fills())
            else:
                population.append(self._blurred_best_fit(_INITIAL_POPULATION_NOISE))
        return population

    def evolve(
        self, population: list[np.ndarray], size: int, children: int
    ) -> list[np.ndarray]:
        """Generate up to ``children`` offspring and return the top ``size`` packings, best first."""
        by_cost = {cost(self.lengths, packing): packing for packing in population}
        for _ in range(children):
            by_cost = {key: by_cost[key] for key in sorted(by_cost)[:size]}
            ranked = list(by_cost.values())
            if self._is_optimal(ranked[0]):
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(ranked), size=3)
            child = self.crossover(ranked[min(rank_a, rank_b)], ranked[donor_rank])
            by_cost.setdefault(cost(self.lengths, child), child)
        return [by_cost[key] for key in sorted(by_cost)[:size]]

    def crossover(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting well-filled bins from ``donor`` into ``recipient``.

        Recipient bins that contain an injected item are removed, along with a few underfilled bins
        as a mutation. The displaced items are reinserted using best fit.
        """
        donor_loads = _bin_loads(self.lengths, donor)
        well_filled = self._random.permutation(
            np.flatnonzero(donor_loads >= np.median(donor_loads))
        )
        injected_bins = well_filled[: self._random.integers(_MAX_INJECTED_BINS) + 1]
        is_injected = np.isin(donor, injected_bins)

        slack = self.capacity - _bin_loads(self.lengths, recipient)
        is_removed = np.zeros(len(slack), bool)
        is_removed[recipient[is_injected]] = True
        removal_order = np.argsort(-slack * self._random.random(len(slack)))
        is_removed[removal_order[: self._random.integers(_MAX_DISSOLVED_BINS) + 1]] = (
            True
        )

        child = np.where(is_removed[recipient], _UNPLACED, recipient)
        child[is_injected] = len(slack) + donor[is_injected]
        self._swap_in(child)
        child = self._best_fit(child, self._displaced(child))
        self._gather_room(child)
        return child

    def _blurred_best_fit(self, noise: float) -> np.ndarray:
        noisy_lengths = self.lengths * self._random.normal(1, noise, len(self.lengths))
        empty_packing = np.full(len(self.lengths), _UNPLACED, np.int32)
        return self._best_fit(empty_packing, np.argsort(-noisy_lengths, kind="stable"))

    def _exact_fills(self) -> np.ndarray:
        """Start each bin with the longest remaining item and fill it exactly where possible."""
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        available = np.flatnonzero(counts)
        placed_lengths = []
        bins = [-1]
        slack = 0
        while len(available):
            is_new_bin = slack < available[0]
            length = (
                available[-1]
                if is_new_bin
                else self._towards_full(slack, available, counts)
            )
            slack = (self.capacity if is_new_bin else slack) - length
            placed_lengths.append(length)
            bins.append(bins[-1] + is_new_bin)
            counts[length] -= 1
            if not counts[length]:
                available = available[available != length]
        packing = np.empty(len(self.lengths), np.int32)
        packing[np.argsort(self.lengths, kind="stable")] = np.take(
            bins[1:], np.argsort(placed_lengths, kind="stable")
        )
        return packing

    def _towards_full(
        self, slack: int, available: np.ndarray, counts: np.ndarray
    ) -> int:
        """Pick a length that fills ``slack`` alone or in a pair, or else leaves space for two."""
        if counts[slack]:
            return slack
        feasible = available[: np.searchsorted(available, slack)]
        has_pair = counts[slack - feasible] > (2 * feasible == slack)
        candidates = feasible[
            has_pair if has_pair.any() else feasible + 3 * feasible[0] <= slack
        ]
        if not len(candidates):
            return feasible[-1]
        return candidates[-1 - self._random.integers(len(candidates) // 2 + 1)]

    def _is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max(initial=-1) < self._fewest_possible

    def _displaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _UNPLACED)
        return items[np.argsort(-self.lengths[items], kind="stable")]

    def _swap_in(self, packing: np.ndarray) -> None:
        """Swap displaced items with shorter placed items, which are easier to reinsert."""
        slack = self.capacity - _bin_loads(self.lengths, packing)
        candidates = self._some_beside_room(packing, slack)
        if not len(candidates):
            return
        bins = packing[candidates]
        lengths = self.lengths[candidates]
        for item in self._displaced(packing):
            gains = self.lengths[item] - lengths
            gains[gains > slack[bins]] = 0
            best = gains.argmax()
            if gains[best] > 0:
                slack[bins[best]] -= gains[best]
                packing[item], packing[candidates[best]] = bins[best], _UNPLACED
                candidates[best], lengths[best] = item, self.lengths[item]

    def _gather_room(self, packing: np.ndarray) -> None:
        """Swap groups of one or two items between bins to consolidate free space."""
        slack = self.capacity - _bin_loads(self.lengths, packing)
        items = self._some_beside_room(packing, slack)
        is_same_bin = packing[items[:-1]] == packing[items[1:]]
        pairs = np.column_stack([items[:-1], items[1:]])[is_same_bin]
        groups = np.vstack([np.column_stack([items, items]), pairs])
        lengths = np.append(self.lengths[items], self.lengths[pairs].sum(axis=1))
        bins = packing[groups[:, 0]]

        gains = lengths - lengths[:, None]
        new_slack = slack[bins, None] - gains
        improves = (
            (gains > 0)
            & (new_slack >= 0)
            & (new_slack < slack[bins])
            & (bins != bins[:, None])
        )
        rows, cols = np.nonzero(improves)
        best_swaps = np.argsort(new_slack[rows, cols], kind="stable")[:_SWAP_PARTNERS]
        changed_bins = set()
        for a, b in zip(
            rows[best_swaps].tolist(), cols[best_swaps].tolist(), strict=True
        ):
            if changed_bins.isdisjoint(bin_pair := (bins[a], bins[b])):
                packing[groups[b]], packing[groups[a]] = bin_pair
                changed_bins.update(bin_pair)

    def _some_beside_room(self, packing: np.ndarray, slack: np.ndarray) -> np.ndarray:
        """Sample items from non-full bins, grouped by bin and favouring bins with more slack."""
        items = self._random.permutation(
            np.flatnonzero((packing >= 0) & (slack[packing] > 0))
        )
        sort_keys = self._random.random(len(slack)) / np.sqrt(1 + slack)
        return items[
            np.argsort(sort_keys[packing[items]], kind="stable")[:_SWAP_PARTNERS]
        ]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each of ``items``, in order, to the fullest bin it fits in, or to a new bin."""
        loads = _bin_loads(self.lengths, packing)
        min_length = int(self.lengths[items].min(initial=self.capacity))
        usable_bins = np.flatnonzero(
            (loads > 0) & (loads + min_length <= self.capacity)
        )
        # Encode each open bin as one integer: slack in the high 32 bits, bin index in the low 32.
        open_bins = np.sort(
            (self.capacity - loads[usable_bins]) << 32 | usable_bins
        ).tolist()
        assigned_bins, num_bins = [], len(loads)
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, length << 32)
            if index < len(open_bins):
                target = open_bins.pop(index)
            else:
                target = self.capacity << 32 | num_bins
                num_bins = num_bins + 1
            assigned_bins.append(target & LOW_32)
            target -= length << 32
            if target >> 32 >= min_length:
                insort(open_bins, target)
        packing[items] = assigned_bins
        return (np.cumsum(np.bincount(packing) > 0, dtype=np.int32) - 1)[packing]


def cost(lengths: np.ndarray, packing: np.ndarray) -> tuple[int, float]:
    """Return (bin count, negative sum of squared loads); lower is better.

    Ties favour uneven loads, because a nearly empty bin is easier to eliminate.
    """
    loads = _bin_loads(lengths, packing)
    return len(loads), -float(np.square(loads, dtype=float).sum())


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the L2 lower bound on the number of bins (Martello and Toth, 1990).

    For each threshold up to half the capacity, shorter items are ignored, and an item that leaves
    less slack than the threshold counts as a whole bin.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.append(0, np.cumsum(sorted_lengths))
    thresholds = np.append(0, np.unique(sorted_lengths[2 * sorted_lengths <= capacity]))
    starts = np.searchsorted(sorted_lengths, thresholds)
    stops = np.searchsorted(sorted_lengths, capacity - thresholds, "right")
    bounds = (
        len(sorted_lengths)
        - stops
        - (prefix_sums[starts] - prefix_sums[stops]) // capacity
    )
    return int(max(bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity)))


def _bin_loads(lengths: np.ndarray, packing: np.ndarray) -> np.ndarray:
    return np.bincount(packing + 1, lengths, 1)[1:].astype(np.int64)
