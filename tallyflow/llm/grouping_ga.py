"""Per-island operators of an island-model grouping genetic algorithm for bin packing.

See Falkenauer, "A hybrid grouping genetic algorithm for bin packing" (1996). A packing is an array
that maps each item to its bin index, and each gene is a whole bin.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

UNASSIGNED = -1
MUTATED_BINS = 6


@dataclass(frozen=True)
class Island:
    """An island's item ``lengths``, bin ``capacity`` and random number generator (``lots``)."""

    lengths: np.ndarray
    capacity: int
    lots: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item length in each bin."""
        return np.bincount(packing, self.lengths).astype(np.int64)

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus a fractional reward for concentrating free space in few bins."""
        fill_ratios = self.loads(packing) / self.capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2)) / 2

    def founder(self, disorder: float) -> np.ndarray:
        """Create an initial best-fit decreasing packing, sorting with relative noise ``disorder``."""
        return self.best_fit(np.full(len(self.lengths), UNASSIGNED), disorder)

    def best_fit(
        self, partial_packing: np.ndarray, disorder: float = 0.0
    ) -> np.ndarray:
        """Place each unassigned item, longest first, in the fullest bin that has room for it."""
        is_assigned = partial_packing != UNASSIGNED
        loads = np.bincount(
            partial_packing[is_assigned], self.lengths[is_assigned]
        ).astype(np.int64)
        packing = np.empty(len(partial_packing), np.int32)
        packing[is_assigned] = (np.cumsum(loads > 0) - 1)[partial_packing[is_assigned]]
        free_space = self.capacity - loads[loads > 0]
        num_bins = len(free_space)

        # Encode each bin's free space and index as one sort key, so binary search finds the best fit.
        base = len(partial_packing)
        open_bins = np.sort(
            (free_space * base + np.arange(num_bins))[free_space > 0]
        ).tolist()
        items = np.flatnonzero(~is_assigned)
        noisy_lengths = self.lengths[items] * (
            1 + disorder * self.lots.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        assigned_bins = []
        for scaled_length in (self.lengths[items].astype(np.int64) * base).tolist():
            position = bisect_left(open_bins, scaled_length)
            if position < len(open_bins):
                bin_key = open_bins.pop(position) - scaled_length
            else:
                bin_key = self.capacity * base + num_bins - scaled_length
                num_bins = num_bins + 1
            assigned_bins.append(bin_key % base)
            if bin_key >= base:
                insort(open_bins, bin_key)
        packing[items] = assigned_bins
        return packing

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject some of the donor's well-filled bins and repack the receiver bins they overlap."""
        loads = self.loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        num_injected = round(len(well_filled) ** self.lots.random())
        is_injected = np.isin(
            donor, self.lots.choice(well_filled, num_injected, replace=False)
        )
        child = np.where(np.isin(receiver, receiver[is_injected]), UNASSIGNED, receiver)
        child[is_injected] = receiver.max() + 1 + donor[is_injected]
        return self.best_fit(child)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Repack a few bins, half sampled in proportion to their free space and half uniformly."""
        free_space = self.capacity - self.loads(packing) + 1e-9
        underfilled_bins = self.lots.choice(
            len(free_space), MUTATED_BINS, p=free_space / free_space.sum()
        )
        removed_bins = np.append(
            underfilled_bins, self.lots.integers(len(free_space), size=MUTATED_BINS)
        )
        return self.best_fit(
            np.where(np.isin(packing, removed_bins), UNASSIGNED, packing), disorder=0.1
        )

    def evolve(
        self, population: list[np.ndarray], population_size: int, num_children: int
    ) -> list[np.ndarray]:
        """Run ``num_children`` steady-state steps, keeping the best packings in order of cost."""
        packings_by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(num_children):
            costs = sorted(packings_by_cost)
            receiver = packings_by_cost[
                costs[self.lots.integers(len(costs), size=2).min()]
            ]
            child = self.crossover(
                receiver, donor=packings_by_cost[costs[self.lots.integers(len(costs))]]
            )
            for packing in (child, self.mutate(child)):
                packings_by_cost[self.cost(packing)] = packing
            packings_by_cost = {
                cost: packings_by_cost[cost]
                for cost in sorted(packings_by_cost)[:population_size]
            }
        return [
            packings_by_cost[cost]
            for cost in sorted(packings_by_cost)[:population_size]
        ]
