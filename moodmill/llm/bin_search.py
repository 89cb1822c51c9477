"""Bin packing for a single shard: best-fit decreasing, followed by exchange-based local search.

An exchange swaps up to two items from one underfull bin for up to two from another, or moves them
in one direction only. It is accepted if it increases the sum of squared bin loads. This objective
favours uneven loads, so free space concentrates in a few bins until they are empty.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from itertools import combinations

import numpy as np

Group = tuple[int, ...]


def bin_count_lower_bound(lengths: list[int], capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``."""
    return max(
        math.ceil(sum(lengths) / capacity),
        sum(2 * length > capacity for length in lengths),
    )


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Place each item, longest first, in the tightest bin it fits. Return the lengths per bin."""
    bins, open_bins = [], []
    for length in sorted(lengths, reverse=True):
        best_fit = bisect_left(open_bins, (length,))
        if best_fit == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(best_fit)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def _groups_by_total(items: list[int]) -> dict[int, Group]:
    """Map each total length achievable with one or two of a bin's items to one such group."""
    distinct = sorted(set(items))
    same_pairs = [(length, length) for length in distinct if items.count(length) > 1]
    return {
        sum(group): group
        for group in [*combinations(distinct, 2), *same_pairs, *zip(distinct)]
    }


class _ExchangeIndex:
    """Index from a total length to the least-loaded bin that can donate items with that total."""

    def __init__(self, bins_by_load_desc: list[list[int]], capacity: int):
        self._stacks = defaultdict(list)
        self._donor_fills = np.full(capacity + 1, np.inf)
        for items in bins_by_load_desc:
            load = sum(items)
            for total, group in _groups_by_total(items).items():
                self._stacks[total].append((items, load, group))
                self._donor_fills[total] = load

    def _take(self, total: int) -> tuple[list[int], int, Group]:
        stack = self._stacks[total]
        self._donor_fills[total] = stack[-2][1] if len(stack) > 1 else np.inf
        return stack.pop()

    def best_exchange(
        self, receiver: list[int]
    ) -> tuple[list[int], Group, Group] | None:
        """Find the exchange for ``receiver`` that most increases the sum of squared loads.

        Return the donor bin and the receiver's incoming and outgoing items, or None if no exchange
        improves the objective.
        """
        load = sum(receiver)
        outgoing_groups = {0: (), **_groups_by_total(receiver)}
        load_deltas = np.arange(1, len(self._donor_fills) - load)
        totals = np.fromiter(outgoing_groups, int)[:, None] + load_deltas
        while True:
            gains = load_deltas * (load + load_deltas - self._donor_fills[totals])
            row, column = divmod(gains.argmax(), len(load_deltas))
            if gains[row, column] <= 0:
                return None
            donor, donor_load, incoming = self._take(totals[row, column])
            # An index entry is stale once an exchange has modified its bin.
            unchanged = sum(donor) == donor_load and all(
                donor.count(length) >= incoming.count(length) for length in incoming
            )
            if unchanged and donor is not receiver:
                return (
                    donor,
                    incoming,
                    outgoing_groups[totals[row, column] - load_deltas[column]],
                )


def _move_group(group: Group, source: list[int], target: list[int]) -> None:
    for length in group:
        source.remove(length)
        target.append(length)


def _run_exchange_pass(bins: list[list[int]], capacity: int) -> bool:
    """Apply each underfull bin's best exchange, fullest first. Return whether any bin changed."""
    underfull = sorted(
        (items for items in bins if sum(items) < capacity), key=sum, reverse=True
    )
    index = _ExchangeIndex(underfull, capacity)
    changed = False
    for receiver in underfull:
        if receiver and (exchange := index.best_exchange(receiver)):
            donor, incoming, outgoing = exchange
            _move_group(outgoing, receiver, donor)
            _move_group(incoming, donor, receiver)
            changed = True
    return changed


def improve_by_exchanges(bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Exchange items until the bin count reaches its lower bound or no improving exchange remains.

    The search terminates because every exchange increases the sum of squared loads, which is
    bounded.
    """
    lower_bound = bin_count_lower_bound(
        [length for items in bins for length in items], capacity
    )
    bins = [list(items) for items in bins]
    while len(bins) > lower_bound and _run_exchange_pass(bins, capacity):
        bins = [items for items in bins if items]
    return bins
