"""Best-fit decreasing bin packing, and lower bounds on the bin count from dual feasible functions."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from gridlume.runtime import pickle_module_by_value

pickle_module_by_value(__name__)

_STAIRCASE_STEPS = range(1, 21)


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, assigning items largest first to the fullest bin they fit in."""
    order = np.argsort(-sizes, kind="stable")
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    assignments, n_bins = [], 0
    for size in sizes[order].tolist():
        index = bisect_left(free_capacities, size)
        if index == len(free_capacities):
            free_capacity = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        else:
            free_capacity = free_capacities[index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[index]
        assignments.append(bin_id)
        if free_capacity > size:
            if not bins_by_free_capacity[free_capacity - size]:
                insort(free_capacities, free_capacity - size)
            bins_by_free_capacity[free_capacity - size].append(bin_id)
    bin_ids = np.empty(len(sizes), np.int64)
    bin_ids[order] = assignments
    return bin_ids


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins in any packing (Fekete and Schepers, 2001).

    A dual feasible function maps sizes so that any set of items that fits in a bin still fits, so the mapped total
    bounds the bin count. Two families are composed: threshold functions, which round items below a threshold to zero
    and their complements to a full bin, for every threshold; and staircase functions with 1 to 20 steps, or the
    identity. The arithmetic is exact.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    mappings = [(size, capacity)]
    for k in _STAIRCASE_STEPS:
        steps, remainder = np.divmod((k + 1) * size, capacity)
        mappings.append(
            (np.where(remainder == 0, k * size, steps * capacity), k * capacity)
        )

    thresholds = np.arange(capacity // 2 + 1)
    n_smaller = np.append(0, np.cumsum(counts))
    n_rounded_up = len(sizes) - n_smaller[capacity - thresholds + 1]
    lower_bound = 0
    for mapped_sizes, mapped_capacity in mappings:
        prefix_sums = np.append(0, np.cumsum(counts * mapped_sizes))
        totals = (
            n_rounded_up * mapped_capacity
            + prefix_sums[capacity - thresholds + 1]
            - prefix_sums[thresholds]
        )
        lower_bound = max(lower_bound, -(-int(totals.max()) // mapped_capacity))
    return lower_bound
