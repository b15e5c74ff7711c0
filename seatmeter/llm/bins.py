"""Bin packing within a single task: best-fit decreasing, and a lower bound that can prove a packing optimal."""

from bisect import bisect_left, insort

import numpy as np

_MAX_STEPS = 20


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index. Items are placed largest first, each in the fullest bin that fits it."""
    bin_ids = np.empty(len(sizes), np.int64)
    num_bins = 0
    bins_by_residual: dict[int, list[int]] = {}
    residuals: list[int] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        best_fit_index = bisect_left(residuals, size)
        if best_fit_index == len(residuals):
            bin_id, residual = num_bins, capacity
            num_bins += 1
        else:
            residual = residuals[best_fit_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del bins_by_residual[residual], residuals[best_fit_index]
        bin_ids[item] = bin_id
        if new_residual := residual - size:
            if new_residual not in bins_by_residual:
                insort(residuals, new_residual)
            bins_by_residual.setdefault(new_residual, []).append(bin_id)
    return bin_ids


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function transforms sizes so that any items that fit in one bin still do, which makes the
    transformed volume a valid bound too. This takes the best bound over the staircase functions of Fekete and Schepers
    (2001), each combined with every threshold. A threshold drops items smaller than it and rounds items larger than
    ``capacity - threshold`` up to a full bin.
    """
    size_range = np.arange(capacity + 1)
    size_counts = np.bincount(sizes, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    full_bins = len(sizes) - np.cumsum(size_counts)[capacity - thresholds]
    # Each function is scaled to integer weights and paired with the weight of a full bin.
    functions = [(size_range, capacity)]
    for steps in range(1, _MAX_STEPS + 1):
        step, remainder = np.divmod(size_range * (steps + 1), capacity)
        functions.append(
            (
                np.where(remainder == 0, size_range * steps, step * capacity),
                steps * capacity,
            )
        )
    best_bound = 0
    for weights, bin_weight in functions:
        prefix_sums = np.append(0, np.cumsum(weights * size_counts))
        volume = (
            prefix_sums[capacity - thresholds + 1]
            - prefix_sums[thresholds]
            + full_bins * bin_weight
        )
        best_bound = max(best_bound, -(-int(volume.max()) // bin_weight))
    return best_bound


def offsets(sizes: np.ndarray, bin_ids: np.ndarray) -> np.ndarray:
    """Return each item's start offset within its bin, with items laid out contiguously, largest first."""
    order = np.lexsort((-sizes, bin_ids))
    global_offsets = np.cumsum(sizes[order]) - sizes[order]
    result = np.empty(len(sizes), np.int64)
    result[order] = (
        global_offsets - global_offsets[np.searchsorted(bin_ids[order], bin_ids[order])]
    )
    return result
