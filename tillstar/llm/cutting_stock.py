"""Cutting stock solver based on column generation (Gilmore and Gomory, 1961).

Running time depends on the number of distinct sizes, not on the number of items.
"""

from collections.abc import Iterator

import numpy as np

# Pricing stops once the solution is provably within this relative gap of the LP optimum.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_SIZE = 40
_EPSILON = 1e-9


def plan_cuts(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each cutting pattern (item counts per size in one bin) with its number of bins.

    The patterns exactly meet the ``demand`` for each of ``sizes``, which must be ascending. The LP
    solution is rounded down, then up where the remaining demand allows a full pattern, and the few
    leftover items are packed longest first.
    """
    patterns, lp_counts = solve_lp_relaxation(sizes, demand, capacity)
    floor_counts = np.floor(lp_counts + _EPSILON)
    remaining = demand.copy()

    def apply_pattern(
        pattern: np.ndarray, max_bins: float
    ) -> Iterator[tuple[np.ndarray, int]]:
        is_used = pattern > 0
        num_bins = int(min(max_bins, (remaining[is_used] // pattern[is_used]).min()))
        if num_bins > 0:
            remaining[:] -= num_bins * pattern
            yield pattern, num_bins

    for pattern, num_bins in zip(patterns, floor_counts):
        yield from apply_pattern(pattern, num_bins)
    for index in np.argsort(floor_counts - lp_counts, kind="stable"):
        if lp_counts[index] - floor_counts[index] >= 0.5:
            yield from apply_pattern(patterns[index], 1)
    while remaining.any():
        yield from apply_pattern(
            _pack_longest_first(sizes, remaining, capacity), np.inf
        )


def solve_lp_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the number of bins over all patterns, using the revised simplex method.

    Patterns are not enumerated. A knapsack subproblem generates those with the highest dual value,
    which enter the basis while they reduce the bin count. Returns the basis (one pattern per row)
    and the fractional number of bins of each pattern needed to meet the demand.
    """
    patterns = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / (capacity // sizes))
    lp_counts = basis_inv @ demand
    dual_prices = basis_inv.sum(axis=0)
    candidates = patterns.astype(float)
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        if (values := candidates @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
            candidates = solve_knapsacks(sizes, dual_prices, capacity).astype(float)
            if (values := candidates @ dual_prices).max() <= 1 + _OPTIMALITY_GAP:
                break
        entering = candidates[values.argmax()]
        direction = basis_inv @ entering
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            np.argmin(lp_counts[eligible_rows] / direction[eligible_rows])
        ]
        step = lp_counts[leaving] / direction[leaving]
        row = basis_inv[leaving] / direction[leaving]
        lp_counts = np.maximum(lp_counts - step * direction, 0)
        dual_prices -= (values.max() - 1) * row
        basis_inv -= np.outer(direction, row)
        patterns[leaving], lp_counts[leaving], basis_inv[leaving] = entering, step, row
        if lp_counts.sum() * capacity <= (1 + _OPTIMALITY_GAP) * (sizes @ demand):
            break
    return patterns, lp_counts


def solve_knapsacks(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """For each of the ascending ``sizes``, return the highest-value pattern that includes it."""
    values = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), int)
    num_fitting = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for cap in range(sizes[0], capacity + 1):
        candidates = (
            values[cap - sizes[: num_fitting[cap]]] + prices[: num_fitting[cap]]
        )
        best = candidates.argmax()
        if candidates[best] > 0:
            values[cap], patterns[cap] = candidates[best], patterns[cap - sizes[best]]
            patterns[cap, best] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=int)


def _pack_longest_first(
    sizes: np.ndarray, demand: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros_like(sizes)
    for index in np.flatnonzero(demand)[::-1]:
        pattern[index] = min(demand[index], free_capacity // sizes[index])
        free_capacity -= pattern[index] * sizes[index]
    return pattern
