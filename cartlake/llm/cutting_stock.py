"""Column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

The input is a histogram, ``demand[size]``, whose last index is the bin capacity. A *pattern* is a
histogram of the same shape giving the number of items of each size in one bin. Running time depends
only on the capacity, not on the number of items.
"""

import numpy as np

# Optimality gap tolerances at which the linear program is considered solved.
RELATIVE_GAP = 1e-4
BIN_GAP = 0.25
COLUMNS_PER_PRICING = 24
PRICINGS_PER_SIZE = 4


def plan_bins(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return (pattern, bin count) pairs that satisfy the demand exactly.

    The LP solution is rounded down, then up where enough items remain, largest fractional part
    first. The residual demand, less than one bin per size, is packed greedily, largest item first.
    """
    patterns, bin_counts = solve_relaxation(demand)
    remaining, plan = demand.copy(), []

    def allocate_bins(pattern: np.ndarray, max_bins: float) -> None:
        n_bins = int(
            min(max_bins, (remaining[pattern > 0] // pattern[pattern > 0]).min())
        )
        if n_bins > 0:
            remaining[:] -= n_bins * pattern
            plan.append((pattern, n_bins))

    for pattern, bin_count in zip(patterns, bin_counts):
        allocate_bins(pattern, bin_count)
    for i in np.argsort(-(bin_counts % 1), kind="stable"):
        allocate_bins(patterns[i], round(bin_counts[i] % 1))
    while remaining.any():
        allocate_bins(_pack_largest_first(remaining), np.inf)
    return plan


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for the fewest bins, returning patterns and fractional bin counts.

    Uses the revised simplex method. The dual values give a price for each size, and a pattern
    enters the basis if its total price exceeds the cost of one bin. Every basis is feasible, so
    hitting the pricing iteration limit can only add padding.
    """
    sizes = np.flatnonzero(demand)
    capacity = len(demand) - 1
    patterns, bin_counts, basis_inv = _build_greedy_basis(demand)
    lower_bound = demand[sizes] @ sizes / capacity
    prices = np.zeros(capacity + 1)
    for _ in range(PRICINGS_PER_SIZE * len(sizes)):
        prices[sizes] = basis_inv.sum(axis=0)
        candidates = find_best_patterns(prices, COLUMNS_PER_PRICING)
        lower_bound = max(lower_bound, bin_counts.sum() / (candidates[0] @ prices))
        if bin_counts.sum() - lower_bound <= max(BIN_GAP, RELATIVE_GAP * lower_bound):
            break
        for pattern in candidates:
            direction = _to_basis_coordinates(basis_inv, pattern[sizes])
            if direction.sum() > 1 + 1e-9:
                patterns[_pivot(basis_inv, bin_counts, direction)] = pattern
    return patterns, bin_counts


def find_best_patterns(prices: np.ndarray, max_patterns: int) -> list[np.ndarray]:
    """Find the highest-value patterns by knapsack DP, each seeded with a different item size."""
    capacity = len(prices) - 1
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, int)
    values = np.maximum(prices, 0)
    for free_space in range(1, capacity + 1):
        candidates = values[1 : free_space + 1] + best_value[free_space - 1 :: -1]
        last_size[free_space] = candidates.argmax() + 1
        best_value[free_space] = candidates[last_size[free_space] - 1]

    def build_pattern(size: int) -> np.ndarray:
        pattern = np.zeros(capacity + 1, np.int64)
        free_space = capacity
        while free_space:
            pattern[size] += values[size] > 0
            free_space -= size
            size = last_size[free_space]
        return pattern

    sizes = np.flatnonzero(values)
    return [
        build_pattern(s)
        for s in sizes[np.argsort(-(values + best_value[::-1])[sizes])[:max_patterns]]
    ]


def _to_basis_coordinates(basis_inv: np.ndarray, column: np.ndarray) -> np.ndarray:
    nonzero = np.flatnonzero(column)
    return (basis_inv[:, nonzero] * column[nonzero]).sum(axis=1)


def _pivot(basis_inv: np.ndarray, bin_counts: np.ndarray, direction: np.ndarray) -> int:
    """Pivot in place along ``direction`` and return the basis index of the leaving pattern."""
    eligible = np.flatnonzero(direction > 1e-7)
    leaving = eligible[(bin_counts[eligible] / direction[eligible]).argmin()]
    step = bin_counts[leaving] / direction[leaving]
    pivot_row = basis_inv[leaving] / direction[leaving]
    changed = np.flatnonzero(np.abs(direction) > 1e-12)
    basis_inv[changed] -= np.outer(direction[changed], pivot_row)
    bin_counts[:] = np.maximum(bin_counts - step * direction, 0)
    bin_counts[leaving], basis_inv[leaving] = step, pivot_row
    return leaving


def _build_greedy_basis(
    demand: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build an initial feasible basis and return its patterns, bin counts and inverse.

    Starts with one artificial variable per size, holding its unmet demand, and pivots in greedy
    patterns until all artificial variables have left the basis.
    """
    sizes = np.flatnonzero(demand)
    is_unmet = demand > 0
    patterns = np.zeros((len(sizes), len(demand)), np.int64)
    bin_counts = demand[sizes].astype(float)
    basis_inv = np.eye(len(sizes))
    while is_unmet.any():
        pattern = _pack_largest_first(is_unmet * len(demand))
        leaving = _pivot(
            basis_inv, bin_counts, _to_basis_coordinates(basis_inv, pattern[sizes])
        )
        patterns[leaving], is_unmet[sizes[leaving]] = pattern, False
    return patterns, bin_counts, basis_inv


def _pack_largest_first(available: np.ndarray) -> np.ndarray:
    pattern = np.zeros(len(available), np.int64)
    free_space = len(available) - 1
    for size in np.flatnonzero(available)[::-1].tolist():
        if size <= free_space:
            pattern[size] = min(available[size], free_space // size)
            free_space -= size * int(pattern[size])
    return pattern
