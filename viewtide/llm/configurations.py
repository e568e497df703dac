"""Bin packing with few distinct item sizes, using the configuration LP of Gilmore and Gomory (1961)."""

import numpy as np

_OPTIMALITY_GAP = 1e-5
_TOLERANCE = 1e-7
_MAX_PRICING_ROUNDS = 2000


def optimal_configurations(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bin configurations (rows of item counts per size) and the fractional number of bins for each.

    Uses the revised simplex method with column generation. There are as many configurations as sizes, and
    rounding the bin counts down never packs more items than ``demands``.
    """
    # Groups of equal cardinality often tie in the ratio test. Perturb the demands to prevent cycling.
    demands = demands + np.random.default_rng(0).uniform(0.001, 0.002, len(sizes))
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(_MAX_PRICING_ROUNDS):
        inverse = np.linalg.inv(basis.T)
        candidates = _solve_pricing_knapsack(sizes, inverse.sum(axis=0), capacity)
        if not _pivot_into_basis(candidates, basis, inverse, demands):
            break
    return basis.astype(np.int64), np.maximum(np.linalg.solve(basis.T, demands), 0)


def _pivot_into_basis(
    candidates: np.ndarray, basis: np.ndarray, inverse: np.ndarray, demands: np.ndarray
) -> int:
    """Pivot candidates with negative reduced cost into ``basis`` in place and return the number of pivots."""
    for pivot_count in range(len(basis)):
        candidate_values = candidates @ inverse.sum(axis=0)
        if candidate_values.max() <= 1 + _OPTIMALITY_GAP:
            return pivot_count
        entering = candidates[candidate_values.argmax()]
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > _TOLERANCE)
        leaving = eligible_rows[
            ((inverse @ demands)[eligible_rows] / direction[eligible_rows]).argmin()
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    return len(basis)


def _solve_pricing_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration that contains it at the given dual prices."""
    min_size, no_item = int(sizes.min()), -1
    # Negative remaining capacities wrap around to the second half of `best_value`, which marks them infeasible.
    best_value = np.concatenate([np.zeros(capacity + 1), np.full(capacity, -np.inf)])
    last_item = np.full(capacity + 1, no_item)
    for start in range(min_size, capacity - min_size + 1, min_size):
        remaining = np.arange(start, min(start + min_size, capacity - min_size + 1))
        feasible = np.flatnonzero(sizes <= remaining[-1])
        candidate_values = (
            best_value[remaining[:, None] - sizes[feasible]] + prices[feasible]
        )
        best_value[remaining] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[remaining] = np.where(
            best_value[remaining] > 0,
            feasible[candidate_values.argmax(axis=1)],
            no_item,
        )

    configurations = np.eye(len(sizes))
    remaining = capacity - sizes
    while len(unfinished := np.flatnonzero(last_item[remaining] != no_item)):
        items = last_item[remaining[unfinished]]
        configurations[unfinished, items] += 1
        remaining[unfinished] -= sizes[items]
    return configurations
