"""Sequence packing from a histogram of lengths, solved as a cutting-stock problem.

A *pattern* gives the number of items of each length packed into one sequence. The linear program
(LP) minimizes the number of sequences and has one constraint per length. Its size depends on the
sequence capacity, not on the size of the corpus.
"""

from collections import deque
from collections.abc import Iterator

import numpy as np

# Column generation runs until provably within this relative gap, or one sequence, of the optimum.
GAP = 0.005

# Within that gap, it continues while this many pricing rounds close this fraction of the rest.
_POLISH_PRICINGS, _POLISH_SHARE = 50, 0.05
# Demands are randomly increased by up to this fraction so that pivots do not stall or cycle.
_PERTURBATION = 1e-6
_COLUMNS_PER_PRICING = 12
_EPSILON = 1e-7


def choose_patterns(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns and their integer counts, which satisfy ``demand`` exactly.

    ``lengths`` must be ascending. The LP solution is rounded down, then up where enough items
    remain, and any leftover items are packed greedily.
    """
    patterns, amounts = solve_relaxation(lengths, demand, capacity)
    remaining = demand.copy()
    pattern_counts = np.zeros(len(amounts), np.int64)
    for target_counts in (np.floor(amounts + _EPSILON), np.ceil(amounts - _EPSILON)):
        for index in np.argsort(pattern_counts - amounts, kind="stable"):
            pattern = patterns[index]
            available = (remaining[pattern > 0] // pattern[pattern > 0]).min()
            increment = max(
                min(int(target_counts[index]) - pattern_counts[index], available), 0
            )
            pattern_counts[index] += increment
            remaining -= increment * pattern
    solution = [
        (pattern, int(count))
        for pattern, count in zip(patterns, pattern_counts)
        if count
    ]
    while remaining.any():
        pattern = _build_greedy_pattern(lengths, remaining, capacity)
        count = (remaining[pattern > 0] // pattern[pattern > 0]).min()
        remaining -= count * pattern
        solution.append((pattern, int(count)))
    return solution


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = GAP
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation by column generation, returning patterns and fractional counts.

    The revised simplex method keeps one basic pattern per length. Its dual values price the items,
    and a knapsack subproblem finds patterns worth more than the one sequence they cost. The duals
    also give a lower bound on the optimum, and the search never stops further than ``gap`` from it.
    """
    perturbed_demand = demand * (
        1 + _PERTURBATION * np.random.default_rng(0).random(len(demand))
    )
    patterns, amounts, basis_inverse = _build_initial_basis(
        lengths, perturbed_demand, capacity
    )
    duals = basis_inverse.sum(axis=0)
    lower_bound = lengths @ perturbed_demand / capacity
    recent_gaps = deque([np.inf], _POLISH_PRICINGS)
    while (absolute_gap := amounts.sum() - lower_bound) >= 1:
        if (
            absolute_gap <= gap * lower_bound
            and absolute_gap > (1 - _POLISH_SHARE) * recent_gaps[0]
        ):
            break
        recent_gaps.append(absolute_gap)
        candidates = list(_find_best_patterns(lengths, duals, capacity))
        # Scaling the duals so that no pattern is worth more than 1 gives a lower bound.
        lower_bound = max(
            lower_bound, duals @ perturbed_demand / (duals @ candidates[0])
        )
        if duals @ candidates[0] - 1 <= _EPSILON:
            break
        for pattern in candidates:
            gain = duals @ pattern - 1
            used_items = np.flatnonzero(pattern)
            if gain <= _EPSILON:
                continue
            direction = basis_inverse[:, used_items] @ pattern[used_items]
            eligible_rows = np.flatnonzero(direction > _EPSILON)
            pivot_row = eligible_rows[
                (
                    (amounts[eligible_rows] + _EPSILON) / direction[eligible_rows]
                ).argmin()
            ]
            step = amounts[pivot_row] / direction[pivot_row]
            _update_basis_inverse(basis_inverse, direction, pivot_row)
            amounts = np.maximum(amounts - step * direction, 0)
            patterns[pivot_row], amounts[pivot_row] = pattern, step
            duals = duals - gain * basis_inverse[pivot_row]
    return patterns, np.maximum(basis_inverse @ demand, 0)


def _update_basis_inverse(
    basis_inverse: np.ndarray, direction: np.ndarray, pivot_row: int
) -> None:
    """Pivot the inverse in place; ``direction`` is the entering pattern in the current basis."""
    scaled_row = basis_inverse[pivot_row] / direction[pivot_row]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], scaled_row)
    basis_inverse[pivot_row] = scaled_row


def _find_best_patterns(
    lengths: np.ndarray, duals: np.ndarray, capacity: int
) -> Iterator[np.ndarray]:
    """Solve the unbounded knapsack and yield the best pattern for each of several first items."""
    best_value = np.zeros(capacity + 1)
    best_item = np.full(capacity + 1, -1)
    # Most items are dominated by a combination of others that fits the same space, and are skipped.
    while (unit_gains := (duals - best_value[lengths]) / lengths).max() > _EPSILON**2:
        item = unit_gains.argmax()
        size, value = int(lengths[item]), duals[item]
        while size <= capacity:
            candidate_values = best_value[:-size] + value
            is_better = candidate_values > best_value[size:]
            best_value[size:][is_better], best_item[size:][is_better] = (
                candidate_values[is_better],
                item,
            )
            size, value = 2 * size, 2 * value
    total_values = duals + best_value[capacity - lengths]
    for item in np.argsort(-total_values, kind="stable")[:_COLUMNS_PER_PRICING]:
        pattern = np.zeros(len(lengths), np.int64)
        remaining_capacity = capacity
        while item >= 0:
            pattern[item] += 1
            remaining_capacity -= lengths[item]
            item = best_item[remaining_capacity]
        yield pattern


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return greedy patterns, each used until one length runs out, their amounts and their inverse.

    The inverse is built by pivoting because OpenBLAS's threaded factorisation can deadlock in a
    process that has forked, which includes any process that has started Spark.
    """
    patterns = np.diag(capacity // lengths)
    amounts = np.zeros(len(lengths))
    basis_inverse = np.diag(1 / (capacity // lengths))
    remaining = demand.astype(float)
    while remaining.any():
        pattern = _build_greedy_pattern(
            lengths, np.ceil(remaining).astype(np.int64), capacity
        )
        used_items = np.flatnonzero(pattern)
        limiting_item = used_items[
            (remaining[used_items] / pattern[used_items]).argmin()
        ]
        patterns[limiting_item], amounts[limiting_item] = (
            pattern,
            remaining[limiting_item] / pattern[limiting_item],
        )
        _update_basis_inverse(
            basis_inverse,
            basis_inverse[:, used_items] @ pattern[used_items],
            limiting_item,
        )
        remaining -= amounts[limiting_item] * pattern
        remaining[limiting_item] = remaining[remaining < _EPSILON] = 0
    return patterns, amounts, basis_inverse


def _build_greedy_pattern(
    lengths: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    remaining_capacity = capacity
    while len(
        feasible_items := np.flatnonzero(
            (available > pattern) & (lengths <= remaining_capacity)
        )
    ):
        item = feasible_items[-1]
        pattern[item] = min(available[item], remaining_capacity // lengths[item])
        remaining_capacity -= pattern[item] * lengths[item]
    return pattern
