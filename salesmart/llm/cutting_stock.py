"""Cutting stock by column generation: how many sequences to fill with which mix of lengths.

A pattern says how many pieces of each length fit together. The linear program over all
patterns is solved without listing them: the duals of the present basis price every length,
a knapsack by dynamic programming finds the best pattern at these prices, and it enters the
basis until none improves the plan by more than ``TOLERANCE``. Work and memory depend on the
number of lengths alone, not on the number of pieces.
"""

from __future__ import annotations

import numpy as np

TOLERANCE = 1e-3


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes (ascending) within the capacity, and its value."""
    value, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, "right")
        value[room], choice[room] = value[room - 1], -1
        if fitting:
            gains = value[room - sizes[:fitting]] + prices[:fitting]
            k = int(gains.argmax())
            if gains[k] > value[room]:
                value[room], choice[room] = gains[k], k
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        k = choice[room]
        if k < 0:
            room -= 1
        else:
            pattern[k] += 1
            room -= sizes[k]
    return float(value[capacity]), pattern


def cutting_plan(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ``{size: pieces}`` with how often to use each; together they hold exactly the demand.

    The linear program's solution is rounded down; the few pieces left over, at most a
    pattern's worth for each size, are packed largest first.
    """
    sizes = np.array(sorted(k for k, n in demand.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    need = np.array([demand[k] for k in sizes.tolist()], np.int64)
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1.0 / (capacity // sizes))
    for _ in range(50 * len(sizes)):
        prices = inverse.sum(axis=0)
        worth, pattern = best_pattern(prices, sizes, capacity)
        if worth <= 1 + TOLERANCE:
            break
        direction, level = inverse @ pattern, inverse @ need
        ratios = np.divide(np.maximum(level, 0), direction, out=np.full(len(sizes), np.inf), where=direction > 1e-9)
        leaving = int(ratios.argmin())
        basis[:, leaving] = pattern
        row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, row)
        inverse[leaving] = row

    left, plan = need.copy(), []
    for pattern, times in zip(basis.T, np.maximum(inverse @ need, 0), strict=True):
        used = pattern > 0
        whole = min(int(times + 1e-6), int((left[used] // pattern[used]).min()))
        if whole > 0:
            left -= whole * pattern
            plan.append((dict(zip(sizes[used].tolist(), pattern[used].tolist(), strict=True)), whole))
    while left.any():
        pattern, room = {}, capacity
        for k in np.flatnonzero(left)[::-1]:
            if n := int(min(left[k], room // sizes[k])):
                pattern[int(sizes[k])], room = n, room - n * int(sizes[k])
                left[k] -= n
        plan.append((pattern, 1))
    return plan
