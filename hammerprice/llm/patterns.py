"""Cutting-stock patterns for a histogram of piece lengths, by column generation.

A pattern says how many pieces of each length class share one sequence.  The linear
program asks how often to use each pattern so that all pieces are placed in as few
sequences as possible.  New patterns come from a knapsack over the program's prices, so
only useful ones are ever built.  Everything here depends on the number of length
classes alone, never on the number of documents.
"""

from __future__ import annotations

import numpy as np

_GAP = 2e-4


def _best_pattern(prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable way to fill ``capacity``; ``prices[s]`` is the value of size ``s`` (0: slack)."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        values = prices[1 : room + 1] + best[room - 1 :: -1][:room]
        taken[room] = np.argmax(values) + 1
        best[room] = values[taken[room] - 1]
    pattern, room = np.zeros(capacity + 1, np.int64), capacity
    while room:
        pattern[taken[room]] += 1
        room -= taken[room]
    return best[capacity], pattern


def _starting_patterns(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> np.ndarray:
    """One pattern (column) per size that places all pieces, largest first, in fractions of sequences.

    Each pattern is used until it runs out of a size, so the columns form a triangle and
    can be inverted.
    """
    left, columns = wanted.copy(), np.zeros((len(sizes), len(sizes)))
    while left.any():
        room, pattern = capacity, np.zeros(len(sizes))
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(max(1, np.floor(left[k])), room // sizes[k])
            room -= pattern[k] * sizes[k]
        taken = np.flatnonzero(pattern)
        times = left[taken] / pattern[taken]
        last = taken[np.argmin(times)]
        left[taken] = np.maximum(left[taken] - times.min() * pattern[taken], 0)
        left[last] = 0
        columns[:, last] = pattern
    for k in np.flatnonzero(~columns.any(0)):  # ran out together with another size
        columns[k, k] = capacity // sizes[k]
    return columns


def _inverse(matrix: np.ndarray) -> np.ndarray:
    """Gauss-Jordan elimination without the linear-algebra library, whose thread pool can
    stall in a process that has started a JVM."""
    n = len(matrix)
    both = np.hstack([matrix, np.eye(n)])
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(both[k:, k])))
        both[[k, pivot]] = both[[pivot, k]]
        both[k] /= both[k, k]
        factors = both[:, k].copy()
        factors[k] = 0
        both -= np.multiply.outer(factors, both[k])
    return both[:, n:]


def _linear_program(sizes: np.ndarray, wanted: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows, by position in ``sizes``) and how often to use each, fractions allowed.

    A revised simplex that stops when no pattern can lower the number of sequences by
    more than a small part, or when they are all but full.
    """
    patterns = _starting_patterns(sizes, wanted, capacity)
    inverse = _inverse(patterns)
    used = np.einsum("ij,j", inverse, wanted)
    full = (sizes * wanted).sum() / capacity
    for _ in range(20 * len(sizes)):
        prices = np.zeros(capacity + 1)
        prices[sizes] = np.maximum(inverse.sum(0), 0)
        value, pattern = _best_pattern(prices, capacity)
        if value <= 1 + _GAP or used.sum() <= (1 + _GAP) * full:
            break
        pattern = np.where(prices[sizes] > 0, pattern[sizes], 0)  # sizes without value only stand for slack
        column = np.einsum("ij,j", inverse, pattern.astype(float))
        grows = column > 1e-9
        steps = np.full(len(column), np.inf)
        steps[grows] = np.maximum(used[grows], 0) / column[grows]
        out = int(np.argmin(steps))
        step = steps[out]
        used = used - step * column
        used[out] = step
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
        patterns[:, out] = pattern
    return patterns.T.astype(np.int64), used


def _largest_first(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns that place all of ``left``: each takes the largest pieces that still fit."""
    out = []
    while left.any():
        room, pattern = capacity, np.zeros_like(left)
        for k in np.argsort(-sizes):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        times = int((left[pattern > 0] // pattern[pattern > 0]).min())
        left = left - times * pattern
        out.append((pattern, times))
    return out


def cutting_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (size -> pieces) and how many sequences follow each; all pieces are placed.

    ``histogram`` gives the number of pieces of each size from 1 to ``capacity``.  The
    program's solution is rounded down; the few pieces left are placed largest first.
    """
    sizes = np.array(sorted(s for s, n in histogram.items() if n), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([histogram[s] for s in sizes.tolist()], np.int64)
    patterns, used = _linear_program(sizes, wanted.astype(float), capacity)
    left, chosen = wanted.copy(), []
    for pattern, times in zip(patterns, np.floor(used + 1e-6).astype(np.int64)):
        fits = int(min(times, (left[pattern > 0] // pattern[pattern > 0]).min()))
        if fits > 0:
            left -= fits * pattern
            chosen.append((pattern, fits))
    chosen += _largest_first(sizes, left, capacity)
    return [({int(s): int(n) for s, n in zip(sizes, p) if n}, t) for p, t in chosen]
