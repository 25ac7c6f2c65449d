"""Longest common extensions of a sequence by recompression.

The sequence is shortened level by level: repeats of a symbol become one symbol, then
neighbours of which the first is in one half of the alphabet and the second in the other
become one, then repeats again, until one symbol is left. Which symbols are joined
depends on nothing but the symbols themselves, so equal stretches are joined alike
except at their ends. Two positions are compared by climbing while both stand at the
start of a symbol of the next level, and by descending from the first difference.
On each level a query moves at most once, and many queries move together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class _Level:
    """Symbols of one level, and how they are grouped into the symbols of the next."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray  # first member of each group, and the number of symbols
    repeats: bool  # a group is one symbol repeated, not a pair


def _named(codes: np.ndarray) -> np.ndarray:
    return np.unique(codes, return_inverse=True)[1].reshape(-1)


def _half(symbols: np.ndarray, level: int) -> np.ndarray:
    """A fixed half of the alphabet, another one on each level."""
    mixed = (symbols.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63) == 1


def _grouped(symbols: np.ndarray, level: int) -> tuple[_Level, np.ndarray]:
    """One level and the symbols of the next."""
    repeats = level % 2 == 0
    starts = np.ones(len(symbols), bool)
    if repeats:
        starts[1:] = symbols[1:] != symbols[:-1]
    else:
        left = _half(symbols, level)
        starts[1:] = ~(left[:-1] & ~left[1:])
    first = np.append(np.flatnonzero(starts), len(symbols))
    size = np.diff(first)
    second = size if repeats else np.where(size == 2, symbols[first[1:] - 1] + 1, 0)
    codes = symbols[first[:-1]] * np.int64(max(len(symbols), int(symbols.max()) + 1) + 2) + second
    return _Level(symbols, np.cumsum(starts) - 1, first, repeats), _named(codes)


class Extensions:
    """Answers how far the stretches that begin (or end) at two positions agree.

    The last element of the sequence must occur nowhere else, nor may the first.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels = []
        symbols = _named(np.asarray(symbols, np.int64))
        while len(symbols) > 1:
            level, symbols = _grouped(symbols, len(self.levels))
            self.levels.append(level)
        self.mirrored = [
            _Level(x.symbols[::-1], len(x.first) - 2 - x.parent[::-1], len(x.symbols) - x.first[::-1], x.repeats)
            for x in self.levels
        ]

    def forward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements from positions ``a`` on equal those from ``b`` on; a and b must differ."""
        return _agreement(self.levels, a, b)

    def backward(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many elements before positions ``a`` equal those before ``b``."""
        n = len(self.levels[0].symbols)
        return _agreement(self.mirrored, n - a, n - b)


def _agreement(levels: list[_Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x, y = np.array(a, np.int64), np.array(b, np.int64)
    top = np.zeros(len(x), np.int64)
    climbing = np.arange(len(x))
    for k, level in enumerate(levels):
        if not len(climbing):
            break
        i, j = x[climbing], y[climbing]
        top[climbing] = k
        same = level.symbols[i] == level.symbols[j]
        climbing, i, j = climbing[same], i[same], j[same]
        up_i, up_j = level.parent[i], level.parent[j]
        inside = (level.first[up_i] != i) | (level.first[up_j] != j)
        if level.repeats:
            rest_i, rest_j = level.first[up_i + 1] - i, level.first[up_j + 1] - j
            step = np.where(inside, np.minimum(rest_i, rest_j), 0)
            differ = inside & (rest_i != rest_j)
        else:
            step, differ = inside.astype(np.int64), np.zeros(len(i), bool)
        i, j = i + step, j + step
        x[climbing], y[climbing] = i, j
        climbing, i, j = climbing[~differ], i[~differ], j[~differ]
        x[climbing], y[climbing] = level.parent[i], level.parent[j]
    for k in range(int(top.max(initial=0)), 0, -1):
        level = levels[k - 1]
        here = np.flatnonzero(top >= k)
        i, j = x[here], y[here]
        first_i, first_j = level.first[i], level.first[j]
        same = level.symbols[first_i] == level.symbols[first_j]
        shared = np.minimum(level.first[i + 1] - first_i, level.first[j + 1] - first_j) if level.repeats else 1
        x[here], y[here] = first_i + same * shared, first_j + same * shared
    return x - a
