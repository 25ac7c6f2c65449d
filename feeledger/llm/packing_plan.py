"""Which piece lengths share a sequence, planned on counts of lengths.

A plan works on how many pieces there are of each length, never on the pieces, so
its size depends on the sequence length alone and not on the number of documents.
"""

from __future__ import annotations

import numpy as np

#: (lengths that share a sequence, number of such sequences)
Pattern = tuple[tuple[int, ...], int]


def _times(lengths: tuple[int, ...], free: np.ndarray) -> int:
    """How often the combination can be taken from what is available."""
    return min(int(free[x]) // lengths.count(x) for x in set(lengths))


def _complement(length: int, gap: int, free: np.ndarray) -> tuple[tuple[int, ...], int]:
    """One, two or three available lengths that fill the gap beside ``length`` exactly, and how often they can."""
    if free[gap] and (times := _times((length, gap), free)):
        return (length, gap), times
    there = free[: gap + 1] > 0
    there[0] = False
    for one in np.flatnonzero(there & there[::-1])[::-1]:
        if 2 * one < gap:
            break
        if times := _times(both := (length, int(one), int(gap - one)), free):
            return both, times
    pairs = np.convolve(there.astype(np.float32), there.astype(np.float32))[: gap + 1] > 0.5
    for one in np.flatnonzero(there & pairs[::-1])[::-1]:
        if 3 * one < gap:
            break
        rest = gap - int(one)
        for two in np.flatnonzero(there[: rest + 1] & there[rest::-1])[::-1]:
            if 2 * two < rest:
                break
            if times := _times(three := (length, int(one), int(two), rest - int(two)), free):
                return three, times
    return (), 0


def _exact_fills(free: np.ndarray, capacity: int) -> list[Pattern]:
    """Combinations of up to four pieces that fill a sequence, longest first; what they use is taken from ``free``."""
    plan: list[Pattern] = []
    for length in range(capacity - 1, 0, -1):
        while free[length]:
            lengths, times = _complement(length, capacity - length, free)
            if not times:
                break
            plan.append((lengths, times))
            for x in lengths:
                free[x] -= times
    return plan


def _best_fit(free: np.ndarray, capacity: int) -> list[Pattern]:
    """All pieces of ``free``, longest first, each in the fullest sequence that has room."""
    open_by_gap: dict[int, list[Pattern]] = {}
    for length in range(capacity, 0, -1):
        left = int(free[length])
        while left:
            gap = min((g for g in open_by_gap if g >= length), default=None)
            if gap is None:
                each = capacity // length
                groups = [((length,) * each, left // each), ((length,) * (left % each), int(left % each > 0))]
                for lengths, times in groups:
                    if times:
                        open_by_gap.setdefault(capacity - sum(lengths), []).append((lengths, times))
                break
            lengths, times = open_by_gap[gap].pop()
            if not open_by_gap[gap]:
                del open_by_gap[gap]
            used = min(left, times)
            open_by_gap.setdefault(gap - length, []).append(((*lengths, length), used))
            if times > used:
                open_by_gap.setdefault(gap, []).append((lengths, times - used))
            left -= used
    return [pattern for group in open_by_gap.values() for pattern in group]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that use every piece once and fill few sequences of ``capacity``.

    Combinations that fill a sequence exactly come first, as often as their lengths
    are available, and the rest is placed best-fit. With few different lengths the
    combinations can use up what others need; best-fit alone is kept if it needs fewer.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    alone = _best_fit(free, capacity)
    filled = _exact_fills(free, capacity)
    return min(filled + _best_fit(free, capacity), alone, key=lambda plan: sum(times for _, times in plan))


def slots(plan: list[Pattern]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: where the pieces of each length go by their rank."""
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = taken.get(length, 0)
            rows.append((length, rank, sequence, offset))
            taken[length] = rank + times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)
