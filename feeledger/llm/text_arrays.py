"""Vectorised hashing of whole texts inside Arrow batches.

Texts stay in Arrow's UTF-8 buffers; words, word runs and byte n-grams are hashed
with numpy over blocks of about a megabyte, so a task's memory does not depend on
the batch size (a single longer text makes a block of its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}

#: ASCII lower case; other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of words parted by ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
#: Letters (ASCII, or any byte of a longer UTF-8 sequence) in lower case, all else a space.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[65:91] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        base = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(n, 2 * BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows; a null text has no bytes.

    ``offsets`` has one more entry than the block has rows, and starts at 0.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + block_bytes, "right")) - 1)
        yield row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
        row = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a block in ASCII lower case, their first bytes, and the number of words of each text."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets) - 1, np.int64)
    word = inside[data]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    begins[cuts] = word[cuts]
    ends[:-1] &= ~word[1:]
    ends[cuts[1:] - 1] = word[cuts[1:] - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[LOWER[data]] * _power("up", len(data))[: len(data)], out=sums[1:])
    hashes = mix((sums[last + 1] - sums[first]) * _power("down", len(data))[first])
    return hashes, first, np.diff(np.searchsorted(first, offsets))


def word_run_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words inside a text, and the number of runs of each text.

    A text with fewer words counts as one run; a text without words has none.
    """
    short = (counts > 0) & (counts < size)
    if short.any():
        gaps = np.repeat(np.cumsum(counts)[short], size - counts[short])
        words = np.insert(words, gaps, np.uint64(0x5851F42D4C957F2D))
        counts = np.where(short, size, counts)
    if not len(words):
        return words, counts
    runs = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    text = np.repeat(np.arange(len(counts)), counts)
    same = text[: len(runs)] == text[size - 1 :]
    return mix(runs[same]), np.maximum(counts - size + 1, 0)


def gram_slots(data: np.ndarray, size: int, slots: int) -> np.ndarray:
    """For each byte, the slot (a power of two in number) of the ``size`` bytes that begin there, padded with spaces."""
    padded = np.concatenate([data, np.full(size - 1, 32, np.uint8)]).astype(np.uint64)
    value = np.zeros(len(data), np.uint64)
    for k in range(size):
        value = value * np.uint64(257) + padded[k : k + len(data)]
    value *= np.uint64(_BASE)
    return (value >> np.uint64(64 - slots.bit_length() + 1)).astype(np.int64)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` (along axis 0) between consecutive offsets; an empty segment sums to 0."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    full = np.diff(offsets) > 0
    if full.any():
        out[full] = np.add.reduceat(values, offsets[:-1][full], axis=0)
    return out
