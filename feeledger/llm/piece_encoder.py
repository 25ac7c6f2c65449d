"""SentencePiece BPE ids of many texts at once, by matching all pieces against a suffix array.

The distinct new words of a batch are joined into one string whose suffixes are
sorted. Every piece of the vocabulary then has its occurrences in one range of that
order, found by binary search. The occurrences are edges over the string; laid out by
position, they tell for any two neighbouring symbols which piece would join them.
Edges are relaxed in the model's order of merging until no word has one left, which
gives exactly the segmentation that the model defines.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache

import numpy as np
import sentencepiece

SPACE = "▁"
#: Words that a worker remembers from batch to batch (about 250 bytes each); beyond it only the last batch's words stay.
REMEMBERED = 300_000
#: Longer words are merged one by one, shorter ones all together.
LONG_WORD = 64
_NONE = np.iinfo(np.int64).max
_PARTS = re.compile(" ( *[^ ]*)")


class PieceEncoder:
    """Encodes and decodes with one model, given as the content of its file."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        pieces = [self.model.id_to_piece(k) for k in range(size)]
        bytes_at = {int(pieces[k][3:5], 16): k for k in range(size) if self.model.is_byte(k)}
        self.byte_ids = np.array([bytes_at.get(k, self.model.unk_id()) for k in range(256)])
        usable = [k for k in range(size) if not (self.model.is_byte(k) or self.model.is_control(k) or self.model.is_unknown(k) or self.model.is_unused(k))]
        self.ids = np.array(usable)
        self.lengths = np.array([len(pieces[k]) for k in usable])
        self.longest = int(self.lengths.max())
        scores = np.array([self.model.get_score(k) for k in usable])
        self.order_of = np.full(size + 1, _NONE)  # merges with equal scores go from left to right
        self.order_of[self.ids] = np.unique(-scores, return_inverse=True)[1]
        letters = sorted({letter for k in usable for letter in pieces[k]})
        self.letter = np.full(0x110000, len(letters) + 1, ">u2")  # 0 parts words, the last number is any unknown letter
        self.letter[[ord(x) for x in letters]] = np.arange(1, len(letters) + 1)
        rows = np.zeros((2, len(usable), self.longest), ">u2")
        rows[1] = 0xFFFF
        for k, piece in enumerate(usable):
            rows[:, k, : self.lengths[k]] = self.letter[[ord(x) for x in pieces[piece]]]
        self.needles = [side.reshape(-1).view(f"S{2 * self.longest}") for side in rows]
        texts = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(k) else b"" if self.model.is_control(k) else piece.replace(SPACE, " ").encode() for k, piece in enumerate(pieces)]
        self.text_sizes = np.array([len(text) for text in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.known: dict[str, bytes] = {}

    def _joins(self, letters: np.ndarray) -> np.ndarray:
        """For each position and length, the piece that stands there, or -1."""
        n = len(letters)
        padded = np.concatenate([letters, np.zeros(2 * self.longest, ">u2")]).astype(">u2")
        wide = padded.astype(np.uint64)
        key = wide[:n] << np.uint64(48) | wide[1 : n + 1] << np.uint64(32) | wide[2 : n + 2] << np.uint64(16) | wide[3 : n + 3]
        order, reach = np.argsort(key), 4
        while reach < self.longest:
            ordered = key[order]
            rank = np.zeros(n + self.longest, np.uint64)
            rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]])).astype(np.uint64)
            key = rank[:n] << np.uint64(32) | rank[reach : n + reach]
            order, reach = np.argsort(key), 2 * reach
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, self.longest)[order]
        suffixes = np.ascontiguousarray(suffixes).reshape(-1).view(f"S{2 * self.longest}")
        first, last = np.searchsorted(suffixes, self.needles[0], "left"), np.searchsorted(suffixes, self.needles[1], "right")
        times = last - first
        at = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
        joins = np.full((n, self.longest + 1), -1, np.int32)
        joins[order[at], np.repeat(self.lengths, times)] = np.repeat(self.ids, times)
        return joins

    def _relax(self, joins: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the letters of all words together, in each pass the first join of every word; returns symbols (start, length)."""
        word = np.repeat(np.arange(len(starts)), sizes)
        start = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(starts, sizes)
        length = np.ones(len(word), np.int64)
        done = []
        while len(word):
            both = np.minimum(length[:-1] + length[1:], self.longest)
            piece = joins[start[:-1], both]
            fits = (piece >= 0) & (word[:-1] == word[1:]) & (length[:-1] + length[1:] <= self.longest)
            first = np.append(np.where(fits, self.order_of[piece], _NONE >> 32) << 32 | np.arange(len(piece)), _NONE)
            heads = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            best = np.minimum.reduceat(first, heads)
            more = best >> 32 < _NONE >> 32
            at = best[more] & 0xFFFFFFFF
            length[at] += length[at + 1]
            active = np.repeat(more, np.diff(np.append(heads, len(word))))
            done.append((start[~active], length[~active]))
            active[at + 1] = False
            word, start, length = word[active], start[active], length[active]
        start, length = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (start, length)
        order = np.argsort(start)
        return start[order], length[order]

    def _relax_long(self, joins: np.ndarray, start: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The same for one long word, with its open joins in a heap."""
        length, after, before = [1] * size, list(range(1, size + 1)), list(range(-1, size - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < size and (both := length[left] + length[after[left]]) <= self.longest:
                piece = joins[start + left, both]
                if piece >= 0:
                    heapq.heappush(heap, (int(self.order_of[piece]), left, both))

        for k in range(size):
            offer(k)
        while heap:
            _, left, both = heapq.heappop(heap)
            right = after[left]
            if not length[left] or right >= size or length[left] + length[right] != both:
                continue
            length[left], length[right], after[left] = both, 0, after[right]
            if after[left] < size:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        kept = [k for k in range(size) if length[k]]
        return np.array(kept) + start, np.array([length[k] for k in kept])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word, which stands after a space, as little-endian 32-bit integers."""
        if not words:
            return []
        spaced = [SPACE + word.replace(" ", SPACE) for word in words]
        points = np.frombuffer("\0".join(spaced).encode("utf-32-le"), "<u4")
        letters = self.letter[points]
        cuts = np.cumsum([len(word) + 1 for word in spaced])[:-1] - 1  # a text may hold the character that parts them
        letters[cuts] = 0
        starts, ends = np.append(0, cuts + 1), np.append(cuts, len(points))
        joins, sizes = self._joins(letters), ends - starts
        short = sizes <= LONG_WORD
        parts = [self._relax(joins, starts[short], sizes[short]), *(self._relax_long(joins, starts[k], sizes[k]) for k in np.flatnonzero(~short))]
        start, length = (np.concatenate(x) for x in zip(*parts, strict=True))
        if len(parts) > 1:
            order = np.argsort(start)
            start, length = start[order], length[order]
        ids = joins[start, length]
        unknown = np.flatnonzero(ids < 0)
        if len(unknown):
            spelled = [self.byte_ids[list(chr(points[k]).encode())] for k in start[unknown]]
            extra = np.array([len(x) for x in spelled]) - 1
            counts = np.ones(len(ids), np.int64)
            counts[unknown] += extra
            ids, start = np.repeat(ids, counts), np.repeat(start, counts)
            ids[ids < 0] = np.concatenate(spelled)
        data, bounds = ids.astype("<i4").tobytes(), (4 * np.append(np.searchsorted(start, starts), len(ids))).tolist()
        return [data[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        parts = [[] if not text else [text] if SPACE in text else text.split(" ") if "  " not in text and text[0] != " " else _PARTS.findall(" " + text) for text in texts]
        met = set().union(*parts)
        new = list(met.difference(self.known))
        self.known.update(zip(new, self.encode_words(new), strict=True))
        if len(self.known) > REMEMBERED:
            self.known = {word: self.known[word] for word in met}
        get = self.known.__getitem__
        return [b"".join(map(get, words)) for words in parts]

    def decode(self, rows: list[bytes]) -> list[str]:
        """Texts of rows of ids; the space that encoding puts in front goes."""
        ids = np.frombuffer(b"".join(rows), "<i4")
        sizes = self.text_sizes[ids]
        ends = np.append(0, np.cumsum(sizes))
        data = self.text_bytes[np.arange(ends[-1]) + np.repeat(self.text_starts[ids] - ends[:-1], sizes)].tobytes()
        cuts = ends[np.cumsum([0, *(len(row) // 4 for row in rows)])].tolist()
        return [data[a:b].decode(errors="replace").removeprefix(" ") for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=2)
def piece_encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder for a model."""
    return PieceEncoder(model)
