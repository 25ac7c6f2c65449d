"""Byte-level BPE token ids from a vocabulary's rank file."""

from __future__ import annotations

import base64
import json
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: The split pattern that belongs to the byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space this long is cut out before splitting, since the pattern would try every place in it.
LONG_GAP = 10_000
_GAP = re.compile(rf"[^\S\x1c-\x1f]{{{LONG_GAP},}}")


def added_tokens(vocabulary: bytes) -> dict[str, int]:
    """Strings that have an id of their own beside the merges, from the content of a vocabulary's JSON file."""
    return {token["content"]: token["id"] for token in json.loads(vocabulary)["added_tokens"]}


class ByteEncoder:
    """Encodes with one vocabulary, given as its ranks by token and its added tokens."""

    def __init__(self, ranks: dict[bytes, int], added: dict[str, int]):
        self.added = added
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.text = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("byte_bpe_whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> list[int]:
        """Ids of a text without added tokens. White space is one part, but for its last character if more follows."""
        ids, at = [], 0
        for gap in _GAP.finditer(text) if len(text) >= LONG_GAP else ():
            end = gap.end() - (gap.end() < len(text))
            ids += self.text.encode_ordinary(text[at : gap.start()]) + self.whole.encode_ordinary(text[gap.start() : end])
            at = end
        return ids + self.text.encode_ordinary(text[at:] if at else text)

    def id_bytes(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if self.split is None or not any(token in text for token in self.added):
            return np.array(self._ids(text), "<u4").tobytes()
        parts = self.split.split(text)
        ids = [[self.added[part]] if k % 2 else self._ids(part) for k, part in enumerate(parts)]
        return np.array(sum(ids, []), "<u4").tobytes()


@lru_cache(maxsize=2)
def encoding(ranks: bytes, added: tuple[tuple[str, int], ...] = ()) -> ByteEncoder:
    """This worker's encoder for a vocabulary, given as the content of its rank file and its added tokens."""
    vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return ByteEncoder(vocabulary, dict(added))
