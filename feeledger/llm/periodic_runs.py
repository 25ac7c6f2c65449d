"""Finding stretches of text that repeat the same words over and over, and collapsing them.

A run is a stretch of words with period q (words q apart are the same) that no word
beside it continues. To find those with at least r repeats, it is enough to look, for every
period p, at each (r-1)p-th word: a run of that period has one of them in its first r-1
repeats. Where such a word equals the one p further on, the run is extended exactly both ways with the
grammar of :mod:`feeledger.llm.recompression`. The looked-at words thin out like 1/p, so
a text of n words needs about n log n / (r-1) looks, whatever it contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from feeledger.llm.recompression import Extensions
from feeledger.llm.text_arrays import text_blocks

#: Words that are looked at together, which bounds the memory of a search.
LOOKS = 1 << 21
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _looks(size: int, longest: int, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions and periods to look at in a sequence of ``size``, in parts."""
    periods = np.arange(1, longest + 1)
    counts = size // ((repeats - 1) * periods) + 1
    ends = np.cumsum(counts)
    low = 0
    while low < longest:
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + LOOKS, "right")))
        own = counts[low:high]
        period = np.repeat(periods[low:high], own)
        place = np.arange(len(period)) - np.repeat(np.cumsum(own) - own, own)
        at = place * (repeats - 1) * period
        inside = at + period < size
        yield at[inside], period[inside]
        low = high


def find_runs(words: np.ndarray, text: np.ndarray, longest: int, min_words: int, repeats: int) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start, in a sequence of numbered words.

    ``text`` tells to which text each word belongs, and ``longest`` is the largest period to
    look for. Between texts, and at both ends, stand numbers that occur once.
    """
    found = [np.zeros((0, 3), np.int64)]
    extensions = None
    for at, period in _looks(len(words), longest, repeats):
        same = (words[at] == words[at + period]) & (text[at] == text[at + period])
        at, period = at[same], period[same]
        if not len(at):
            continue
        extensions = extensions or Extensions(words)
        start = at - extensions.backward(at, at + period)
        end = at + period + extensions.forward(at, at + period)
        long = end - start >= np.maximum(min_words, repeats * period)
        found.append(np.unique(np.stack([start, end, period], 1)[long], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    # A stretch that has a period has its multiples too; the smallest comes first.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[first]


def _collapsed(texts: list[bytes | None], min_words: int, repeats: int) -> tuple[pa.Array, list[str]]:
    """Runs and collapsed text of each text."""
    split = [text.split() for text in texts]  # bytes are split at ASCII white space only
    counts = np.array([len(words) for words in split], np.int64)
    starts = np.cumsum(counts + 1) - counts
    codes = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode().indices.to_numpy()
    size = int(counts.sum()) + len(split) + 1
    sequence = np.arange(size, dtype=np.int64) + len(codes)  # numbers of their own between texts
    text = np.repeat(np.arange(len(split)), counts)
    places = np.arange(len(codes)) + text + 1
    sequence[places] = codes
    owner = np.full(size, -1)
    owner[places] = text

    runs = find_runs(sequence, owner, int(counts.max(initial=0)) // repeats, min_words, repeats)
    of_text = owner[runs[:, 0]]
    offsets = np.searchsorted(of_text, np.arange(len(split) + 1))
    columns = [runs[:, 0] - starts[of_text], runs[:, 1] - runs[:, 0], runs[:, 2]]
    lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN)))

    cover = np.zeros(size + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 1], -1)
    kept = np.cumsum(cover) == 0
    joined = []
    for k, words in enumerate(split):
        if offsets[k] < offsets[k + 1]:
            words = [w for w, keep in zip(words, kept[starts[k] : starts[k] + len(words)]) if keep]
        joined.append(b" ".join(words).decode())
    return lists, joined


def collapse_runs(docs: DataFrame, min_words: int = 6, repeats: int = 4) -> DataFrame:
    """``doc_id``, the ``runs`` of its text (start, length and period in words), and the text without repeats.

    A run has at least ``min_words`` words and ``repeats`` (two or more) times its period. In
    ``collapsed`` the words that are left stand one space apart; a word goes if it lies in any
    run behind that run's first period. Words are parted by ASCII white space and compared
    exactly. A null or blank text has no words and no runs. Rows that repeat a doc_id, or have
    none, are treated one by one; columns other than doc_id and text are left out.
    """
    if repeats < 2:
        raise ValueError("a run repeats its period at least twice")
    schema = StructType(
        [docs.schema["doc_id"], StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())]
    )

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            ids, texts = batch.column(0), batch.column(1)
            for row, data, ends in text_blocks(texts):
                raw = data.tobytes()
                lists, joined = _collapsed([raw[a:b] for a, b in zip(ends[:-1], ends[1:])], min_words, repeats)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(joined)), lists, pa.array(joined, pa.string())], names=["doc_id", "runs", "collapsed"]
                )

    return docs.select("doc_id", "text").mapInArrow(batches, schema)
