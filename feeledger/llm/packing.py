"""Packing tokenised documents into few sequences of a fixed length.

1. Tasks encode their documents, cut those that are too long, and number the pieces
   of each length they meet.
2. The counts of pieces by length (at most one per possible length) are planned into
   sequences: see :mod:`packing_plan`.
3. Every piece finds its place from its length and its rank among pieces of that length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.byte_bpe import encoding
from feeledger.llm.packing_plan import plan_sequences, slots
from feeledger.llm.storage import stored

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
ROWS_AT_ONCE = 512


def _pieces(ranks: bytes, added: dict[str, int], capacity: int, end_id: int, with_ids: bool):
    """Arrow batches of (doc_id, text) to pieces; ``place`` numbers a task's pieces of equal length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoding(ranks, tuple(added.items())), np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in (part.slice(i, ROWS_AT_ONCE) for part in batches for i in range(0, part.num_rows, ROWS_AT_ONCE)):
            rows = {name: [] for name in ("doc_id", "piece", "start", "length", "ids_crc32", "task", "place")}
            kept = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encoder.id_bytes(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    part = ids[4 * start : 4 * stop]
                    for name, value in zip(rows, (doc_id, piece, start, stop - start, zlib.crc32(part), task, seen[stop - start]), strict=True):
                        rows[name].append(value)
                    seen[stop - start] += 1
                    if with_ids:
                        kept.append(np.frombuffer(part, "<i4"))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(values, kind) for values, kind in zip(rows.values(), types, strict=True)]
            if with_ids:
                bounds = np.concatenate([[0], np.cumsum(rows["length"])]).astype(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(kept))))
            yield pa.RecordBatch.from_arrays(arrays, [*rows, *["ids"] * with_ids])

    return run


def _placed(places: np.ndarray):
    """Arrow batches with length and rank get their sequence and their offset in it."""
    order = places[:, 0] << 44 | places[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(k).to_numpy(zero_copy_only=False) for k in ("length", "rank"))
            slot = places[np.searchsorted(order, length << 44 | rank, "right") - 1]
            kept = [k for k in batch.schema.names if k != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in kept), pa.array(slot[:, 2] + rank - slot[:, 1]), pa.array(slot[:, 3])], [*kept, "sequence_id", "offset"]
            )

    return run


def pack_documents(
    docs: DataFrame,
    ranks: bytes,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = True,
    added: dict[str, int] | None = None,
) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``capacity`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; ``ranks`` is the content of the
    vocabulary's rank file, and ``added`` gives strings with ids of their own. A document is its token ids and ``end_id``, so a null or
    empty text is one token. Only a longer document is cut, into pieces of
    ``capacity`` tokens of which the first may be shorter. Repeated rows and rows
    without doc_id are packed like any other.

    Returns doc_id, piece, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers), ids if asked for, sequence_id and offset.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = PIECE_SCHEMA + ", ids array<int>" * with_ids
    pieces = stored(texts.mapInArrow(_pieces(ranks, added or {}, capacity, end_id, with_ids), schema), "pieces")
    by_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("pieces")), "piece_counts")
    counts = {row.length: row.pieces for row in by_task.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = slots(plan_sequences(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"]).withColumn("rank", F.col("before") + F.col("place"))
    columns = [f"{name} {kind}" for name, kind in pieces.dtypes if name not in ("task", "place")]
    ranked = ranked.select(*(c.split()[0] for c in columns), "rank")
    return ranked.mapInArrow(_placed(places), ", ".join([*columns, "sequence_id long", "offset long"]))
