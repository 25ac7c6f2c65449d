"""SentencePiece encoding and decoding of text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.piece_encoder import piece_encoder

#: Texts are encoded in groups of about so many characters, or one by one if longer.
GROUP_CHARS = 4_000_000


def _groups(texts: list[str]) -> Iterator[tuple[int, int]]:
    start, chars = 0, 0
    for k, text in enumerate(texts):
        chars += len(text)
        if chars >= GROUP_CHARS:
            yield start, k + 1
            start, chars = k + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _encoded(model: bytes, check: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in _groups([text or "" for text in texts]):
                group = [text or "" for text in texts[start:stop]]
                rows = encoder.encode(group)
                bounds = pa.array(np.cumsum([0, *(len(row) // 4 for row in rows)]).astype(np.int32))
                arrays = [batch.column("doc_id").slice(start, stop - start), pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(rows), "<i4")))]
                if check:
                    arrays.append(pa.array([a == b for a, b in zip(encoder.decode(rows), group, strict=True)]))
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "ids", *["round_trip"] * check])

    return run


def encode_pieces(docs: DataFrame, model: bytes, check: bool = False) -> DataFrame:
    """doc_id, n_ids and ids of every row of ``docs``, which needs doc_id and text; ``model`` is the model file's content.

    A null or empty text has no ids. Letters that the model lacks are spelled in
    bytes. With ``check``, ``round_trip`` tells whether the ids decode to the text; only
    texts that hold the model's own space sign do not.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(_encoded(model, check), "doc_id long, ids array<int>" + ", round_trip boolean" * check)
    return found.select("doc_id", F.size("ids").alias("n_ids"), *found.columns[1:])


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of every row of ``encoded``, which needs doc_id and ids; null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(model)
        for batch in batches:
            rows = [np.array(ids or [], "<i4").tobytes() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(encoder.decode(rows), pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")
