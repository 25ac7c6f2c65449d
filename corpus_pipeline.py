"""A text corpus made ready for training: unsafe and poor documents go, repetition goes, the rest is packed.

Every stage takes (spark, docs, folder), works on all that the one before kept, and
is written as Parquet before the next one reads it. All but the last return the columns
they got, whatever others stand beside those of documents. An empty table stays empty,
repeated rows are treated one by one unless a stage says otherwise, and a null text
counts as an empty one.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.byte_bpe import added_tokens
from feeledger.llm.line_dedup import without_shared_lines
from feeledger.llm.near_duplicates import without_near_duplicates
from feeledger.llm.packing import pack_documents
from feeledger.llm.quality import KEEP, fitted_quality, score_quality
from feeledger.llm.storage import broadcast_if_small, stored, table, tokenizer_file
from feeledger.llm.toxicity import THRESHOLD, fitted_toxicity, score_toxicity


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rejected ids; rows without an id stay."""
    return docs.join(broadcast_if_small(stored(rejected.select("doc_id").distinct(), "rejected")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents below the toxicity threshold; of rows that share an id all go if one does."""
    model = fitted_toxicity(docs, table(spark, folder, "labels"))
    return _without(docs, score_toxicity(docs, model).where(F.col("score") >= THRESHOLD))


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of sufficient quality; of rows that share an id all go if one does."""
    model = fitted_quality(docs, table(spark, folder, "labels"))
    return _without(docs, score_quality(docs, model).where(F.col("score") < KEEP))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without lines that ten or more of them share; n_chars follows the text, and a null text stays null."""
    rows = docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    kept = without_shared_lines(rows, min_documents=10)
    text = F.when(F.col("text").isNotNull(), F.col("kept_text"))
    changed = {"text": text, "n_chars": F.when(F.col("n_dropped") > 0, F.char_length(text).cast("long")).otherwise(F.col("row.n_chars"))}
    return kept.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is alike in runs of five words; documents without words all stay."""
    return without_near_duplicates(docs, shingle_words=5, percent=80).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    ranks, vocabulary = (Path(tokenizer_file(f"byte_bpe_50k.{kind}")).read_bytes() for kind in ("tiktoken", "json"))
    return pack_documents(docs, ranks, added=added_tokens(vocabulary))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
