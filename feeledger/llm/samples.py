"""Bounded samples for fitting classifiers, and the fitting itself in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.storage import stored

#: Rows that a classifier is fitted on at most.
SAMPLE_ROWS = 8_000
#: Characters that a sample has at most beyond its first document, since one task holds it. Texts are taken whole.
SAMPLE_CHARS = 24_000_000
#: Documents that a sample of every label may have of each one, however many labels there are.
LABEL_ROWS = 100


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents whose labels are kept for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _place(seed: int) -> Column:
    """A number from 0 to 1 for each doc_id, the same each time."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))


def by_hash(df: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` rows of ``df``, the same ones each time, chosen by a hash of doc_id."""
    return df.where(_place(seed) < rows / max(1, df.count())).limit(2 * rows)


def affordable(sample: DataFrame) -> DataFrame:
    """As many documents of a sample (doc_id, text and label) as ``SAMPLE_CHARS`` allow, taken from all labels in turn.

    Long texts are as likely to stay as short ones. The sample is stored; only the lengths
    of its texts, whose number is bounded, are added up in one task.
    """
    sample = stored(sample.withColumn("row", F.monotonically_increasing_id()), "sample")
    turn = F.row_number().over(Window.partitionBy("label").orderBy(_place(9), "row"))
    sizes = sample.select("row", "doc_id", "label", F.char_length("text").alias("size")).withColumn("turn", turn)
    before = F.sum("size").over(Window.orderBy("turn", _place(9), "row")) - F.col("size")
    kept = sizes.withColumn("before", before).where(F.coalesce("before", F.lit(0)) < SAMPLE_CHARS).select("row")
    return sample.join(F.broadcast(kept), "row").drop("row")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """The columns of ``docs`` and ``label`` for at most about ``rows`` labelled documents that are not held out."""
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = by_hash(usable.groupBy("doc_id").agg(F.max(label).alias("label")), rows)
    return affordable(docs.join(F.broadcast(chosen), "doc_id").limit(2 * rows))


def sample_of_every_label(docs: DataFrame, label: str, rows: int = SAMPLE_ROWS) -> DataFrame:
    """doc_id, text and label of documents that are not held out, with every label that such a document with letters has.

    Labels are counted over all documents. Each label gets an equal part of ``rows``, but
    at least ``LABEL_ROWS``: about so many of its documents, or all if it has fewer.
    """
    usable = docs.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("doc_id", "text", F.col(label).alias("label")).where(F.col("text").rlike(r"\p{L}"))
    labelled = stored(usable.select("doc_id", "label").distinct(), "labelled")
    counts = stored(labelled.groupBy("label").agg(F.count("*").alias("documents")), "label_counts")
    most = max(LABEL_ROWS, rows // max(1, counts.count()))
    chosen = labelled.join(F.broadcast(counts), "label").where(_place(7) * F.col("documents") < most).select("doc_id", "label")
    sample = usable.join(F.broadcast(chosen), ["doc_id", "label"]).dropDuplicates(["doc_id", "label"])
    return affordable(sample.select("doc_id", "text", "label"))


def fit_in_task(fit: Callable[..., Any], *samples: DataFrame) -> Any:
    """The model that ``fit`` makes of bounded samples with the same columns, each given to it as an Arrow table.

    It is fitted in a task, so the driver holds neither the texts nor what fitting needs, only the model.
    """
    marked = [sample.withColumn("sample", F.lit(k)) for k, sample in enumerate(samples)]
    together = marked[0]
    for more in marked[1:]:
        together = together.unionByName(more)
    parts = len(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if found := list(batches):
            rows = pa.Table.from_batches(found)
            tables = [rows.filter(pc.equal(rows["sample"], k)) for k in range(parts)]
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(fit(*tables))], pa.binary())], ["model"])

    row = together.coalesce(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row["model"]) if row else fit(*[pa.table({name: [] for name in together.columns})] * parts)
