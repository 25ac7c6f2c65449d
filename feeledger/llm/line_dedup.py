"""Removing lines that many documents share, with levelled runs of line hashes.

A store keeps, on shared storage, sorted runs of (line hash, number of documents).
Each new batch of documents is anti-joined with the lines already known to be
frequent; what remains is counted and becomes a run of level 0. When a level has
``FAN_IN`` runs they are merged into one of the next level, and lines that have
reached the limit move to the frequent lines. So a line is written once per level,
and a batch never rereads the texts of earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.llm.storage import broadcast_if_small, stored

#: Runs of one level that are merged into a run of the next.
FAN_IN = 4
#: Parts in which a whole table is added to a store; the later ones meet merged runs.
BATCHES = FAN_IN + 2
ASCII_SPACE = " \t\n\u000b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def line_hash(line: Column) -> Column:
    """Hash of a line without ASCII white space at its ends and with A-Z in lower case; null for a blank line."""
    key = F.btrim(line, F.lit(ASCII_SPACE))
    key = F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, UPPER, LOWER))
    return F.when(F.char_length(key) > 0, F.xxhash64(key))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


@dataclass
class LineStore:
    """Levelled runs of line counts for one limit; ``levels[k]`` holds the runs of level k."""

    min_documents: int
    levels: list[list[DataFrame]] = field(default_factory=list)
    frequent: list[DataFrame] = field(default_factory=list)

    def frequent_lines(self) -> DataFrame | None:
        """Hashes of the lines known to be frequent, each once; None before the first merge."""
        return reduce(DataFrame.unionByName, self.frequent) if self.frequent else None

    def add(self, hashes: DataFrame) -> None:
        """Add a batch of documents, given as rows with ``hashes``, the line hashes of one document."""
        lines = hashes.select(F.explode(F.array_distinct("hashes")).alias("line")).where("line is not null")
        if self.frequent:
            lines = lines.join(self.frequent_lines(), "line", "left_anti")
        self._place(0, lines.groupBy("line").agg(F.count("*").alias("documents")))

    def _place(self, level: int, run: DataFrame) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), f"line_run_{level}"))
        if len(self.levels[level]) >= FAN_IN:
            self.merge(level)

    def merge(self, level: int) -> None:
        """Merge the runs up to ``level`` into one of the next, and set apart the lines that are now frequent."""
        runs = [run for own in self.levels[: level + 1] for run in own]
        if not runs:
            return
        self.levels[: level + 1] = [[] for _ in range(level + 1)]
        merged = reduce(DataFrame.unionByName, runs).groupBy("line").agg(F.sum("documents").alias("documents"))
        merged = stored(merged.sortWithinPartitions("line"), "merged_lines")
        self.frequent.append(merged.where(F.col("documents") >= self.min_documents).select("line"))
        while len(self.levels) <= level + 1:
            self.levels.append([])
        self.levels[level + 1].append(merged.where(F.col("documents") < self.min_documents))

    def finish(self) -> DataFrame:
        """Merge all levels and return the frequent lines."""
        self.merge(len(self.levels) - 1)
        return self.frequent_lines()


def without_shared_lines(docs: DataFrame, min_documents: int = 10) -> DataFrame:
    """``docs`` with kept_text, n_lines and n_dropped, which replace columns of these names.

    Lines end at a line break; a null or empty text is one empty line. A line found
    in at least ``min_documents`` rows (compared without white space at its ends and
    without ASCII case) is dropped wherever it stands, blank lines never. The other
    lines stay as they are. Rows that repeat a doc_id count as documents of their own.
    """
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(BATCHES))
    hashed = docs.select("doc_id", batch.cast("int").alias("batch"), F.transform(_lines(F.col("text")), line_hash).alias("hashes"))
    hashed = stored(hashed, "line_hashes")
    store = LineStore(min_documents)
    for k in range(BATCHES):
        store.add(hashed.where(F.col("batch") == k))
    frequent = broadcast_if_small(store.finish())

    marked = hashed.select("doc_id", F.explode(F.array_distinct("hashes")).alias("line")).join(frequent, "line")
    marked = marked.groupBy("doc_id").agg(F.collect_set("line").alias("shared")).select(F.struct("*").alias("marked"))
    # The documents travel as one column, so that theirs may have any names.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    joined = rows.join(marked, F.col("row.doc_id").eqNullSafe(F.col("marked.doc_id")), "left")
    lines = _lines(F.col("row.text"))
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("marked.shared", line_hash(line)), F.lit(False)))
    joined = joined.withColumn("kept", F.when(F.col("marked").isNotNull(), kept))
    n_lines = F.size(lines).cast("long")
    whole = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    found = {
        "kept_text": F.when(F.col("kept").isNull(), whole).otherwise(F.array_join("kept", "\n")),
        "n_lines": n_lines,
        "n_dropped": F.when(F.col("kept").isNull(), F.lit(0)).otherwise(n_lines - F.size("kept")).cast("long"),
    }
    return joined.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in found), *(x.alias(name) for name, x in found.items()))
