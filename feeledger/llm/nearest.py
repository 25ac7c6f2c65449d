"""Nearest vectors by inner product, with a vantage-point tree in each shard.

Inner products become distances when every stored vector gets one more coordinate
that brings it to a common length: the nearest point is then the one with the largest
inner product. A vantage-point tree splits a shard by distance from a chosen point,
and the triangle inequality tells which side cannot hold anything nearer than what
is already found. Distances are shrunk by ``slack`` before that test: 1 gives exact
results, more prunes harder and may miss some.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.storage import stored

#: Vectors in a shard, and queries in a block, on average.
SHARD_ROWS, QUERY_ROWS = 4_000, 4_000
LEAF_ROWS = 128
SLACK = 1.0


@dataclass
class Node:
    """Rows ``start`` to ``stop`` of the tree's order; an inner node splits them at ``middle``."""

    start: int
    stop: int
    point: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """The order of the points' rows in the tree, and its root."""
    order = np.arange(len(points))
    random = np.random.default_rng(11)

    def split(start: int, stop: int) -> Node:
        if stop - start <= LEAF_ROWS:
            return Node(start, stop)
        own = order[start:stop]
        point = points[own[random.integers(len(own))]]
        away = np.sqrt(((points[own] - point) ** 2).sum(axis=1))
        middle = len(own) // 2
        by_distance = np.argpartition(away, middle)
        radius = float(away[by_distance[middle]])
        if away.max() == away.min():
            return Node(start, stop)
        order[start:stop] = own[by_distance]
        return Node(start, stop, point, radius, split(start, start + middle), split(start + middle, stop))

    return order, split(0, len(points))


class Found:
    """The ``k`` best rows of each query so far, by score and then by smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.vectors, self.ids, self.k = queries, query_ids, vectors, ids, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)

    def look(self, active: np.ndarray, start: int, stop: int) -> None:
        """Compare the active queries with rows of the tree's order, one product after the other in the same way."""
        for first in range(start, stop, LEAF_ROWS):
            rows = slice(first, min(stop, first + LEAF_ROWS))
            scores = np.einsum("qd,vd->qv", self.queries[active], self.vectors[rows])
            ids = np.broadcast_to(self.ids[rows], scores.shape)
            scores = np.where(ids == self.query_ids[active, None], -np.inf, scores)
            better = (scores >= self.scores[active, -1:]).any(axis=1)
            some = active[better]
            scores = np.concatenate([self.scores[some], scores[better]], axis=1)
            ids = np.where(np.isneginf(scores), np.iinfo(np.int64).max, np.concatenate([self.found[some], ids[better]], axis=1))
            best = np.lexsort((ids, -scores), axis=1)[:, : self.k]
            self.scores[some] = np.take_along_axis(scores, best, axis=1)
            self.found[some] = np.take_along_axis(ids, best, axis=1)


def search(tree: Node, fresh: Callable[[], Found], length: float, slack: float) -> Found:
    """The best rows of each query in the tree; ``length`` is that of the padded points."""
    first, found = fresh(), fresh()
    norms = (found.queries**2).sum(axis=1)
    padded = np.concatenate([found.queries, np.zeros((len(norms), 1))], axis=1)

    def descend(node: Node, active: np.ndarray) -> None:
        """Look only where each query itself would be."""
        if len(active) and node.point is None:
            first.look(active, node.start, node.stop)
        elif len(active):
            inside = ((padded[active] - node.point) ** 2).sum(axis=1) < node.radius**2
            descend(node.inner, active[inside])
            descend(node.outer, active[~inside])

    def visit(node: Node, active: np.ndarray) -> None:
        """Look wherever something as near as the worst row kept may be."""
        if len(active) and node.point is None:
            found.look(active, node.start, node.stop)
        elif len(active):
            away = np.sqrt(((padded[active] - node.point) ** 2).sum(axis=1))
            for side, gap in ((node.inner, away - node.radius), (node.outer, node.radius - away)):
                worst = np.maximum(found.scores[active, -1], first.scores[active, -1])
                reach = np.sqrt(np.maximum(norms[active] + length**2 - 2 * worst, 0)) / slack
                visit(side, active[gap <= reach + 1e-9])

    everyone = np.arange(len(norms))
    descend(tree, everyone)
    visit(tree, everyone)
    return found


def _searched(k: int, slack: float):
    """One cell of a shard and a query block to the best rows of that shard."""

    def run(cell: pd.DataFrame) -> pd.DataFrame:
        asked = cell["is_query"].to_numpy()
        vectors = np.stack(cell["vector"].to_numpy()).astype(float)
        ids = cell["vec_id"].to_numpy()
        stored_rows, queries = vectors[~asked], vectors[asked]
        if not len(stored_rows) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})
        squares = (stored_rows**2).sum(axis=1)
        points = np.concatenate([stored_rows, np.sqrt(squares.max() - squares)[:, None]], axis=1)
        order, tree = build_tree(points)
        sorted_rows, sorted_ids = stored_rows[order], ids[~asked][order]
        found = search(tree, lambda: Found(queries, ids[asked], sorted_rows, sorted_ids, k), float(np.sqrt(squares.max())), slack)
        full = found.found < np.iinfo(np.int64).max
        return pd.DataFrame({"query_id": np.repeat(ids[asked], full.sum(axis=1)), "vec_id": found.found[full], "score": found.scores[full]})

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, slack: float = SLACK) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables need ``vec_id`` and ``embedding``. A query's own row is left out, and
    ties go to the smaller vec_id. Vectors that are null, zero or hold a null or
    non-finite component take no part; nor do rows without vec_id. Vectors are compared with
    those of the same length only. Of rows that repeat
    a vec_id one is used.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform(F.col("embedding"), lambda x: x.cast("double"))
        df = df.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null and vector is not null")
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
        return df.where(fine).groupBy("vec_id").agg(F.min("vector").alias("vector"))

    rows, asked = stored(usable(vectors), "vectors"), stored(usable(queries), "queries")
    shards, blocks = max(1, round(rows.count() / SHARD_ROWS)), max(1, round(asked.count() / QUERY_ROWS))
    shard, block = F.pmod(F.xxhash64("vec_id"), F.lit(shards)), F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    held = rows.select("vec_id", "vector", F.lit(False).alias("is_query"), shard.alias("shard"), every(blocks).alias("block"))
    wanted = asked.select("vec_id", "vector", F.lit(True).alias("is_query"), every(shards).alias("shard"), block.alias("block"))
    cells = held.unionByName(wanted)
    found = cells.groupBy(F.size("vector"), "shard", "block").applyInPandas(_searched(k, slack), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
