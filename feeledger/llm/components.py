"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each pass takes the smallest label among a node's neighbours and then the label
    of that label, so chains shorten geometrically. It stops when nothing changes.
    """
    both = stored(links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("near")), F.struct(F.col("b").alias("node"), F.col("a").alias("near")))).alias("e")).select("e.*"), "both_ways")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("near")).alias("component")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "near"), "near").groupBy("node").agg(F.min("component").alias("lower"))
        hooked = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "lower").alias("component"))
        target = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = hooked.join(target, "component", "left").select("node", "old", F.least("component", "further").alias("component"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "component")
        if moved.where("old <> component").isEmpty():
            return labels
