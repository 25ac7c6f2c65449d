"""A Merkle manifest of a dataset: one digest for everything, and a short proof for every row.

Rows become leaves. Within each group the leaves stand in order, and every ``fanout``
consecutive nodes become one parent, until one is left; the groups' top nodes then become
the leaves of a last tree in the same way. A parent is made by a slot pivot: conditional
aggregates spread its children into one column per slot. All slots together are hashed;
all but the own one are the siblings that prove a child.

No step holds a group in one task: places are counted over sorted stretches, and parents
are dealt by group and place. Proofs go down level by level, one row per parent, and meet
the rows only where their first parents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.llm.storage import stored

#: Leaf columns of documents, in the order in which they are hashed.
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(columns: tuple[str, ...] = DOCUMENT_COLUMNS) -> Column:
    """SHA-256 of a row's columns: each its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [F.col(c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` (with a column ``tree``) and each one's place in its tree, from 0, with the tree's ``size``.

    Rows are sorted over many tasks and written. A small table of where each tree begins in
    each sorted part then gives the places, so no task numbers a whole tree.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "sorted_leaves")
    part = F.shiftright("at", 33)
    stretches = ranged.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    stretches = stretches.select("tree", "part", (earlier - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("size"))
    found = ranged.withColumn("part", part).join(stretches, ["tree", "part"])
    return found.withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _slots(fanout: int) -> list[str]:
    return [f"slot_{k}" for k in range(fanout)]


def parents(nodes: DataFrame, fanout: int, carried: str | None = None) -> DataFrame:
    """The next level: every ``fanout`` consecutive nodes of a tree in one row, a column each, and their digest.

    ``carried`` names a further column that is spread in the same way.
    """
    slot = F.pmod("place", F.lit(fanout))
    spread = [F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(_slots(fanout))]
    if carried:
        spread += [F.max(F.when(slot == k, F.col(carried))).alias(f"{carried}_{k}") for k in range(fanout)]
    up = nodes.groupBy("tree", F.expr(f"place div {fanout}").alias("place"), F.expr(f"(size + {fanout - 1}) div {fanout}").alias("size"))
    return up.agg(*spread).withColumn("digest", F.sha2(F.concat(*_filled(_slots(fanout))), 256))


def _filled(columns: list[str]) -> list[Column]:
    """The columns as text, empty where a last parent has fewer children."""
    return [F.lit("")] + [F.coalesce(F.col(c), F.lit("")) for c in columns]


def _children(rows: DataFrame, fanout: int, *more: str) -> DataFrame:
    """One row per child of ``rows``, with its ``steps``: its siblings before and after it, then its parent's steps."""
    names = _slots(fanout)
    children = []
    for k, name in enumerate(names):
        siblings = F.struct(F.concat(*_filled(names[:k])).alias("before"), F.concat(*_filled(names[k + 1 :])).alias("after"))
        child = F.struct(F.lit(k).alias("slot"), siblings.alias("siblings"), *(F.col(f"{c}_{k}").alias(c) for c in more))
        children.append(F.when(F.col(name).isNotNull(), child))
    spread = rows.withColumn("child", F.explode(F.array_compact(F.array(*children))))
    return spread.withColumn("steps", F.concat(F.array("child.siblings"), F.col("steps")))


def _grown(nodes: DataFrame, fanout: int, carried: str | None = None) -> list[DataFrame]:
    """All levels above ``nodes``. A tree takes part until one node is left of it."""
    levels = []
    size = nodes.agg(F.max("size")).first()[0] or 0
    while size > 1:
        nodes = stored(parents(nodes.where("size > 1"), fanout, None if levels else carried), "manifest_level")
        levels.append(nodes)
        size = -(-size // fanout)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of every tree."""
    tops = [level.where("size = 1").select("tree", "digest") for level in levels]
    found = tops[0]
    for top in tops[1:]:
        found = found.unionByName(top)
    return found


def _steps_down(levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``tree``, ``place`` and ``steps`` for the nodes of the first level; ``above`` has the steps of each tree's last node."""
    down = None
    for k in range(len(levels) - 1, -1, -1):
        tops = levels[k].where("size = 1").select("tree", "place").join(above, "tree")
        down = tops if down is None else down.unionByName(tops)
        if k:
            spread = _children(levels[k].join(down, ["tree", "place"]), fanout)
            place = F.col("place") * fanout + F.col("child.slot")
            down = stored(spread.select("tree", place.alias("place"), "steps", *above.columns[2:]), "manifest_steps")
    return down


def fold(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def prove_rows(
    docs: DataFrame,
    received: DataFrame | None = None,
    columns: tuple[str, ...] = DOCUMENT_COLUMNS,
    group: str = "source",
    key: str = "doc_id",
    fanout: int = 3,
) -> DataFrame:
    """One row per row of ``docs``: ``key``, leaf, subroot, root, steps, received_leaf, folded_root and verified.

    ``docs`` is the dataset as it was published. ``received`` holds the same columns as someone
    got them later; each of its rows is hashed and proved with the siblings of the row with
    the same key, and ``verified`` tells whether that leads to the published root. Without
    ``received``, and for keys that it lacks, the leaf itself is proved.

    Groups stand in byte order with NULL first, rows by key with NULL first. Rows that repeat a
    key stand by their digests. If received rows repeat a key with different content,
    the lowest digest counts. Other columns of ``docs`` take no part. An empty table gives no row.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col(key).alias("key"), leaf_digest(columns).alias("digest"))
    if received is None:
        leaves = leaves.withColumn("received", F.col("digest"))
    else:
        got = received.select(F.col(key).alias("got_key"), leaf_digest(columns).alias("received"))
        got = got.groupBy("got_key").agg(F.min("received").alias("received"))
        leaves = leaves.join(got, F.col("key").eqNullSafe(F.col("got_key")), "left").drop("got_key")
        leaves = leaves.withColumn("received", F.coalesce("received", "digest"))
    row = F.struct("key", F.col("digest").alias("leaf"), "received")
    nodes = placed(leaves, ["key", "digest"]).select("tree", "place", "size", "digest", row.alias("row"))

    # A group of one row has no parent: its leaf is its top.
    levels = _grown(nodes, fanout, "row")
    single = nodes.where("size = 1")
    tops = stored(_tops([single, *levels]), "manifest_tops")

    groups = placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"), ["key"])
    groups = groups.withColumn("row", F.struct("key", F.col("digest").alias("subroot")))
    upper = _grown(groups, fanout, "row")
    no_steps = F.array().cast(_STEPS)
    if upper:
        root = upper[-1].first()["digest"]
        start = upper[-1].select("tree", no_steps.alias("steps")).distinct()
        above = _children(upper[0].join(_steps_down(upper, start, fanout), ["tree", "place"]), fanout, "row")
        above = above.select(F.col("child.row.key").alias("tree"), "steps", F.col("child.row.subroot").alias("subroot"))
    else:
        top = tops.first()
        root = top["digest"] if top else None
        above = tops.select("tree", no_steps.alias("steps"), F.col("digest").alias("subroot"))
    above = stored(above, "manifest_groups")

    proved = single.join(above, "tree").select("row", "subroot", "steps")
    if levels:
        rows = _children(levels[0].join(_steps_down(levels, above, fanout), ["tree", "place"]), fanout, "row")
        proved = proved.unionByName(rows.select(F.col("child.row").alias("row"), "subroot", "steps"))
    folded = fold(F.col("row.received"), F.col("steps"))
    return proved.select(
        F.col("row.key").alias(key),
        F.col("row.leaf").alias("leaf"),
        "subroot",
        F.lit(root).cast("string").alias("root"),
        "steps",
        F.col("row.received").alias("received_leaf"),
        folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
