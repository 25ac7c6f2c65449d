"""A sales listing of its own for every branch, for staff who open one branch at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.ids import numbered
from feeledger.operators.joins import with_branch_name
from feeledger.sources.versions import StoredTable, Version, commit, latest, write_parts


def listed_sales(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Every sale of a known branch with its branch's name and ``position``, its place there with the newest id first.

    Positions are counted over stretches of ids, so a branch with a large share of all
    sales is numbered by many tasks.
    """
    newest_first = with_branch_name(sales, branches).withColumn("_age", -F.col("sale_id"))
    return numbered(newest_first, "_age", "position", within=("branch_id",)).drop("_age")


def _listing(branch_id: int) -> str:
    return f"branch_{branch_id}"


def publish_listings(spark: SparkSession, sales: DataFrame, branches: DataFrame, root: str) -> Version:
    """Publish one table per branch, in folders of its own; a branch without sales gets an empty one."""
    base = latest(spark, root)
    rows = listed_sales(sales, branches)
    folders = write_parts(rows.withColumn("branch", F.col("branch_id")), root, "listings", "branch", ["position"])
    ids = [r["branch_id"] for r in branches.select("branch_id").distinct().collect()]
    schema = rows.schema.json()
    tables = {_listing(i): StoredTable(schema, [folders[str(i)]] if str(i) in folders else []) for i in ids}
    return commit(spark, Version(root.rstrip("/"), base.number), tables)


def read_listing(spark: SparkSession, listings: Version, branch_id: int) -> DataFrame:
    """The listing of one branch, newest sale first; files of other branches are not opened."""
    return listings.read(spark, _listing(branch_id)).orderBy("position")


def all_listings(spark: SparkSession, listings: Version) -> DataFrame:
    """The rows of all branches' listings."""
    tables = list(listings.tables.values())
    if not tables:
        raise ValueError("no branch has a listing")
    return StoredTable(tables[0].schema, [f for t in tables for f in t.folders]).read(spark)
