"""Stored sales totals per branch and day, brought up to date from what changed in the ledger.

The totals remember which files of ``customer_sales`` they count. To follow the ledger,
they subtract the sums of files that a newer version no longer has and add those of files
it has gained. Sales in untouched buckets are not read, and following the same version
twice changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.sources.versions import StoredTable, Version, commit, write_table

KEYS = ["branch_id", "sale_date"]
SUMS = {
    "sales_count": "bigint",
    "gross_sales": "decimal(22,2)",
    "received_amount": "decimal(22,2)",
    "pending_amount": "decimal(23,2)",
}


def _summed(rows: DataFrame, sign: int = 1) -> DataFrame:
    """Sums per branch and day, missing amounts as nothing, each times ``sign``."""
    found = rows.groupBy(*KEYS).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS])
    return found.select(*KEYS, *[(F.col(c) * sign).cast(kind).alias(c) for c, kind in SUMS.items()])


def sales_totals(sales: DataFrame) -> DataFrame:
    """Number of sales, gross, received and pending amount per branch id and sale date."""
    return _summed(sales.withColumn("sales_count", F.lit(1)))


def follow_ledger(spark: SparkSession, totals: Version, ledger: Version) -> Version:
    """The totals as of the sales of ``ledger``, published under their own root if anything changed."""
    new = ledger.tables["customer_sales"]
    old = totals.tables.get("customer_sales", StoredTable(new.schema, []))
    gained = [f for f in new.folders if f not in set(old.folders)]
    lost = [f for f in old.folders if f not in set(new.folders)]
    if "totals" in totals.tables and not gained and not lost:
        return totals
    changes = [(gained, 1), (lost, -1)]
    parts = [_summed(sales_totals(StoredTable(new.schema, folders).read(spark)), sign) for folders, sign in changes if folders]
    if "totals" in totals.tables:
        parts.append(totals.read(spark, "totals"))
    if not parts:
        parts = [sales_totals(new.read(spark))]
    merged = _summed(reduce(DataFrame.unionByName, parts)).where(F.col("sales_count") > 0)
    return commit(spark, totals, {"totals": write_table(merged, totals.root, "totals"), "customer_sales": new})
