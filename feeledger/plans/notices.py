"""Telling staff which bills payment changes have closed or reopened.

Notices come from a kept ledger: payments before and after a batch of changes are compared
in the buckets that the batch rewrote. Changes that an earlier run applied are skipped,
so nothing is told twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.ledger import status_expr
from feeledger.functions.text import is_super_admin
from feeledger.operators.sizing import bounded_broadcast
from feeledger.sources.versions import StoredTable, Version, commit, write_parts, write_table

COLUMNS = ["user_id", "email", "sale_id", "old_status", "new_status", "pending_amount"]


def _only_in(one: StoredTable, other: StoredTable) -> StoredTable:
    return StoredTable(one.schema, [f for f in one.folders if f not in set(other.folders)], one.stretch)


def changed_statuses(spark: SparkSession, before: Version, after: Version) -> DataFrame:
    """Sales that owe something in one version and nothing in the other, judged by the payments held in each."""
    old, new = (v.tables["payment_splits"] for v in (before, after))
    paid = [(_only_in(old, new), "old_paid"), (_only_in(new, old), "new_paid")]
    sales = _only_in(after.tables["customer_sales"], before.tables["customer_sales"]).read(spark).select("sale_id", "branch_id", "gross_sales")
    for table, name in paid:
        totals = table.read(spark).groupBy("sale_id").agg(F.sum("amount_paid").alias(name))
        sales = sales.join(totals, "sale_id", "left")
    owed = [F.col("gross_sales") - F.coalesce(F.col(name), F.lit(0)) for _, name in paid]
    statuses = sales.select(
        "sale_id",
        "branch_id",
        status_expr(owed[0]).alias("old_status"),
        status_expr(owed[1]).alias("new_status"),
        owed[1].cast("decimal(23,2)").alias("pending_amount"),
    )
    return statuses.where("old_status <> new_status")


def notices(statuses: DataFrame, users: DataFrame, branches: DataFrame) -> DataFrame:
    """One row for every user who may see a sale: Super Admins see all sales of known branches, others their branch's."""
    known = statuses.join(branches.select("branch_id").distinct(), "branch_id", "left_semi")
    everywhere = F.lit("every branch")
    told = users.select("user_id", "email", F.when(is_super_admin("role"), everywhere).otherwise(F.col("branch_id").cast("string")).alias("scope"))
    scopes = known.withColumn("scope", F.explode(F.array(everywhere, F.col("branch_id").cast("string"))))
    return scopes.join(bounded_broadcast(told, users.count()), "scope").select(*COLUMNS)


def queue_notices(spark: SparkSession, outbox: Version, rows: DataFrame) -> Version:
    """Add a batch of notices to the outbox: one message per user, a folder with all that the user is told.

    The table ``notices`` keeps the rows of all batches, ``messages`` the folders of the newest one.
    """
    written = write_table(rows, outbox.root, "notices")
    stored = written.read(spark)
    folders = write_parts(stored.withColumn("user", F.col("user_id")), outbox.root, "messages", "user", ["sale_id"])
    earlier = outbox.tables["notices"].folders if "notices" in outbox.tables else []
    notices_table = StoredTable(written.schema, earlier + written.folders)
    return commit(spark, outbox, {"notices": notices_table, "messages": StoredTable(written.schema, list(folders.values()))})
