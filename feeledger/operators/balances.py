"""Keeping each sale's received amount, pending amount and status current.

Every change operator returns new DataFrames; nothing is modified in place.
They share :func:`rebalance`, which recomputes the touched sales from the
post-change payments and passes every other sale through unchanged.

Scale notes. Payments are the largest table and one sale may own a large share
of them. When the set of touched sales is small (counted, at most
``BROADCAST_ROW_LIMIT`` ids) it is broadcast: payments are filtered map-side and
partially aggregated before any shuffle, and the sales side joins against a
broadcast result without being shuffled. Otherwise all payments are aggregated
per sale first (map-side partial aggregation absorbs a hot sale) and the
touched keys join that aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.ledger import balance_columns, status_expr
from feeledger.functions.text import equals_folded, folded
from feeledger.operators.sizing import BROADCAST_ROW_LIMIT, bounded_broadcast
from feeledger.schemas import PAYMENT_COLUMNS, SALE_COLUMNS

CHANGE_TYPES = ("insert", "update", "delete")


@dataclass(frozen=True)
class LedgerUpdate:
    """New versions of the two fact tables after a change batch."""

    sales: DataFrame
    payments: DataFrame

    def overpaid(self) -> DataFrame:
        """Sales left with a received amount above their gross."""
        return self.sales.where(F.col("received_amount") > F.col("gross_sales"))


def sale_totals(payments: DataFrame, keys: DataFrame, bound: int | None = None) -> tuple[DataFrame, bool]:
    """(sale_id, _paid) for every distinct non-NULL key; _paid is NULL when nothing was paid.

    Returns the totals and whether they are small enough to broadcast. The key
    set's size is proven first, by ``bound`` (an upper bound the caller knows,
    such as the number of change rows) or else by counting the keys: up to
    BROADCAST_ROW_LIMIT ids it is broadcast and the payments are filtered and
    partially aggregated map-side; beyond that all payments are aggregated per
    sale before the keys join the result, so raw payments of a hot sale are
    never shuffled to one task.
    """
    k = keys.select("sale_id").where(F.col("sale_id").isNotNull()).distinct()
    small = (bound if bound is not None else k.count()) <= BROADCAST_ROW_LIMIT
    if small:
        k = F.broadcast(k)
        totals = payments.join(k, "sale_id", "left_semi").groupBy("sale_id").agg(
            F.sum("amount_paid").alias("_paid")
        )
    else:
        totals = payments.groupBy("sale_id").agg(F.sum("amount_paid").alias("_paid"))
    return k.join(totals, "sale_id", "left"), small


def rebalance(
    sales: DataFrame, payments: DataFrame, keys: DataFrame | None = None, bound: int | None = None
) -> DataFrame:
    """Recompute received, pending and status of the sales in ``keys`` (all when None).

    received_amount is the sum of the sale's non-null payment amounts (0.00 when
    none), so a stale stored value is replaced, not incremented. Payments of
    unknown sales touch nothing; sales not in ``keys`` keep their stored values.
    ``bound``, when given, is an upper bound on the number of keys.
    """
    if keys is None:
        totals = payments.groupBy("sale_id").agg(F.sum("amount_paid").alias("_paid"))
        joined = sales.join(totals, "sale_id", "left")
        touched = F.lit(True)
    else:
        totals, small = sale_totals(payments, keys, bound)
        marked = totals.withColumn("_touched", F.lit(True))
        joined = sales.join(F.broadcast(marked) if small else marked, "sale_id", "left")
        touched = F.col("_touched").isNotNull()
    recomputed = balance_columns(F.col("gross_sales"), F.coalesce(F.col("_paid"), F.lit(0)))
    return joined.withColumns(
        {name: F.when(touched, expr).otherwise(F.col(name)) for name, expr in recomputed.items()}
    ).select(*SALE_COLUMNS)


def reconcile_balances(sales: DataFrame, payments: DataFrame, sale_ids: DataFrame | None = None) -> DataFrame:
    """Recompute chosen sales (a DataFrame with a sale_id column), by default every sale."""
    return rebalance(sales, payments, sale_ids)


def stale_balances(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Sales whose stored received amount or status disagrees with their payments."""
    totals = payments.groupBy("sale_id").agg(F.sum("amount_paid").alias("_paid"))
    computed = F.coalesce(F.col("_paid"), F.lit(0).cast("decimal(22,2)"))
    computed_status = status_expr(F.col("gross_sales") - F.col("computed_received"))
    return (
        sales.select("sale_id", "gross_sales", "received_amount", "status")
        .join(totals, "sale_id", "left")
        .withColumn("computed_received", computed)
        .withColumn("computed_status", computed_status)
        .where(
            F.col("received_amount").isNull()
            | (F.col("received_amount") != F.col("computed_received"))
            | F.col("status").isNull()
            | (folded("status") != F.lower(F.col("computed_status")))
        )
        .select(
            "sale_id",
            F.col("received_amount").alias("stored_received"),
            "computed_received",
            F.col("status").alias("stored_status"),
            "computed_status",
        )
    )


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Each change_seq once; redelivered copies are identical, so any copy will do."""
    return changes.dropDuplicates(["change_seq"])


def new_payment_rows(changes: DataFrame, *more: str) -> DataFrame:
    """The payments as the changes leave them, with ``more`` columns of the changes."""
    return changes.select(
        "payment_id",
        F.col("new_sale_id").alias("sale_id"),
        F.col("new_payment_date").alias("payment_date"),
        F.col("new_amount").alias("amount_paid"),
        F.col("new_payment_method").alias("payment_method"),
        *more,
    )


@dataclass(frozen=True)
class PaymentChange:
    """The payments after a change batch, and the sales (at most ``bound``) that it touched."""

    payments: DataFrame
    touched: DataFrame
    bound: int

    def applied_to(self, sales: DataFrame) -> LedgerUpdate:
        return LedgerUpdate(rebalance(sales, self.payments, self.touched, bound=self.bound), self.payments)


def named_payments(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """``(payment_id, sale_id)`` of the stored payments that the changes name, at most one row per change and payment row."""
    ids = changes.select("payment_id").distinct()
    return payments.select("payment_id", "sale_id").join(
        bounded_broadcast(ids, changes.count()), "payment_id", "left_semi"
    )


def insert_payments(payments: DataFrame, changes: DataFrame, named: DataFrame | None = None) -> PaymentChange:
    """Append the inserted payments; they touch every sale they name."""
    rows = changes.where(F.col("change_type") == "insert")
    inserted = new_payment_rows(distinct_changes(rows))
    new_payments = payments.select(*PAYMENT_COLUMNS).unionByName(inserted)
    return PaymentChange(new_payments, inserted.select("sale_id"), rows.count())


def update_payments(payments: DataFrame, changes: DataFrame, named: DataFrame | None = None) -> PaymentChange:
    """Replace edited payments (the highest change_seq per payment wins); unknown ids change nothing.

    Both the sale that a payment left and the one it moved to are touched. ``named`` may
    carry a computed :func:`named_payments`, so that the payments are read once less.
    """
    rows = changes.where(F.col("change_type") == "update")
    bound = rows.count()
    new_cols = ["new_sale_id", "new_payment_date", "new_amount", "new_payment_method"]
    winning = (
        distinct_changes(rows)
        .groupBy("payment_id")
        .agg(F.max_by(F.struct(*new_cols), "change_seq").alias("_w"))
        .withColumn("_edited", F.lit(True))
    )
    # A bounded batch of edits is broadcast, so the payments are never shuffled.
    winning = bounded_broadcast(winning, bound)
    joined = payments.select(*PAYMENT_COLUMNS).join(winning, "payment_id", "left")
    edited = F.col("_edited").isNotNull()
    new_payments = joined.select(
        "payment_id",
        F.when(edited, F.col("_w.new_sale_id")).otherwise(F.col("sale_id")).alias("sale_id"),
        F.when(edited, F.col("_w.new_payment_date")).otherwise(F.col("payment_date")).alias("payment_date"),
        F.when(edited, F.col("_w.new_amount")).otherwise(F.col("amount_paid")).alias("amount_paid"),
        F.when(edited, F.col("_w.new_payment_method")).otherwise(F.col("payment_method")).alias("payment_method"),
    )
    before = payments.select("payment_id", "sale_id") if named is None else named
    hits = before.join(winning, "payment_id", "inner")
    touched = hits.select(F.explode(F.array("sale_id", "_w.new_sale_id")).alias("sale_id"))
    # Each edit names at most two sales.
    return PaymentChange(new_payments, touched, 2 * bound)


def delete_payments(payments: DataFrame, changes: DataFrame, named: DataFrame | None = None) -> PaymentChange:
    """Remove the deleted payments; the sales that lost them are touched."""
    rows = changes.where(F.col("change_type") == "delete")
    bound = rows.count()
    deleted = bounded_broadcast(rows.select("payment_id").distinct(), bound)
    before = payments.select("payment_id", "sale_id") if named is None else named
    return PaymentChange(
        payments.select(*PAYMENT_COLUMNS).join(deleted, "payment_id", "left_anti"),
        before.join(deleted, "payment_id", "left_semi").select("sale_id"),
        bound,
    )


def merge_payment_log(payments: DataFrame, changes: DataFrame, named: DataFrame | None = None) -> PaymentChange:
    """Merge the whole change log into the payments in change_seq order; every sale that a change names is touched.

    Only the last change of each payment decides its final row: a delete removes it,
    an insert sets it, and an update sets it only if the payment exists just before,
    which depends on the latest earlier insert or delete (or, when none, on whether
    the payment was stored). This is one aggregation per payment id instead of a
    sequential replay; a bounded log is broadcast, so the payments are filtered
    map-side and never shuffled.
    """
    rows = changes.where(F.col("change_type").isin(*CHANGE_TYPES))
    bound = rows.count()
    log = distinct_changes(rows)
    new_cols = ["new_sale_id", "new_payment_date", "new_amount", "new_payment_method"]
    per_payment = log.groupBy("payment_id").agg(
        F.max_by(F.struct("change_type", *new_cols), "change_seq").alias("_last"),
        F.max_by(
            "change_type", F.when(F.col("change_type") != "update", F.col("change_seq"))
        ).alias("_last_set_or_delete"),
    )
    last_type = F.col("_last.change_type")
    present = (
        F.when(last_type == "delete", F.lit(False))
        .when(last_type == "insert", F.lit(True))
        .when(F.col("_last_set_or_delete") == "insert", F.lit(True))
        .when(F.col("_last_set_or_delete") == "delete", F.lit(False))
        .otherwise(F.col("_stored").isNotNull())
    )
    changed_ids = bounded_broadcast(per_payment.select("payment_id"), bound)
    # Unchanged payments pass through a map-side anti join; only the changed
    # ones (at most one per change row) meet their decision.
    unchanged = payments.select(*PAYMENT_COLUMNS).join(changed_ids, "payment_id", "left_anti")
    before = payments.select("payment_id", "sale_id") if named is None else named
    stored_ids = before.join(changed_ids, "payment_id", "left_semi").select("payment_id", F.lit(True).alias("_stored"))
    decided = per_payment.join(bounded_broadcast(stored_ids, bound), "payment_id", "left")
    final_rows = new_payment_rows(decided.where(present).select("payment_id", "_last.*"))
    touched = log.select(F.explode(F.array("old_sale_id", "new_sale_id")).alias("sale_id"))
    return PaymentChange(unchanged.unionByName(final_rows), touched, 2 * bound)


def apply_payment_inserts(sales: DataFrame, payments: DataFrame, changes: DataFrame) -> LedgerUpdate:
    """Append inserted payments and rebalance every sale they name."""
    return insert_payments(payments, changes).applied_to(sales)


def apply_payment_updates(sales: DataFrame, payments: DataFrame, changes: DataFrame) -> LedgerUpdate:
    """Replace edited payments and rebalance both the sale each one left and the sale it moved to."""
    return update_payments(payments, changes).applied_to(sales)


def apply_payment_deletes(sales: DataFrame, payments: DataFrame, changes: DataFrame) -> LedgerUpdate:
    """Remove deleted payments and rebalance the sales that lost them (0.00 when none remain)."""
    return delete_payments(payments, changes).applied_to(sales)


def apply_payment_changes(sales: DataFrame, payments: DataFrame, changes: DataFrame) -> LedgerUpdate:
    """Merge the whole change log in change_seq order, then rebalance every sale that a change names."""
    return merge_payment_log(payments, changes).applied_to(sales)


def open_status(status_col: str = "status"):
    """Predicate: the stored status is 'Open' ignoring case and trailing spaces."""
    return F.coalesce(equals_folded(status_col, "Open"), F.lit(False))
