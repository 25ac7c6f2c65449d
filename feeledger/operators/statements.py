"""What happened to each payment and sale: statements, edit history, double entries and collection speed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.functions.text import folded
from feeledger.operators.balances import CHANGE_TYPES, distinct_changes, new_payment_rows
from feeledger.operators.sizing import bounded_broadcast
from feeledger.schemas import PAYMENT_COLUMNS

SUM_MONEY = "decimal(22,2)"
SUM_PENDING = "decimal(23,2)"


def sale_statements(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Every instalment of every sale in order, with the total paid so far and what is left to pay.

    Instalments are ordered by date and then payment_id; a NULL amount counts as 0.
    Totals are carried forward from day to day and then within a day, so the many
    instalments of one large sale are spread over tasks by their day.
    """
    amount = F.coalesce("amount_paid", F.lit(0))
    days = payments.groupBy("sale_id", "payment_date").agg(F.sum(amount).alias("_day_paid"), F.count(F.lit(1)).alias("_day_count"))
    earlier = Window.partitionBy("sale_id").orderBy("payment_date").rowsBetween(Window.unboundedPreceding, -1)
    before = days.select(
        "sale_id",
        "payment_date",
        F.coalesce(F.sum("_day_paid").over(earlier), F.lit(0)).alias("_paid_before"),
        F.coalesce(F.sum("_day_count").over(earlier), F.lit(0)).alias("_count_before"),
    ).join(sales.select("sale_id", "gross_sales"), "sale_id")
    in_day = Window.partitionBy("sale_id", "payment_date").orderBy("payment_id", "amount_paid")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = payments.select(
        "payment_id", "sale_id", "payment_date", "amount_paid", F.sum(amount).over(so_far).alias("_paid"), F.row_number().over(in_day).alias("_place")
    ).join(before, ["sale_id", "payment_date"])
    paid = (F.col("_paid_before") + F.col("_paid")).cast(SUM_MONEY)
    return rows.select(
        "payment_id",
        "sale_id",
        (F.col("_count_before") + F.col("_place")).cast("long").alias("instalment_no"),
        "payment_date",
        "amount_paid",
        paid.alias("paid_to_date"),
        (F.col("gross_sales") - paid).cast(SUM_PENDING).alias("balance_left"),
    )


def double_entries(payments: DataFrame) -> DataFrame:
    """Payments that repeat the sale, date, amount and method of one with a lower payment_id.

    Methods are compared ignoring case and trailing spaces. Only groups with several
    payments, found by a partial aggregation, meet the payments again.
    """
    keys = ["sale_id", "payment_date", "amount_paid", "_method"]
    rows = payments.select("payment_id", "sale_id", "payment_date", "amount_paid", folded("payment_method").alias("_method"))
    groups = rows.groupBy(*keys).agg(F.min("payment_id").alias("first_payment_id"), F.max("payment_id").alias("_last"))
    groups = groups.where("first_payment_id < _last").drop("_last").withColumnsRenamed({k: f"{k}_of_group" for k in keys})
    alike = F.col("payment_id") > F.col("first_payment_id")
    for key in keys:
        alike &= F.col(key).eqNullSafe(F.col(f"{key}_of_group"))
    return rows.join(groups, alike).select("payment_id", "first_payment_id", "sale_id", "payment_date", "amount_paid")


def payment_history(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Every state each payment has had, numbered, with the times from and until which it held.

    The stored payment is the first state (valid_from NULL) and the change log is
    applied in change_seq order: inserts and updates make a state, deletes end one, and
    updates and deletes of an absent payment do nothing. Payments that the log does
    not name pass through without a shuffle while the log is small.
    """
    rows = changes.where(F.col("change_type").isin(*CHANGE_TYPES))
    log = distinct_changes(rows)
    named = bounded_broadcast(log.select("payment_id").distinct(), rows.count())
    stored = payments.select(*PAYMENT_COLUMNS)
    never = F.lit(None).cast("timestamp")
    untouched = stored.join(named, "payment_id", "left_anti").select(
        "payment_id", F.lit(1).cast("long").alias("version"), *PAYMENT_COLUMNS[1:], never.alias("valid_from"), never.alias("valid_to")
    )
    first = stored.join(named, "payment_id", "left_semi").select(
        *PAYMENT_COLUMNS, F.lit(None).cast("long").alias("_seq"), F.lit("insert").alias("_type"), never.alias("valid_from")
    )
    later = new_payment_rows(log, "change_seq", "change_type", "changed_at")
    events = first.unionByName(later.withColumnsRenamed({"change_seq": "_seq", "change_type": "_type", "changed_at": "valid_from"}))
    order = Window.partitionBy("payment_id").orderBy("_seq")
    set_or_deleted = F.when(F.col("_type") != "update", F.col("_type"))
    before = F.last(set_or_deleted, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    in_force = events.withColumn("_before", before).where((F.col("_type") == "insert") | (F.col("_before") == "insert"))
    states = F.count(F.when(F.col("_type") != "delete", F.lit(1))).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = in_force.withColumns({"version": states, "valid_to": F.lead("valid_from").over(order)}).where(F.col("_type") != "delete")
    return untouched.unionByName(numbered.select(*untouched.columns))


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def collection_curve(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """For the sales of each month, the money collected by each later month and its share of their gross.

    Payments are summed per sale and month before they meet the sales; what follows
    has at most one row per pair of months. Money paid before the sale's month
    counts from month 0 on.
    """
    latest = payments.agg(F.max(_month_number("payment_date")).alias("m")).first()["m"]
    by_month = sales.groupBy(F.trunc("sale_date", "month").alias("sale_month")).agg(F.sum("gross_sales").cast(SUM_MONEY).alias("gross_sales"))
    last = F.greatest(F.lit(latest) - _month_number("sale_month"), F.lit(0)) if latest is not None else F.lit(0)
    grid = by_month.withColumn("months_since", F.explode(F.sequence(F.lit(0), last)))
    per_sale = payments.groupBy("sale_id", _month_number("payment_date").alias("_paid_month")).agg(F.sum("amount_paid").alias("_paid"))
    since = F.greatest(F.col("_paid_month") - _month_number("sale_date"), F.lit(0))
    paid = (
        per_sale.join(sales.select("sale_id", "sale_date"), "sale_id")
        .groupBy(F.trunc("sale_date", "month").alias("sale_month"), since.alias("months_since"))
        .agg(F.sum("_paid").alias("_paid"))
    )
    so_far = Window.partitionBy("sale_month").orderBy("months_since").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    collected = F.coalesce(F.sum("_paid").over(so_far), F.lit(0)).cast(SUM_MONEY)
    share = F.when(F.col("gross_sales") > 0, F.col("collected").cast("double") / F.col("gross_sales").cast("double") * 100)
    return (
        grid.join(paid, ["sale_month", "months_since"], "left")
        .withColumn("collected", collected)
        .select("sale_month", "months_since", "gross_sales", "collected", F.coalesce(share, F.lit(0.0)).alias("collected_percent"))
    )
