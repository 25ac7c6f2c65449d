"""Revenue, collection and trend aggregates.

Per-branch reports aggregate sales by ``branch_id`` first and only then join the
(at most one row per branch) partial result to branches and regroup by name.
The join therefore never sees the fact table, and skew on a flagship branch is
absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from feeledger.functions.text import PAYMENT_METHODS, canonical

SUM_MONEY = "decimal(22,2)"
SUM_PENDING = "decimal(23,2)"


def total_gross_sales(sales: DataFrame) -> DataFrame:
    """One row: the sum of every sale's gross amount (NULL on an empty table)."""
    return sales.agg(F.sum("gross_sales").alias("total_gross_sales"))


def total_received_amount(sales: DataFrame) -> DataFrame:
    """One row: the sum of the stored received amounts, NULLs skipped."""
    return sales.agg(F.sum("received_amount").alias("total_received_amount"))


def total_pending_amount(sales: DataFrame) -> DataFrame:
    """One row: the sum of the stored pending amounts, NULLs skipped."""
    return sales.agg(F.sum("pending_amount").alias("total_pending_amount"))


def average_gross_sales(sales: DataFrame) -> DataFrame:
    """One row: mean gross per sale as decimal(16,6), rounded half up."""
    return sales.agg(F.avg("gross_sales").alias("average_gross_sales"))


def _by_branch_name(sales: DataFrame, branches: DataFrame, measures: dict[str, tuple[str, str]]) -> DataFrame:
    """Aggregate sales per branch name, joining only a per-branch_id partial result.

    ``measures`` maps an output name to (kind, column) with kind 'sum' or 'count'.
    Sums are re-cast to the type a single-level sum would have.
    """
    partial_aggs = []
    final_aggs = []
    for out, (kind, column) in measures.items():
        if kind == "count":
            partial_aggs.append(F.count(column).alias(out))
            final_aggs.append(F.sum(out).cast(LongType()).alias(out))
        else:
            partial_aggs.append(F.sum(column).alias(out))
            result_type = SUM_PENDING if column == "pending_amount" else SUM_MONEY
            final_aggs.append(F.sum(out).cast(result_type).alias(out))
    per_branch = sales.groupBy("branch_id").agg(*partial_aggs)
    return (
        per_branch.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")
        .groupBy("branch_name")
        .agg(*final_aggs)
    )


def gross_sales_by_branch(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Total gross per exact branch name; namesakes merge, branches without sales are absent."""
    return _by_branch_name(sales, branches, {"total_gross_sales": ("sum", "gross_sales")})


def branch_product_mix(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Gross per branch name and product, both exactly as stored, and its percentage of the branch name's total.

    A branch name whose total is not above 0 has shares of 0. Sales are summed per
    branch id and product first, so only that small result is joined and ranked.
    """
    per_product = sales.groupBy("branch_id", "product_name").agg(F.sum("gross_sales").alias("gross_sales"))
    named = per_product.join(branches.select("branch_id", "branch_name"), "branch_id")
    mix = named.groupBy("branch_name", "product_name").agg(F.sum("gross_sales").cast(SUM_MONEY).alias("gross_sales"))
    total = F.sum("gross_sales").over(Window.partitionBy("branch_name")).cast("double")
    share = F.when(total > 0, F.col("gross_sales").cast("double") / total * 100).otherwise(0.0)
    return mix.withColumn("share_percent", share)


def sales_count_by_branch(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Number of sales per exact branch name."""
    return _by_branch_name(sales, branches, {"total_sales_count": ("count", "sale_id")})


def branch_receivables(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch name: sales count and gross, received and pending totals from stored balances."""
    return _by_branch_name(
        sales,
        branches,
        {
            "sales_count": ("count", "sale_id"),
            "total_gross": ("sum", "gross_sales"),
            "total_received": ("sum", "received_amount"),
            "total_pending": ("sum", "pending_amount"),
        },
    )


def payment_total_by_sale(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Sum of instalments per sale that has payments; unpaid sales and orphan payments are absent.

    Payments are aggregated before the join, so a sale with very many instalments
    is reduced map-side and the join sees one row per sale on each side.
    """
    totals = payments.groupBy("sale_id").agg(F.sum("amount_paid").alias("total_payment"))
    return sales.select("sale_id", "name").join(totals, "sale_id", "inner").select(
        "sale_id", "name", "total_payment"
    )


def collection_by_payment_method(payments: DataFrame) -> DataFrame:
    """Money collected per method; listed methods merge across case and trailing spaces."""
    return payments.groupBy(canonical("payment_method", PAYMENT_METHODS).alias("payment_method")).agg(
        F.sum("amount_paid").alias("total_collection")
    )


def daily_sales_trend(sales: DataFrame) -> DataFrame:
    """Gross per sale date, ascending; days without sales are absent."""
    return sales.groupBy("sale_date").agg(F.sum("gross_sales").alias("daily_sales")).orderBy("sale_date")


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Gross per calendar month, ascending by year then month."""
    return (
        sales.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.sum("gross_sales").alias("total_sales"))
        .orderBy("year", "month")
    )


def next_sale_id(sales: DataFrame) -> DataFrame:
    """One row: the highest sale id plus one, or 1 for an empty table."""
    return sales.agg((F.coalesce(F.max("sale_id"), F.lit(0).cast(LongType())) + 1).alias("next_sale_id"))


# Upper bounds (days since the sale, inclusive) of the receivables aging buckets.
AGING_BUCKETS = [(30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180")]
AGING_OLDEST = "181+"
AGING_FUTURE = "dated_after_as_of"


def receivables_aging(sales: DataFrame, branches: DataFrame, as_of) -> DataFrame:
    """Money still owed per branch name and age bucket (days from sale date to as_of).

    Only sales with stored pending above 0 count; sales dated after as_of form
    their own bucket. Aggregated per (branch_id, bucket) before the branch join.
    """
    age = F.datediff(as_of if not isinstance(as_of, str) else F.lit(as_of), F.col("sale_date"))
    bucket = F.when(age < 0, F.lit(AGING_FUTURE))
    for upper, label in AGING_BUCKETS:
        bucket = bucket.when(age <= upper, F.lit(label))
    bucket = bucket.otherwise(F.lit(AGING_OLDEST))
    per_branch = (
        sales.where(F.col("pending_amount") > 0)
        .groupBy("branch_id", bucket.alias("age_bucket"))
        .agg(F.count("sale_id").alias("sales_count"), F.sum("pending_amount").alias("total_pending"))
    )
    return (
        per_branch.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")
        .groupBy("branch_name", "age_bucket")
        .agg(
            F.sum("sales_count").cast(LongType()).alias("sales_count"),
            F.sum("total_pending").cast(SUM_PENDING).alias("total_pending"),
        )
    )


def monthly_collections(payments: DataFrame) -> DataFrame:
    """Money collected and instalments received per calendar month of payment, ascending."""
    return (
        payments.groupBy(F.year("payment_date").alias("year"), F.month("payment_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("payments_count"), F.sum("amount_paid").alias("total_collected"))
        .orderBy("year", "month")
    )


def customer_balances(sales: DataFrame) -> DataFrame:
    """Per repeat customer (name and mobile number as stored): sales count and gross, received, pending totals.

    Repeat customers have more than one sale. Sales without a name or a mobile
    number (null or blank) belong to no known customer and are left out.
    """
    known = (F.trim("name") != "") & (F.trim("mobile_number") != "")
    return sales.where(known).groupBy("name", "mobile_number").agg(
        F.count("sale_id").alias("sales_count"),
        F.sum("gross_sales").alias("total_gross"),
        F.sum("received_amount").alias("total_received"),
        F.sum("pending_amount").alias("total_pending"),
    ).where("sales_count > 1")


def collections_by_branch(sales: DataFrame, payments: DataFrame, branches: DataFrame) -> DataFrame:
    """Instalments and money collected per branch name and payment method.

    Payments are reduced per (sale, method) before meeting the sales, so the
    join sees a few rows per sale however many instalments one sale has; the
    per-branch result is joined to the branch table and regrouped by name.
    Payments of unknown sales and sales of missing branches are left out.
    """
    per_sale = payments.groupBy(
        "sale_id", canonical("payment_method", PAYMENT_METHODS).alias("payment_method")
    ).agg(F.count(F.lit(1)).alias("payments_count"), F.sum("amount_paid").alias("total_collected"))
    per_branch = (
        per_sale.join(sales.select("sale_id", "branch_id"), "sale_id", "inner")
        .groupBy("branch_id", "payment_method")
        .agg(F.sum("payments_count").alias("payments_count"), F.sum("total_collected").alias("total_collected"))
    )
    return (
        per_branch.join(branches.select("branch_id", "branch_name"), "branch_id", "inner")
        .groupBy("branch_name", "payment_method")
        .agg(
            F.sum("payments_count").cast(LongType()).alias("payments_count"),
            F.sum("total_collected").cast(SUM_MONEY).alias("total_collected"),
        )
    )


def overdue_open_sales(sales: DataFrame, payments: DataFrame, as_of, days: int = 60) -> DataFrame:
    """Open sales with money owed whose last payment (or, unpaid, the sale itself) is more
    than ``days`` days before as_of."""
    last = payments.groupBy("sale_id").agg(F.max("payment_date").alias("last_payment_date"))
    since = F.datediff(as_of, F.coalesce(F.col("last_payment_date"), F.col("sale_date")))
    return (
        sales.where(F.coalesce(F.lower(F.rtrim("status")) == "open", F.lit(False)) & (F.col("pending_amount") > 0))
        .select("sale_id", "branch_id", "sale_date", "name", "pending_amount")
        .join(last, "sale_id", "left")
        .withColumn("days_since", since)
        .where(F.col("days_since") > F.lit(days))
        .select("sale_id", "branch_id", "name", "pending_amount", "last_payment_date", "days_since")
    )


def monthly_billing_vs_collection(sales: DataFrame, payments: DataFrame, branches: DataFrame) -> DataFrame:
    """Per branch name and calendar month: gross billed (by sale date) beside money collected
    (by payment date, through the payment's sale), ascending by branch, year and month.

    Both sides are reduced to one row per (branch_id, month) before they meet, and
    payments are reduced per (sale, month) first, so a hot sale never reaches a
    join unreduced. Months with only billing or only collection appear with the
    other side NULL.
    """
    billed = sales.groupBy(
        "branch_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(F.sum("gross_sales").alias("billed"))
    per_sale = payments.groupBy(
        "sale_id", F.year("payment_date").alias("year"), F.month("payment_date").alias("month")
    ).agg(F.sum("amount_paid").alias("collected"))
    collected = (
        per_sale.join(sales.select("sale_id", "branch_id"), "sale_id", "inner")
        .groupBy("branch_id", "year", "month")
        .agg(F.sum("collected").alias("collected"))
    )
    names = branches.select("branch_id", "branch_name")
    keys = ["branch_id", "year", "month"]
    return (
        billed.join(collected, keys, "full_outer")
        .join(names, "branch_id", "inner")
        .groupBy("branch_name", "year", "month")
        .agg(
            F.sum("billed").cast(SUM_MONEY).alias("total_billed"),
            F.sum("collected").cast(SUM_MONEY).alias("total_collected"),
        )
        .orderBy("branch_name", "year", "month")
    )
