"""How likely each open bill is to be paid on soon, learnt from how past open bills fared.

What tells most is how long a bill has waited since its last payment, or since the sale
if nothing was paid yet. So every bill is looked at as it stood on several past days, a
period apart, and the share that got a payment within the next period is counted by waiting time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feeledger.operators.sizing import tasks_for

#: Days within which a payment is expected, and days between the looks back.
PERIOD = 30
#: How many periods of the past are learnt from, so that a year's seasons count alike.
PERIODS = 12


def open_bills(sales: DataFrame, payments: DataFrame, as_of: Column, periods: int = 0) -> DataFrame:
    """Every bill that was open on ``as_of`` or on one of the days up to ``periods`` periods before it.

    Columns: sale_id, periods_ago, pending_amount, started (whether anything was paid yet),
    waited (a class of waiting times, named by its least days) and paid_on (whether a payment
    came within the next period; NULL for ``as_of`` itself). Payments are summed per sale and
    day first, so a sale with very many of them is no task of its own. The many sums of a
    sale are kept for a bounded number of sales to a task.
    """
    days = [F.date_sub(as_of, PERIOD * k) for k in range(periods + 1)]
    known = [F.col("payment_date") <= day for day in days]
    sums = [F.sum(F.when(seen, F.col("amount_paid"))).cast("decimal(22,2)").alias(f"paid_{k}") for k, seen in enumerate(known)]
    lasts = [F.max(F.when(seen, F.col("payment_date"))).alias(f"last_{k}") for k, seen in enumerate(known)]
    tasks = tasks_for(payments)
    dealt = payments.select("sale_id", "payment_date", "amount_paid").repartition(tasks, "sale_id", "payment_date")
    daily = dealt.groupBy("sale_id", "payment_date").agg(F.sum("amount_paid").alias("amount_paid"))
    past = daily.repartition(tasks, "sale_id").groupBy("sale_id").agg(*sums, *lasts)

    def look(k: int) -> Column:
        last = F.col(f"last_{k}")
        return F.struct(
            F.lit(k).alias("periods_ago"),
            days[k].alias("day"),
            (F.col("gross_sales") - F.coalesce(F.col(f"paid_{k}"), F.lit(0).cast("decimal(22,2)"))).alias("pending_amount"),
            last.isNotNull().alias("started"),
            F.date_diff(days[k], F.coalesce(last, "sale_date")).alias("days"),
            (F.coalesce(F.col(f"last_{k - 1}") > days[k], F.lit(False)) if k else F.lit(None).cast("boolean")).alias("paid_on"),
        )

    looks = sales.select("sale_id", "sale_date", "gross_sales").repartition(tasks, "sale_id").join(past, "sale_id", "left")
    looks = looks.select("sale_id", "sale_date", F.inline(F.array(*map(look, range(periods + 1)))))
    days_waited = F.col("days")
    waited = F.when(days_waited < 60, days_waited - days_waited % 5).when(days_waited < 360, days_waited - days_waited % 30).otherwise(360)
    return looks.where("sale_date <= day and pending_amount > 0").select(
        "sale_id", "periods_ago", "pending_amount", "started", waited.alias("waited"), "paid_on"
    )


def payment_record(sales: DataFrame, payments: DataFrame, as_of: Column, periods: int = PERIODS) -> DataFrame:
    """How many bills were open on each day looked at, and how many were paid on, by waiting time: a few hundred rows."""
    looks = open_bills(sales, payments, as_of, periods)
    return looks.groupBy("periods_ago", "started", "waited").agg(F.count("*").alias("bills"), F.count_if("paid_on").alias("paid"))


def chances(record: DataFrame, after: int = 0) -> DataFrame:
    """The likelihood of a payment for every waiting time in ``record``, learnt from looks more than ``after`` periods ago.

    Each starts from the share of all bills alike in ``started``, which counts as one more bill. So a
    waiting time never seen before gets that share, and without any past all get one half.
    """
    learnt = F.col("periods_ago") > after
    seen = record.groupBy("started", "waited").agg(*(F.coalesce(F.sum(F.when(learnt, F.col(c))), F.lit(0)).alias(c) for c in ("bills", "paid")))
    alike = Window.partitionBy("started")
    share = (F.sum("paid").over(alike) + 0.5) / (F.sum("bills").over(alike) + 1)
    return seen.select("started", "waited", ((F.col("paid") + share) / (F.col("bills") + 1)).alias("likelihood"))


def payment_likelihood(sales: DataFrame, payments: DataFrame, as_of: Column, record: DataFrame) -> DataFrame:
    """(sale_id, pending_amount, likelihood) of every bill open on ``as_of``.

    ``record`` is the :func:`payment_record` of the same tables and day. A NULL ``as_of`` gives no rows.
    """
    bills = open_bills(sales, payments, as_of)
    return bills.join(F.broadcast(chances(record)), ["started", "waited"]).select("sale_id", "pending_amount", "likelihood")


def likelihood_report(record: DataFrame) -> DataFrame:
    """How well the likelihoods foretell the last full period when they are learnt from earlier ones only.

    One row: bills open when it began, those paid on, the number expected, and ``ranking``:
    over all pairs of a bill paid on and one not, the share in which the former had the higher
    likelihood, ties counting half. It is NULL if there is no such pair.
    """
    judged = record.where("periods_ago = 1").join(F.broadcast(chances(record, after=1)), ["started", "waited"])
    levels = judged.groupBy("likelihood").agg(F.sum("bills").alias("bills"), F.sum("paid").alias("paid"))
    unpaid = F.col("bills") - F.col("paid")
    up_to = Window.partitionBy().orderBy("likelihood")
    levels = levels.withColumn("won", F.col("paid") * (F.sum(unpaid).over(up_to) - unpaid / 2))
    bills, paid = (F.coalesce(F.sum(c), F.lit(0)) for c in ("bills", "paid"))
    expected = F.coalesce(F.sum(F.col("bills") * F.col("likelihood")), F.lit(0.0))
    ranking = F.try_divide(F.sum("won"), F.sum("paid").cast("double") * F.sum(unpaid))
    return levels.agg(bills.alias("bills"), paid.alias("paid"), expected.alias("expected"), ranking.alias("ranking"))
