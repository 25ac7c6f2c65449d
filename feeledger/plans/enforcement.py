"""Bringing stored sales and payments under the ledger's rules, and setting aside what breaks them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.functions.text import PAYMENT_METHODS, canonical, in_folded
from feeledger.operators.balances import rebalance
from feeledger.operators.intake import admit_in_order
from feeledger.operators.sizing import tasks_for
from feeledger.schemas import PAYMENT_COLUMNS, SALE_COLUMNS


def _judged_payments(payments: DataFrame, kept: DataFrame, tasks: int) -> DataFrame:
    """The payments with the ``rule`` that each one breaks, NULL if none.

    The payments of a sale are entered afresh by date and id, as long as they fit its gross
    amount. A missing amount adds nothing and is no violation. The payments are dealt over ``tasks``.
    """
    gross = kept.select("sale_id", F.col("gross_sales").alias("_gross")).repartition(tasks, "sale_id")
    method_ok = F.coalesce(in_folded("payment_method", PAYMENT_METHODS), F.lit(False))
    own = payments.select(*PAYMENT_COLUMNS).repartition(tasks, "sale_id").join(gross, "sale_id", "left").withColumn(
        "_fixed",
        F.when(F.col("_gross").isNull(), F.lit("foreign_key:sale_id"))
        .when(F.col("amount_paid") <= 0, F.lit("positive_amount"))
        .when(~method_ok, F.lit("domain:payment_method")),
    )
    cents = (F.col("_gross") * 100).cast("long")
    entered = own.where(F.col("_fixed").isNull() & F.col("amount_paid").isNotNull()).select(
        "sale_id",
        F.col("payment_id").alias("request_seq"),
        "payment_date",
        (F.col("amount_paid") * 100).cast("long").alias("amount_c"),
        cents.alias("gross_c"),
        F.lit(0).cast("long").alias("paid0_c"),
        cents.alias("pending0_c"),
        F.lit(True).alias("open0"),
        F.lit(True).alias("method_ok"),
    )
    refused = admit_in_order(entered, "payment_date", "request_seq", tasks=tasks).where("reject_reason IS NOT NULL")
    refused = refused.select(F.col("request_seq").alias("payment_id"), F.lit("no_overpayment").alias("_refused"))
    own, refused = (rows.repartition(tasks, "payment_id") for rows in (own, refused))
    return own.join(refused, "payment_id", "left").select(*PAYMENT_COLUMNS, F.coalesce("_fixed", "_refused").alias("rule"))


def enforce_rules(sales: DataFrame, payments: DataFrame, branches: DataFrame) -> dict[str, DataFrame]:
    """Tables of a ledger that keeps its rules, and ``set_aside`` with the table, key and rule of all other rows.

    Sales need a known branch and a gross amount that is not negative. Balances come from
    the payments that were accepted; their methods get the listed spelling.
    """
    known = branches.select("branch_id", F.lit(True).alias("_branch")).distinct()
    rule = F.when(F.col("_branch").isNull(), F.lit("foreign_key:branch_id")).when(F.col("gross_sales") < 0, F.lit("not_negative:gross_sales"))
    judged = sales.join(known, "branch_id", "left").select(*SALE_COLUMNS, rule.alias("rule")).checkpoint()
    kept = judged.where("rule IS NULL").select(*SALE_COLUMNS)
    tasks = tasks_for(payments)
    entered = _judged_payments(payments, kept, tasks).checkpoint()
    accepted = entered.where("rule IS NULL").withColumn("payment_method", canonical("payment_method", PAYMENT_METHODS)).select(*PAYMENT_COLUMNS)
    set_aside = [
        rows.where("rule IS NOT NULL").select(F.lit(name).alias("table_name"), F.col(key).alias("row_key"), "rule")
        for name, key, rows in (("customer_sales", "sale_id", judged), ("payment_splits", "payment_id", entered))
    ]
    return {
        "customer_sales": rebalance(*(rows.repartition(tasks, "sale_id") for rows in (kept, accepted))),
        "payment_splits": accepted,
        "set_aside": set_aside[0].unionByName(set_aside[1]),
    }
