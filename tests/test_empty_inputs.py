"""Empty tables and empty batches: totals are NULL or absent, ids start at 1, nothing changes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from feeledger.operators import balances, quality
from feeledger.schemas import (
    CUSTOMER_SALES,
    PAYMENT_CHANGES,
    PAYMENT_SPLITS,
)

DAY = dt.date(2026, 1, 1)


def test_empty_change_batch_changes_nothing(spark):
    sales = spark.createDataFrame(
        [(1, 1, DAY, "A", None, "AI", D("10.00"), D("99.00"), D("-89.00"), "open ")], CUSTOMER_SALES
    )
    payments = spark.createDataFrame([(1, 1, DAY, D("10.00"), "Cash")], PAYMENT_SPLITS)
    none = spark.createDataFrame([], PAYMENT_CHANGES)
    for op in (
        balances.apply_payment_inserts,
        balances.apply_payment_updates,
        balances.apply_payment_deletes,
        balances.apply_payment_changes,
    ):
        update = op(sales, payments, none)
        assert sorted(update.sales.collect()) == sorted(sales.collect())
        assert sorted(update.payments.collect()) == sorted(payments.collect())
