"""Balance maintenance on a small hand-made ledger, and a replay check of the change log."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from feeledger.operators import balances
from feeledger.schemas import CUSTOMER_SALES, PAYMENT_CHANGES, PAYMENT_SPLITS
from feeledger.sources.tables import read_ledger, read_table

DAY = dt.date(2026, 1, 5)


@pytest.fixture()
def small(spark):
    sales = spark.createDataFrame(
        [
            # sale_id, branch, date, name, mobile, product, gross, received, pending, status
            (1, 1, DAY, "Asha", "900", "AI", D("1000.00"), D("400.00"), D("600.00"), "Open"),
            (2, 1, DAY, "Ravi", None, "ML", D("500.00"), D("500.00"), D("0.00"), "Close"),
            (3, 2, DAY, None, "", None, D("0.00"), D("0.00"), D("0.00"), "Close"),
            (4, 2, DAY, "Meera", "901", "SQL", D("800.00"), D("999.00"), D("-199.00"), "open "),
        ],
        CUSTOMER_SALES,
    )
    payments = spark.createDataFrame(
        [
            (10, 1, DAY, D("400.00"), "Cash"),
            (11, 2, DAY, D("300.00"), "UPI"),
            (12, 2, DAY, D("200.00"), "card"),
            (13, 4, DAY, None, "Cash"),
            (14, 99, DAY, D("50.00"), "Cash"),  # payment of an unknown sale
        ],
        PAYMENT_SPLITS,
    )
    return sales, payments


def _changes(spark, rows):
    full = []
    for seq, ctype, pid, old_sale, old_amt, new_sale, new_amt in rows:
        full.append(
            (
                seq,
                dt.datetime(2026, 10, 1, 0, 0, seq),
                ctype,
                pid,
                old_sale,
                None if old_amt is None else D(old_amt),
                new_sale,
                None if new_amt is None else D(new_amt),
                DAY if new_sale is not None else None,
                "Cash" if new_sale is not None else None,
            )
        )
    return spark.createDataFrame(full, PAYMENT_CHANGES)


def _by_id(df):
    return {r["sale_id"]: r for r in df.collect()}


def test_reconcile_recomputes_every_sale(small):
    sales, payments = small
    out = _by_id(balances.reconcile_balances(sales, payments))
    assert out[1]["received_amount"] == D("400.00") and out[1]["status"] == "Open"
    assert out[2]["received_amount"] == D("500.00") and out[2]["status"] == "Close"
    # No payments: 0.00 received; a zero fee closes.
    assert out[3]["received_amount"] == D("0.00") and out[3]["status"] == "Close"
    # Only a NULL amount: the stale 999.00 is replaced by 0.00 and the sale reopens.
    assert out[4]["received_amount"] == D("0.00")
    assert out[4]["pending_amount"] == D("800.00") and out[4]["status"] == "Open"
    assert set(out) == {1, 2, 3, 4}


def test_reconcile_is_idempotent(small):
    sales, payments = small
    once = balances.reconcile_balances(sales, payments)
    twice = balances.reconcile_balances(once, payments)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_reconcile_chosen_sales_only(spark, small):
    sales, payments = small
    chosen = spark.createDataFrame([(4,)], "sale_id long")
    out = _by_id(balances.reconcile_balances(sales, payments, chosen))
    assert out[4]["received_amount"] == D("0.00")
    # Not chosen: stored values and stored status spelling stay.
    assert out[1]["received_amount"] == D("400.00")
    assert out[2]["status"] == "Close"


def test_inserts_close_a_sale_and_ignore_unknown_sales(spark, small):
    sales, payments = small
    changes = _changes(
        spark,
        [
            (1, "insert", 20, None, None, 1, "600.00"),
            (1, "insert", 20, None, None, 1, "600.00"),  # redelivered copy
            (2, "insert", 21, None, None, 77, "10.00"),
        ],
    )
    update = balances.apply_payment_inserts(sales, payments, changes)
    out = _by_id(update.sales)
    assert out[1]["received_amount"] == D("1000.00") and out[1]["status"] == "Close"
    assert out[4]["received_amount"] == D("999.00")  # untouched, stale value kept
    pays = {r["payment_id"] for r in update.payments.collect()}
    assert {20, 21} <= pays and update.payments.count() == 7


def test_update_moving_a_payment_rebalances_both_sales(spark, small):
    sales, payments = small
    changes = _changes(
        spark,
        [
            (1, "update", 11, 2, "300.00", 1, "100.00"),
            (2, "update", 11, 1, "100.00", 1, "300.00"),  # later change of the same payment wins
            (3, "update", 555, 2, "1.00", 2, "2.00"),  # unknown payment: no effect
        ],
    )
    out = _by_id(balances.apply_payment_updates(sales, payments, changes).sales)
    assert out[1]["received_amount"] == D("700.00") and out[1]["status"] == "Open"
    assert out[2]["received_amount"] == D("200.00") and out[2]["status"] == "Open"  # reopened


def test_delete_of_last_payment_resets_to_zero(spark, small):
    sales, payments = small
    changes = _changes(spark, [(1, "delete", 10, 1, "400.00", None, None), (2, "delete", 999, 3, "1.00", None, None)])
    update = balances.apply_payment_deletes(sales, payments, changes)
    out = _by_id(update.sales)
    assert out[1]["received_amount"] == D("0.00") and out[1]["pending_amount"] == D("1000.00")
    assert out[1]["status"] == "Open"
    assert out[3]["status"] == "Close"  # untouched
    assert update.sales.count() == 4 and update.payments.count() == 4


def test_insert_then_delete_restores_start(spark, small):
    sales, payments = small
    start = balances.reconcile_balances(sales, payments)
    ins = _changes(spark, [(1, "insert", 30, None, None, 1, "250.00")])
    dele = _changes(spark, [(2, "delete", 30, 1, "250.00", None, None)])
    mid = balances.apply_payment_inserts(start, payments, ins)
    end = balances.apply_payment_deletes(mid.sales, mid.payments, dele)
    assert sorted(end.sales.collect()) == sorted(start.collect())


def test_overpaid_sales_are_flagged(spark, small):
    sales, payments = small
    changes = _changes(spark, [(1, "insert", 40, None, None, 2, "5.00")])
    update = balances.apply_payment_inserts(sales, payments, changes)
    # Sale 2 is overpaid by the insert; sale 4 was stored overpaid and stays flagged.
    assert sorted(r["sale_id"] for r in update.overpaid().collect()) == [2, 4]


def _replay(stored, changes):
    """Brute force: apply the distinct change rows one by one in change_seq order."""
    state = {r["payment_id"]: r for r in stored}
    seen = {}
    for c in sorted(changes, key=lambda r: r["change_seq"]):
        seen.setdefault(c["change_seq"], c)
    for seq in sorted(seen):
        c = seen[seq]
        pid = c["payment_id"]
        row = {
            "payment_id": pid,
            "sale_id": c["new_sale_id"],
            "payment_date": c["new_payment_date"],
            "amount_paid": c["new_amount"],
            "payment_method": c["new_payment_method"],
        }
        if c["change_type"] == "insert":
            state[pid] = row
        elif c["change_type"] == "update" and pid in state:
            state[pid] = row
        elif c["change_type"] == "delete":
            state.pop(pid, None)
    return state


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_change_log_equals_replay(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    t = read_ledger(spark, root)
    changes = read_table(spark, root, "payment_changes")
    update = balances.apply_payment_changes(t.sales, t.payments, changes)
    expected = _replay([r.asDict() for r in t.payments.collect()], [r.asDict() for r in changes.collect()])
    got = {r["payment_id"]: r.asDict() for r in update.payments.collect()}
    assert got == expected
    # Every sale named by a change now agrees with its payments.
    touched = changes.select(F.col("old_sale_id").alias("sale_id")).union(changes.select("new_sale_id"))
    stale = balances.stale_balances(update.sales.join(touched, "sale_id", "left_semi"), update.payments)
    assert stale.count() == 0
