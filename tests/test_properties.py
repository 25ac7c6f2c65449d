"""Randomised checks: change-log merging equals a one-by-one replay; admission equals a sequential loop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feeledger.operators import balances
from feeledger.schemas import CUSTOMER_SALES, PAYMENT_CHANGES, PAYMENT_SPLITS
from tests.test_balances import _replay

DAY = dt.date(2026, 5, 1)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

amounts = st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: D(c).scaleb(-2)))

change_rows = st.lists(
    st.tuples(
        st.integers(1, 40),  # change_seq (repeats become redelivered copies)
        st.sampled_from(["insert", "update", "delete"]),
        st.integers(1, 8),  # payment_id
        st.integers(1, 4),  # sale named by the change
        amounts,
    ),
    max_size=25,
)


def _sales(spark):
    rows = [
        (i, 1, DAY, f"c{i}", None, "AI", D(g), D("0.00"), D(g), "Open")
        for i, g in ((1, "100.00"), (2, "0.00"), (3, "55.50"), (4, "-5.00"))
    ]
    return spark.createDataFrame(rows, CUSTOMER_SALES)


def _payments(spark):
    rows = [(1, 1, DAY, D("10.00"), "Cash"), (2, 1, DAY, None, "UPI"), (3, 3, DAY, D("55.50"), "card"), (4, 9, DAY, D("1.00"), "Cash")]
    return spark.createDataFrame(rows, PAYMENT_SPLITS)


@SETTINGS
@given(rows=change_rows)
def test_change_log_merge_equals_replay(spark, rows):
    by_seq = {}
    for seq, ctype, pid, sale, amount in rows:
        by_seq.setdefault(seq, (seq, ctype, pid, sale, amount))
    full = []
    for seq, ctype, pid, sale, amount in by_seq.values():
        new = ctype != "delete"
        full.append(
            (
                seq,
                dt.datetime(2026, 10, 1) + dt.timedelta(minutes=seq),
                ctype,
                pid,
                None if ctype == "insert" else sale,
                None if ctype == "insert" else amount,
                sale if new else None,
                amount if new else None,
                DAY if new else None,
                "Cash" if new else None,
            )
        )
    full += full[: len(full) // 3]  # redelivered identical copies
    changes = spark.createDataFrame(full, PAYMENT_CHANGES)
    payments = _payments(spark)
    update = balances.apply_payment_changes(_sales(spark), payments, changes)
    got = {r["payment_id"]: r.asDict() for r in update.payments.collect()}
    assert got == _replay([r.asDict() for r in payments.collect()], [r.asDict() for r in changes.collect()])
    touched = {c[4] for c in full if c[4] is not None} | {c[6] for c in full if c[6] is not None}
    out = {r["sale_id"]: r for r in update.sales.collect()}
    for sale_id, row in out.items():
        if sale_id in touched:
            paid = sum((p["amount_paid"] for p in got.values() if p["sale_id"] == sale_id and p["amount_paid"] is not None), D("0.00"))
            assert row["received_amount"] == paid
            assert row["status"] == ("Close" if row["gross_sales"] - paid <= 0 else "Open")
        else:
            assert row["received_amount"] == D("0.00")


request_rows = st.lists(
    st.tuples(
        st.integers(1, 5),  # sale_id (5 is unknown)
        st.sampled_from([1, 2, 3]),  # submitter
        st.integers(-100, 6000).map(lambda c: D(c).scaleb(-2)),
        st.sampled_from(["Cash", "upi ", "Cheque", "CARD"]),
    ),
    max_size=30,
)


hot_rows = st.lists(
    st.tuples(
        st.integers(-50, 900).map(lambda c: D(c).scaleb(-2)),
        st.sampled_from(["Cash", "Cash", "Cash", "UPI", "Cheque"]),
    ),
    min_size=50,
    max_size=400,
)


batch_plans = st.tuples(
    st.lists(st.tuples(st.integers(1, 4), st.integers(-100, 3000)), max_size=6),  # inserts: sale, cents
    st.lists(st.tuples(st.integers(1, 6), st.integers(1, 4), st.integers(-100, 3000)), max_size=6),  # updates
    st.lists(st.integers(1, 8), max_size=4),  # deletes
)


@SETTINGS
@given(plan=batch_plans)
def test_change_batches_from_a_reconciled_start_equal_one_reconcile(spark, plan):
    inserts, updates, deletes = plan
    sales = balances.reconcile_balances(_sales(spark), _payments(spark))
    payments = _payments(spark)
    seq = iter(range(1, 100))

    def change(ctype, pid, sale, cents):
        amount = D(cents).scaleb(-2)
        new = ctype != "delete"
        return (
            next(seq), dt.datetime(2026, 10, 3), ctype, pid, None if ctype == "insert" else 1,
            None, sale if new else None, amount if new else None, DAY if new else None, "UPI" if new else None,
        )

    steps = [
        (balances.apply_payment_inserts, [change("insert", 100 + i, s, c) for i, (s, c) in enumerate(inserts)]),
        (balances.apply_payment_updates, [change("update", p, s, c) for p, s, c in updates]),
        (balances.apply_payment_deletes, [change("delete", p, None, 0) for p in deletes]),
    ]
    for op, rows in steps:
        update = op(sales, payments, spark.createDataFrame(rows, PAYMENT_CHANGES))
        sales, payments = update.sales, update.payments
    once = balances.reconcile_balances(sales, payments)
    assert sorted(sales.collect()) == sorted(once.collect())
