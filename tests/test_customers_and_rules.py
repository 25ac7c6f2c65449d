"""Customers, notices and enforced rules on small ledgers with known results, and against a plain replay."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from feeledger.functions.text import PAYMENT_METHODS
from feeledger.operators.balances import merge_payment_log
from feeledger.operators.customers import customer_table, match_customers, recommend_courses
from feeledger.operators.quality import integrity_audit
from feeledger.plans.enforcement import enforce_rules
from feeledger.plans.notices import notices
from feeledger.schemas import CUSTOMER_SALES
from feeledger.sources.tables import read_ledger

DAY = dt.date(2026, 1, 5)


def _sale(sale_id, name="Asha", mobile="9876543210", product="AI", branch=1, gross="100.00"):
    return (sale_id, branch, DAY, name, mobile, product, D(gross), D("0.00"), D(gross), "Open")


def test_spelling_does_not_part_customers(spark):
    # Names and numbers made up for this test.
    rows = [
        _sale(1, "Jos\u00e9  Rao", "+91 98765-43210", "AI"),
        _sale(2, " jose\u0301 rao ", "09876543210", " ML"),
        _sale(3, "Jose Rao", "9876543210", "ai"),
        _sale(4, None, "9876543210", "ml "),
        _sale(5, "Mia", "12345", "AI"),
        _sale(6, "Mia", "12345", None),
    ]
    sales = spark.createDataFrame(rows, CUSTOMER_SALES)
    found = match_customers(sales)
    assert {r["sale_id"]: r["customer_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}
    latest = {r["customer_id"]: r["mobile_number"] for r in customer_table(sales, found).collect()}
    assert len(latest) == 5 and latest[1] == "09876543210"
    suggested = sorted(tuple(r) for r in recommend_courses(sales, found).collect())
    assert suggested == [(3, 1, "ml", 1), (4, 1, "ai", 1), (5, 1, "ml", 1)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_enforced_rules_equal_a_plain_replay(spark, data_dir, folder):
    t = read_ledger(spark, f"{data_dir}/{folder}")
    new = enforce_rules(t.sales, t.payments, t.branches)
    known = {r["branch_id"] for r in t.branches.collect()}
    room = {r["sale_id"]: r["gross_sales"] for r in t.sales.collect() if r["branch_id"] in known and r["gross_sales"] >= 0}
    gross, accepted = dict(room), set()
    for p in sorted(t.payments.collect(), key=lambda p: (p["payment_date"], p["payment_id"])):
        amount = p["amount_paid"]
        if p["sale_id"] not in room or p["payment_method"].rstrip(" ").lower() not in [m.lower() for m in PAYMENT_METHODS]:
            continue
        if amount is None or 0 < amount <= room[p["sale_id"]]:
            accepted.add(p["payment_id"])
            room[p["sale_id"]] -= amount or 0
    assert {r["payment_id"] for r in new["payment_splits"].collect()} == accepted
    got = {r["sale_id"]: (r["received_amount"], r["status"]) for r in new["customer_sales"].collect()}
    assert got == {s: (gross[s] - left, "Open" if left > 0 else "Close") for s, left in room.items()}
    assert new["set_aside"].count() == t.sales.count() - len(room) + t.payments.count() - len(accepted)
    tables = {"branches": t.branches, "users": t.users.limit(0), "customer_sales": new["customer_sales"], "payment_splits": new["payment_splits"]}
    assert integrity_audit(tables).count() == 0
