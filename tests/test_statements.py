"""Statements, histories, double entries and the collection curve on small hand-written ledgers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from feeledger.operators import statements

PAYMENTS = "payment_id long, sale_id long, payment_date date, amount_paid decimal(12,2), payment_method string"
CHANGES = (
    "change_seq long, changed_at timestamp, change_type string, payment_id long, new_sale_id long,"
    " new_amount decimal(12,2), new_payment_date date, new_payment_method string"
)


def day(month: int, number: int = 1) -> dt.date:
    return dt.date(2024, month, number)


@pytest.fixture(scope="module")
def ledger(spark):
    sales = spark.createDataFrame(
        [(1, day(1, 5), Decimal(100)), (2, day(2, 5), Decimal(0))], "sale_id long, sale_date date, gross_sales decimal(12,2)"
    )
    payments = spark.createDataFrame(
        [
            (1, 1, day(3), Decimal(30), "Cash"),
            (2, 1, day(1, 2), Decimal(10), "UPI"),
            (3, 1, day(3), Decimal(30), "cash "),
            (4, 1, day(3), None, "Card"),
            (5, 9, day(4), Decimal(7), "Card"),
            (6, 1, day(3), None, "CARD"),
        ],
        PAYMENTS,
    )
    return sales, payments


def test_statement_runs_over_days_and_within_a_day(ledger):
    rows = statements.sale_statements(*ledger).orderBy("instalment_no").collect()
    assert [(r.payment_id, r.instalment_no, int(r.paid_to_date), int(r.balance_left)) for r in rows] == [
        (2, 1, 10, 90), (1, 2, 40, 60), (3, 3, 70, 30), (4, 4, 70, 30), (6, 5, 70, 30),
    ]


def test_double_entries_name_the_first_also_without_an_amount(ledger):
    rows = statements.double_entries(ledger[1]).collect()
    assert sorted((r.payment_id, r.first_payment_id) for r in rows) == [(3, 1), (6, 4)]


def test_collection_curve_repeats_totals_and_ends_at_the_last_payment_month(ledger):
    rows = statements.collection_curve(*ledger).orderBy("sale_month", "months_since").collect()
    assert [(r.sale_month.month, r.months_since, int(r.collected), r.collected_percent) for r in rows] == [
        (1, 0, 10, 10.0), (1, 1, 10, 10.0), (1, 2, 70, 70.0), (1, 3, 70, 70.0), (2, 0, 0, 0.0), (2, 1, 0, 0.0), (2, 2, 0, 0.0),
    ]


def test_curve_without_payments_has_month_zero_only(ledger):
    rows = statements.collection_curve(ledger[0], ledger[1].limit(0)).collect()
    assert sorted((r.sale_month.month, r.months_since, int(r.collected)) for r in rows) == [(1, 0, 0), (2, 0, 0)]


def test_history_ends_states_and_ignores_changes_of_absent_payments(spark, ledger):
    at = lambda hour: dt.datetime(2024, 5, 1, hour)
    change = lambda seq, kind, payment, amount: (seq, at(seq), kind, payment, 1, amount, day(5), "UPI")
    log = [
        change(1, "update", 1, Decimal(31)), change(2, "delete", 1, None), change(3, "update", 1, Decimal(32)),
        change(4, "insert", 1, Decimal(33)), change(5, "update", 77, Decimal(1)), change(1, "update", 1, Decimal(31)),
    ]
    history = statements.payment_history(ledger[1], spark.createDataFrame(log, CHANGES))
    assert history.where("payment_id = 77").isEmpty()
    assert history.where("valid_to is null").count() == 6
    rows = history.where("payment_id = 1").orderBy("version").collect()
    assert [(r.version, int(r.amount_paid), r.valid_from, r.valid_to) for r in rows] == [
        (1, 30, None, at(1)), (2, 31, at(1), at(2)), (3, 33, at(4), None),
    ]
