"""Steps over whole tables are dealt over a number of tasks that follows the rows, so a task's memory stays bounded."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from feeledger.operators import sizing
from feeledger.operators.likelihood import open_bills
from feeledger.operators.quality import check_foreign_keys, check_primary_keys, integrity_audit
from feeledger.plans.enforcement import enforce_rules
from feeledger.schemas import BRANCHES, CUSTOMER_SALES, PAYMENT_SPLITS, USERS
from tests.test_plans import plan

DAY = dt.date(2026, 6, 30)


@pytest.fixture
def tables(spark, monkeypatch):
    """60 sales and 120 payments made up for these tests, at most 10 rows to a task; payment 7 is stored twice."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 10)
    sales = [(k, 1, DAY, None, None, None, D("10.00"), D("0.00"), D("10.00"), "Open") for k in range(60)]
    payments = [(7 if k == 8 else k, k % 60, DAY, D("4.00"), "Cash") for k in range(120)]
    return {
        "branches": spark.createDataFrame([(1, "North", None)], BRANCHES),
        "users": spark.createDataFrame([], USERS),
        "customer_sales": spark.createDataFrame(sales, CUSTOMER_SALES),
        "payment_splits": spark.createDataFrame(payments, PAYMENT_SPLITS),
    }


@pytest.mark.parametrize("check", [check_primary_keys, integrity_audit])
def test_keys_are_counted_a_bounded_number_to_a_task(tables, check):
    found = check(tables)
    text = plan(found)
    assert "hashpartitioning(payment_id" in text and ", 13), REPARTITION_BY_NUM" in text
    assert [tuple(r) for r in found.collect()] == [("payment_splits", "primary_key", 7)] * 2


def test_payments_meet_their_sales_a_bounded_number_to_a_task(tables):
    found = check_foreign_keys(tables | {"customer_sales": tables["customer_sales"].where("sale_id <> 5")})
    assert ", 13), REPARTITION_BY_NUM" in plan(found)
    assert sorted(r["row_key"] for r in found.collect()) == [5, 65]


def test_bills_are_summed_a_bounded_number_to_a_task(tables):
    found = open_bills(tables["customer_sales"], tables["payment_splits"], F.lit(DAY), 2)
    assert ", 13), REPARTITION_BY_NUM" in plan(found)
    assert {(r["periods_ago"], r["pending_amount"]) for r in found.collect()} == {(0, D("2.00"))}
    assert found.count() == 60


def test_rules_are_enforced_a_bounded_number_of_payments_to_a_task(tables):
    new = enforce_rules(tables["customer_sales"], tables["payment_splits"].where("payment_id <> 7"), tables["branches"])
    assert ", 12), REPARTITION_BY_NUM" in plan(new["customer_sales"])
    assert new["payment_splits"].count() == 118 and new["set_aside"].count() == 0
