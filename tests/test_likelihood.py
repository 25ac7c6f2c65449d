"""Likelihoods of payment: judged on payments taken away from the tables, and on small ledgers with known results."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from feeledger.operators.likelihood import likelihood_report, payment_likelihood, payment_record
from feeledger.schemas import CUSTOMER_SALES, PAYMENT_SPLITS
from feeledger.sources.tables import read_ledger

DAY = dt.date(2026, 6, 30)


def _learnt(sales, payments, as_of):
    as_of = F.lit(as_of).cast("date")
    record = payment_record(sales, payments, as_of).cache()
    return payment_likelihood(sales, payments, as_of, record), likelihood_report(record).first()


@pytest.mark.parametrize(("scale", "back"), [("sf0.001", 30), ("sf0.001", 190), ("sf0.01", 30), ("sf0.01", 365)])
def test_payments_taken_away_are_foretold(spark, data_dir, scale, back):
    t = read_ledger(spark, f"{data_dir}/{scale}")
    last = t.payments.agg(F.max("payment_date")).first()[0] - dt.timedelta(days=back)
    before = t.payments.where(F.col("payment_date") <= F.lit(last))
    later = t.payments.where(F.col("payment_date").between(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=30))))
    as_of = before.agg(F.max("payment_date")).first()[0]
    found, report = _learnt(t.sales, before, as_of)
    found = found.toPandas()
    paid = found["sale_id"].isin(later.select("sale_id").distinct().toPandas()["sale_id"]).to_numpy()
    chance = found["likelihood"].to_numpy()
    yes, no = chance[paid][:, None], chance[~paid][None, :]
    assert ((yes > no) + (yes == no) / 2).mean() >= 0.95
    assert paid.sum() / 2 <= chance.sum() <= 2 * paid.sum()
    assert report.ranking >= 0.95 and report.paid / 2 <= report.expected <= 2 * report.paid


def _sale(sale_id, day, gross):
    # stored balances made up for this test: they say that all is paid
    return (sale_id, 1, day, None, None, None, D(gross), D(gross), D("0.00"), "Close")


def test_open_bills_follow_from_payments_alone(spark):
    sales = [_sale(1, DAY, "10.00"), _sale(2, DAY, "10.00"), _sale(3, DAY + dt.timedelta(days=1), "10.00"), _sale(4, DAY, "0.00"), _sale(5, DAY, "-1.00")]
    payments = [(1, 1, DAY, D("4.00"), "Cash"), (2, 1, DAY, None, "Cash"), (3, 2, DAY, D("10.00"), "Cash"), (4, 99, DAY, D("1.00"), "Cash"), (5, 5, DAY, D("-3.00"), "Cash")]
    found, report = _learnt(spark.createDataFrame(sales, CUSTOMER_SALES), spark.createDataFrame(payments, PAYMENT_SPLITS), DAY)
    assert found.schema["pending_amount"].dataType.simpleString() == "decimal(23,2)"
    assert sorted(tuple(r) for r in found.collect()) == [(1, D("6.00"), 0.5), (5, D("2.00"), 0.5)]
    assert tuple(report) == (0, 0, 0.0, None)


def test_the_report_learns_from_earlier_periods_only(spark):
    """Bills paid on in every period but the last are expected to be paid on in that one too."""
    first = DAY - dt.timedelta(days=120)
    sales = [_sale(k, first, "1000.00") for k in range(20)]
    days = [first + dt.timedelta(days=30 * k) for k in range(4)]
    payments = [(100 * k + n, k, day, D("1.00"), "Cash") for k in range(10) for n, day in enumerate(days)]
    found, report = _learnt(spark.createDataFrame(sales, CUSTOMER_SALES), spark.createDataFrame(payments, PAYMENT_SPLITS), DAY)
    assert (report.bills, report.paid, report.ranking) == (20, 0, None)
    assert report.expected == pytest.approx(10, abs=1.5)
    assert found.count() == 20


def test_empty_tables_give_no_bills(spark):
    sales, payments = spark.createDataFrame([], CUSTOMER_SALES), spark.createDataFrame([], PAYMENT_SPLITS)
    found, report = _learnt(sales, payments, None)
    assert found.count() == 0 and report.bills == 0
    found, _ = _learnt(spark.createDataFrame([_sale(1, DAY, "5.00")], CUSTOMER_SALES), payments, None)
    assert found.count() == 0
