"""Importing exports, branch listings and published reports, on small ledgers with known results."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from feeledger.plans.listings import publish_listings, read_listing
from feeledger.plans.reports import REPORTS, open_report, publish_reports, report_cells
from feeledger.schemas import BRANCHES, CSV_LINES, CUSTOMER_SALES, PAYMENT_SPLITS

DAY = dt.date(2026, 1, 5)


def sale(sale_id, branch=1, gross="100.00", received="0.00"):
    pending = D(gross) - D(received)
    return (sale_id, branch, DAY, "Asha", "9", "AI", D(gross), D(received), pending, "Open" if pending > 0 else "Close")


@pytest.fixture
def tables(spark):
    return {
        "branches": spark.createDataFrame([(1, "Riverside", None), (2, "South", "B"), (3, "riverside ", None)], BRANCHES),
        # The stored balance of sale 2 is stale on purpose.
        "customer_sales": spark.createDataFrame([sale(1), sale(2, received="5.00"), sale(3, 2), sale(4, 99)], CUSTOMER_SALES),
        "payment_splits": spark.createDataFrame([(1, 2, DAY, D("60.00"), "Cash"), (2, 8, DAY, D("7.00"), "UPI")], PAYMENT_SPLITS),
    }


# Export lines invented for this test.
SALES = """sale_id,branch_id,sale_date,name,mobile_number,product_name,gross_sales,received_amount,status
8,1,2026-02-01,Ravi,9,AI,10,999,Open
8,1,2026-02-01,Ravi,9,AI,10.00,999,Open
9,1,2026-02-01,Mia,9,AI,10,,
9,1,2026-02-01,Mia,9,AI,11,,
2,1,2026-02-01,Kai,9,AI,10,,
10,99,2026-02-01,Kai,9,AI,10,,
11,1,2026-02-30,Kai,9,AI,10,,"""
PAYMENTS = """payment_id,sale_id,payment_date,amount_paid,payment_method
5,1,2026-02-02,100.01,card\x20
6,9,2026-02-02,1,Cash
7,8,2026-02-02,0,Cash
8,8,2026-02-02,1,Cheque
9,8,2026-02-02,,Cash
1,8,2026-02-02,3,Cash"""


def _lines(spark, files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, CSV_LINES)


def _balances(spark, version):
    rows = version.read(spark, "customer_sales").collect()
    return {r["sale_id"]: (r["received_amount"], r["status"]) for r in rows}


def test_each_branch_has_a_listing_in_files_of_its_own(spark, tables):
    listings = publish_listings(spark, tables["customer_sales"], tables["branches"], tempfile.mkdtemp(prefix="listings-"))
    first = read_listing(spark, listings, 1)
    assert [(r["sale_id"], r["position"], r["branch_name"]) for r in first.collect()] == [(2, 1, "Riverside"), (1, 2, "Riverside")]
    assert all("branch=1/" in f for f in first.inputFiles())
    assert read_listing(spark, listings, 3).collect() == [] and read_listing(spark, listings, 3).columns == first.columns
    with pytest.raises(FileNotFoundError):
        read_listing(spark, listings, 99)


def test_every_report_is_a_typed_table_opened_by_name(spark, tables):
    published = publish_reports(spark, tables, tempfile.mkdtemp(prefix="reports-"))
    assert sorted(published.tables) == sorted(REPORTS) and len(REPORTS) == 24
    top = open_report(spark, published, "top_sales")
    assert [r["sale_id"] for r in top.collect()] == [1, 2, 3]
    assert dict(top.dtypes)["gross_sales"] == "decimal(12,2)"
    cells = report_cells(spark, published)
    assert [tuple(r) for r in cells.where("report_name = 'daily_sales_trend'").collect()] == [
        ("daily_sales_trend", 1, ["2026-01-05", "400.00"])
    ]
    assert [r["cells"] for r in cells.where("report_name = 'all_branches'").orderBy("cells").collect()][0] == ["1", "Riverside", None]
    assert cells.where("report_name = 'sales_for_branch_name'").count() == 2
