"""Role-scoped dashboard on a hand-made ledger: both roles, filters and the empty view."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from feeledger.operators import filters, joins
from feeledger.plans import dashboard as dash
from feeledger.schemas import BRANCHES, CUSTOMER_SALES, USERS

AS_OF = dt.date(2026, 9, 30)


@pytest.fixture()
def ledger(spark):
    branches = spark.createDataFrame(
        [(1, "Riverside", "A"), (2, "Hillcrest", None), (3, "Riverside", "B"), (4, "riverside ", "C")], BRANCHES
    )
    users = spark.createDataFrame(
        [
            (1, "Boss", "boss@x.example", None, "super admin "),
            (2, "desk", "desk@x.example", 2, "Admin"),
            (3, "desk", "desk2@x.example", 1, "Admin"),  # same name, higher id: never chosen
            (4, "floater", "f@x.example", None, "Admin"),
            (5, "nobody", "n@x.example", 2, None),
        ],
        USERS,
    )

    def s(i, b, d, p, g, r):
        return (i, b, d, "C", "9", p, D(g), D(r), D(g) - D(r), "Open")

    sales = spark.createDataFrame(
        [
            s(1, 1, AS_OF, "AI", "100.00", "50.00"),
            s(2, 2, AS_OF - dt.timedelta(days=30), "ai", "200.00", "0.00"),
            s(3, 2, AS_OF - dt.timedelta(days=31), "AI", "400.00", "0.00"),  # outside the window
            s(4, 3, AS_OF, None, "800.00", "800.00"),
            s(5, 9, AS_OF, "AI", "1600.00", "0.00"),  # branch missing: never shown
        ],
        CUSTOMER_SALES,
    )
    return sales, branches, users


def _view(ledger, username, **kw):
    sales, branches, users = ledger
    return dash.user_dashboard_view(sales, branches, users, username, dash.DashboardFilters(as_of=AS_OF, **kw))


def test_super_admin_sees_every_existing_branch(ledger):
    ids = sorted(r["sale_id"] for r in _view(ledger, "boss").collect())
    assert ids == [1, 2, 4]


def test_admin_sees_own_branch_and_lowest_id_wins(ledger):
    assert sorted(r["sale_id"] for r in _view(ledger, "DESK ").collect()) == [2]


@pytest.mark.parametrize("username", ["floater", "ghost"])
def test_admin_without_branch_or_unknown_user_sees_nothing(ledger, username):
    view = _view(ledger, username)
    assert view.count() == 0
    assert dash.dashboard_kpis(view).count() == 0


def test_null_role_is_not_super_admin(ledger):
    assert sorted(r["sale_id"] for r in _view(ledger, "nobody").collect()) == [2]


def test_branch_filter_applies_to_super_admin_only(ledger):
    assert sorted(r["sale_id"] for r in _view(ledger, "boss", branch_name="Riverside").collect()) == [1]
    assert sorted(r["sale_id"] for r in _view(ledger, "desk", branch_name="Riverside").collect()) == [2]
    assert _view(ledger, "boss", branch_name="Nowhere").count() == 0


def test_kpis_and_breakdowns(ledger):
    sales, branches, users = ledger
    view = _view(ledger, "boss")
    kpi = dash.dashboard_kpis(view).first()
    assert kpi["total_sales"] == D("1100.00") and kpi["total_received"] == D("850.00")
    assert kpi["total_pending"] == D("250.00")
    assert kpi["collection_percent"] == pytest.approx(850 / 1100 * 100)
    scope = joins.resolve_user(users, "boss")
    assert [tuple(r) for r in dash.dashboard_branch_sales(view, scope).collect()] == [
        ("Hillcrest", D("200.00")),
        ("Riverside", D("900.00")),
    ]
    assert dash.dashboard_branch_sales(view, joins.resolve_user(users, "desk")).count() == 0
    assert [tuple(r) for r in dash.dashboard_product_sales(view).collect()] == [("AI", D("100.00")), ("ai", D("200.00"))]
    assert [r["sale_id"] for r in dash.dashboard_detail(view).collect()] == [4, 2, 1]


def test_zero_gross_gives_zero_percent(spark, ledger):
    sales, branches, users = ledger
    free = sales.where("sale_id = 1").withColumn("gross_sales", sales.gross_sales * 0)
    view = dash.user_dashboard_view(free, branches, users, "boss", dash.DashboardFilters(as_of=AS_OF))
    assert dash.dashboard_kpis(view).first()["collection_percent"] == 0.0


def test_product_options_keep_null_newest_first(ledger):
    sales, branches, users = ledger
    scoped = joins.sales_for_user(sales, branches, users, "boss")
    assert [r["product_name"] for r in dash.product_options(scoped).collect()] == [None, "AI", "ai"]


def test_date_window_bounds(ledger):
    sales, _, _ = ledger
    assert sorted(r["sale_id"] for r in filters.filter_date_range(sales, as_of=AS_OF).collect()) == [1, 2, 4, 5]
    assert filters.filter_date_range(sales, start=AS_OF, end=AS_OF - dt.timedelta(days=1)).count() == 0


def test_lookups(ledger):
    sales, branches, users = ledger
    assert [tuple(r) for r in filters.branch_lookup(branches, name="Riverside").collect()] == [(1, "Riverside")]
    assert filters.branch_lookup(branches, name="riverside").count() == 0
    assert [r["branch_id"] for r in filters.branch_lookup(branches, branch_id=2).collect()] == [2]
    same = sorted(r["sale_id"] for r in joins.sales_for_branch_name(sales, branches, "RIVERSIDE").collect())
    assert same == [1, 4]
    scope = {r["user_id"]: r["branch_name"] for r in joins.user_scope(users, branches).collect()}
    assert scope[1] is None and scope[2] == "Hillcrest" and len(scope) == 5
