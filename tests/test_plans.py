"""Physical-plan checks: pushdown, pruning, aggregation before joins, no Python or cartesian steps."""

from __future__ import annotations

import contextlib
import io

import pytest

from feeledger.jobs import dashboard as dj
from feeledger.jobs import ledger as lj
from feeledger.jobs import quality as qj
from feeledger.jobs import reports as rj


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


READ_ONLY_JOBS = [
    rj.total_gross_sales, rj.gross_sales_by_branch, rj.branch_receivables, rj.payment_total_by_sale,
    rj.collection_by_payment_method, rj.daily_sales_trend, rj.monthly_sales_summary, rj.open_sales,
    rj.customer_pending_report, rj.high_pending_sales, rj.open_bills, rj.payable_amount, rj.top_sales,
    rj.top_branch, rj.user_scope, rj.sales_for_user, rj.sales_for_branch_name, rj.sales_with_payment_method,
    rj.filter_branch, rj.filter_product, rj.filter_date_range, rj.run_report,
    dj.dashboard_kpis, dj.dashboard_branch_sales, dj.dashboard_product_sales, dj.dashboard_detail,
    dj.product_options, lj.stale_balances, lj.validate_new_sales, lj.assign_ids,
    qj.check_primary_keys, qj.check_unique_email, qj.check_not_null, qj.check_foreign_keys,
    qj.check_domains, qj.check_payment_changes,
]


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_python_rows_and_no_cartesian_product(spark, data_dir, job):
    text = plan(job(spark, f"{data_dir}/sf0.001"))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text
    assert "password" not in text


def test_threshold_filter_reaches_the_scan(spark, data_dir):
    text = plan(rj.high_pending_sales(spark, f"{data_dir}/sf0.001"))
    assert "GreaterThan(pending_amount,5000.00)" in text


def test_branch_reports_aggregate_before_joining(spark, data_dir):
    text = plan(rj.gross_sales_by_branch(spark, f"{data_dir}/sf0.001"))
    tree = text.split("\n\n")[0].splitlines()
    join_line = next(i for i, line in enumerate(tree) if "Join" in line)
    # The join's first input is the per-branch_id aggregate of the sales, not the sales scan.
    assert "HashAggregate" in tree[join_line + 1]
    assert "Scan parquet" in "".join(tree[join_line + 1:])


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(rj.total_gross_sales(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<gross_sales:decimal(12,2)>" in text


def test_payment_admission_uses_one_arrow_pass(spark, data_dir):
    text = plan(lj.validate_new_payments(spark, f"{data_dir}/sf0.001"))
    assert "MapInPandas" in text or "PythonMapInArrow" in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_admin_dashboard_pushes_branch_and_dates_into_the_scan(spark, data_dir):
    import datetime as dt

    from feeledger.plans import dashboard as dash
    from feeledger.sources.tables import read_ledger

    t = read_ledger(spark, f"{data_dir}/sf0.001")
    admin = t.users.where("role = 'Admin' AND branch_id IS NOT NULL").orderBy("user_id").first()
    view = dash.user_dashboard_view(
        t.sales, t.branches, t.users, admin["username"], dash.DashboardFilters(as_of=dt.date(2026, 9, 30))
    )
    text = plan(dash.dashboard_kpis(view))
    pushed = next(line for line in text.splitlines() if "PushedFilters" in line and "sale_date" in line)
    assert f"EqualTo(branch_id,{admin['branch_id']})" in pushed
    assert "GreaterThanOrEqual(sale_date,2026-08-31)" in pushed and "LessThanOrEqual(sale_date,2026-09-30)" in pushed


def _shuffled_scans(text: str, table: str) -> list[str]:
    """Operators above each scan of ``table`` that hash-shuffle its rows."""
    tree, _, details = text.partition("\n\n\n")
    scans = {
        block.split(")")[0].strip("( ")
        for block in details.split("\n(")
        if block.lstrip("(").split(")")[0].strip().isdigit() and "Scan parquet" in block and f"/{table}." in block
    }
    lines = tree.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Scan parquet" not in line or line.rstrip().split("(")[-1].rstrip(")") not in scans:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for above in reversed(lines[:i]):
            above_depth = len(above) - len(above.lstrip(" :+-"))
            if above_depth < depth:
                depth = above_depth
                if "Exchange" in above and "BroadcastExchange" not in above:
                    found.append(above.strip())
    return found


@pytest.mark.parametrize("op", ["apply_payment_updates", "apply_payment_deletes", "apply_payment_changes"])
def test_bounded_change_batches_do_not_shuffle_the_payments(spark, data_dir, op):
    from feeledger.operators import balances
    from feeledger.sources.tables import read_ledger, read_table

    root = f"{data_dir}/sf0.001"
    t = read_ledger(spark, root)
    update = getattr(balances, op)(t.sales, t.payments, read_table(spark, root, "payment_changes"))
    text = plan(update.payments)
    assert "Scan parquet" in text
    assert _shuffled_scans(text, "payment_splits") == []
