"""The canned report catalogue, run by name without user scoping.

Each entry maps a report name to a function of the ledger tables (and optional
parameters) returning a lazy DataFrame; the caller chooses the action.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feeledger.operators import aggregates as agg
from feeledger.operators import filters, joins, scans, topk
from feeledger.sources.versions import StoredTable, Version, commit, latest, write_table

Tables = dict[str, DataFrame]


def _s(t: Tables) -> DataFrame:
    return t["customer_sales"]


REPORTS: dict[str, Callable[..., DataFrame]] = {
    "all_sales": lambda t: scans.all_sales(_s(t)),
    "all_branches": lambda t: scans.all_branches(t["branches"]),
    "all_payments": lambda t: scans.all_payments(t["payment_splits"]),
    "open_sales": lambda t: filters.open_sales(_s(t)),
    "sales_for_branch_name": lambda t, branch_name="Riverside": joins.sales_for_branch_name(
        _s(t), t["branches"], branch_name
    ),
    "total_gross_sales": lambda t: agg.total_gross_sales(_s(t)),
    "total_received_amount": lambda t: agg.total_received_amount(_s(t)),
    "total_pending_amount": lambda t: agg.total_pending_amount(_s(t)),
    "sales_count_by_branch": lambda t: agg.sales_count_by_branch(_s(t), t["branches"]),
    "average_gross_sales": lambda t: agg.average_gross_sales(_s(t)),
    "sale_details_with_branch": lambda t: joins.sale_details_with_branch(_s(t), t["branches"]),
    "payment_total_by_sale": lambda t: agg.payment_total_by_sale(_s(t), t["payment_splits"]),
    "gross_sales_by_branch": lambda t: agg.gross_sales_by_branch(_s(t), t["branches"]),
    "sales_with_payment_method": lambda t: joins.sales_with_payment_method(_s(t), t["payment_splits"]),
    "sales_with_branch_admin": lambda t: joins.sales_with_branch_admin(_s(t), t["branches"]),
    "high_pending_sales": lambda t, threshold=5000: filters.high_pending_sales(_s(t), threshold),
    "top_sales": lambda t, n=3: topk.top_sales(_s(t), n),
    "top_branch": lambda t, n=1: topk.top_branch(_s(t), t["branches"], n),
    "monthly_sales_summary": lambda t: agg.monthly_sales_summary(_s(t)),
    "collection_by_payment_method": lambda t: agg.collection_by_payment_method(t["payment_splits"]),
    "closed_sales": lambda t: filters.closed_sales(_s(t)),
    "daily_sales_trend": lambda t: agg.daily_sales_trend(_s(t)),
    "customer_pending_report": lambda t: filters.customer_pending_report(_s(t)),
    "high_value_sales": lambda t, threshold=10000: filters.high_value_sales(_s(t), threshold),
}


def run_report(tables: Tables, name: str, **params) -> DataFrame:
    """Run one canned report by name over the given tables."""
    try:
        report = REPORTS[name]
    except KeyError:
        raise KeyError(f"unknown report {name!r}; known: {sorted(REPORTS)}") from None
    return report(tables, **params)


#: Reports that are written side by side.
REPORTS_AT_ONCE = 6
#: Reports whose rows come in an order that is part of their result: the columns, and whether each ascends.
ORDERED = {
    "daily_sales_trend": {"sale_date": True},
    "monthly_sales_summary": {"year": True, "month": True},
    "top_sales": {"gross_sales": False, "sale_id": True},
    "top_branch": {"total_sales": False, "branch_name": True},
}


def _order(name: str) -> list[Column]:
    return [F.asc(column) if ascending else F.desc(column) for column, ascending in ORDERED[name].items()]


def publish_reports(spark: SparkSession, tables: Tables, root: str, params: dict[str, dict] | None = None) -> Version:
    """Run every canned report and publish each as a table under its own name, all as one version.

    ``params`` may give parameters by report name. Each table keeps its report's columns and types.
    """
    params = params or {}
    base = latest(spark, root)

    def write(name: str) -> StoredTable:
        return write_table(run_report(tables, name, **params.get(name, {})), root, name)

    # Most reports are small; several at a time keep the cluster busy.
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        written = dict(zip(REPORTS, pool.map(write, REPORTS)))
    return commit(spark, base, written)


def open_report(spark: SparkSession, published: Version, name: str) -> DataFrame:
    """One published report, in its order if it has one."""
    rows = published.read(spark, name)
    return rows.orderBy(*_order(name)) if name in ORDERED else rows


def report_cells(spark: SparkSession, published: Version) -> DataFrame:
    """All published reports in one table: ``report_name``, ``position`` and the row's ``cells`` as text.

    ``position`` counts from 1 in ordered reports, which have a row per day at most, and is
    NULL in others. Dates read yyyy-MM-dd and decimals show all their decimals.
    """
    frames = []
    for name in REPORTS:
        rows = published.read(spark, name)
        position = F.row_number().over(Window.orderBy(*_order(name))) if name in ORDERED else F.lit(None).cast("int")
        cells = F.array(*[F.col(c).cast("string") for c in rows.columns])
        frames.append(rows.select(F.lit(name).alias("report_name"), position.alias("position"), cells.alias("cells")))
    return reduce(DataFrame.unionByName, frames)
