"""The role-scoped dashboard as one lazy plan.

user scope -> sales the user may see -> date range -> branch (Super Admin only)
-> product, feeding the KPI row, the branch and product breakdowns and the
detail listing. The scope is a one-row DataFrame looked up once, so scoping is
a literal filter on the sales scan; the date, branch and product filters
compare stored columns with literals and reach the Parquet scan.
A caller showing several panels may ``persist()`` the view.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feeledger.operators.filters import DateLike, filter_date_range, filter_product, first_branch_id
from feeledger.operators.joins import resolve_user, sales_for_scope, scope_values


@dataclass(frozen=True)
class DashboardFilters:
    """Filter settings of one dashboard session (dates inclusive; defaults: 31 days to as_of)."""

    as_of: DateLike = None
    start: DateLike = None
    end: DateLike = None
    branch_name: str | None = None
    product_name: str | None = None


def _is_super(scope: DataFrame) -> bool:
    values = scope_values(scope)
    return values is not None and values[0]


def dashboard_view(
    sales: DataFrame, branches: DataFrame, scope: DataFrame, filters: DashboardFilters = DashboardFilters()
) -> DataFrame:
    """In-scope sales with branch name, narrowed by date, branch (Super Admin only) and product.

    The one-row scope and the chosen branch are looked up first, so the scope,
    date and branch filters reach the Parquet reader as literal predicates.
    """
    view = filter_date_range(sales_for_scope(sales, branches, scope), filters.start, filters.end, filters.as_of)
    if filters.branch_name is not None and _is_super(scope):
        view = view.where(F.coalesce(F.col("branch_id") == first_branch_id(branches, filters.branch_name), F.lit(False)))
    return filter_product(view, filters.product_name)


def user_dashboard_view(
    sales: DataFrame, branches: DataFrame, users: DataFrame, username: str, filters: DashboardFilters = DashboardFilters()
) -> DataFrame:
    return dashboard_view(sales, branches, resolve_user(users, username), filters)


def dashboard_kpis(view: DataFrame) -> DataFrame:
    """Revenue, received, pending and collection percent; no row at all for an empty view."""
    totals = view.agg(
        F.coalesce(F.sum("gross_sales"), F.lit(0).cast("decimal(22,2)")).alias("total_sales"),
        F.coalesce(F.sum("received_amount"), F.lit(0).cast("decimal(22,2)")).alias("total_received"),
        F.coalesce(F.sum("pending_amount"), F.lit(0).cast("decimal(23,2)")).alias("total_pending"),
        F.count(F.lit(1)).alias("_rows"),
    )
    percent = F.when(
        F.col("total_sales") > 0,
        F.col("total_received").cast("double") / F.col("total_sales").cast("double") * F.lit(100.0),
    ).otherwise(F.lit(0.0))
    return totals.where(F.col("_rows") > 0).select(
        "total_sales", "total_received", "total_pending", percent.alias("collection_percent")
    )


def dashboard_branch_sales(view: DataFrame, scope: DataFrame) -> DataFrame:
    """Gross per exact branch name, ascending by name; only for a Super Admin."""
    return (
        view.where(F.lit(_is_super(scope)))
        .groupBy("branch_name")
        .agg(F.sum("gross_sales").alias("gross_sales"))
        .orderBy("branch_name")
    )


def dashboard_product_sales(view: DataFrame) -> DataFrame:
    """Gross per exact, non-NULL product name, ascending by name."""
    return (
        view.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.sum("gross_sales").alias("gross_sales"))
        .orderBy("product_name")
    )


def dashboard_detail(view: DataFrame) -> DataFrame:
    """Detail rows of the view, newest id first; the sale date is shown as ``date``."""
    return view.select(
        "sale_id",
        "branch_name",
        F.col("sale_date").alias("date"),
        "name",
        "product_name",
        "gross_sales",
        "received_amount",
        "pending_amount",
        "status",
    ).orderBy(F.desc("sale_id"))


def product_options(scoped_sales: DataFrame) -> DataFrame:
    """Distinct products of the scoped sales (NULL is one option), newest sale first."""
    return (
        scoped_sales.groupBy("product_name")
        .agg(F.max("sale_id").alias("_newest"))
        .orderBy(F.desc("_newest"))
        .select("product_name")
    )
