"""Dashboard jobs over a folder of ledger tables.

The jobs show the dashboard of the first Super Admin account as of the ledger's
snapshot date (the latest payment date) with the default 31-day window; the
library functions take any user and filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.jobs.common import ledger, snapshot_date
from feeledger.jobs.reports import FIRST_SUPER_ADMIN_SQL
from feeledger.operators.joins import first_super_admin, sales_for_scope
from feeledger.plans import dashboard as dash


def _view_and_scope(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    t = ledger(spark, root)
    scope = first_super_admin(t.users)
    filters = dash.DashboardFilters(as_of=snapshot_date(t.payments))
    return dash.dashboard_view(t.sales, t.branches, scope, filters), scope


VIEW_SQL = f"""
WITH u AS ({FIRST_SUPER_ADMIN_SQL}),
     d AS (SELECT max(payment_date) AS as_of FROM payment_splits),
     v AS (SELECT s.*, b.branch_name, u.role AS scope_role
           FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id, u, d
           WHERE (coalesce(lower(rtrim(u.role)) = 'super admin', false) OR s.branch_id = u.branch_id)
             AND s.sale_date BETWEEN d.as_of - 30 AND d.as_of)
"""


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    view, _ = _view_and_scope(spark, root)
    return dash.dashboard_kpis(view)


DASHBOARD_KPIS_SQL = VIEW_SQL + """
SELECT CAST(coalesce(SUM(gross_sales), 0) AS DECIMAL(22,2)) AS total_sales,
       CAST(coalesce(SUM(received_amount), 0) AS DECIMAL(22,2)) AS total_received,
       CAST(coalesce(SUM(pending_amount), 0) AS DECIMAL(23,2)) AS total_pending,
       CASE WHEN coalesce(SUM(gross_sales), 0) > 0
            THEN CAST(coalesce(SUM(received_amount), 0) AS DOUBLE) / CAST(SUM(gross_sales) AS DOUBLE) * 100.0
            ELSE 0.0 END AS collection_percent
FROM v HAVING COUNT(*) > 0
"""


def dashboard_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    view, scope = _view_and_scope(spark, root)
    return dash.dashboard_branch_sales(view, scope)


DASHBOARD_BRANCH_SALES_SQL = VIEW_SQL + """
SELECT branch_name, CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS gross_sales
FROM v WHERE coalesce(lower(rtrim(scope_role)) = 'super admin', false)
GROUP BY branch_name ORDER BY branch_name
"""


def dashboard_product_sales(spark: SparkSession, root: str) -> DataFrame:
    view, _ = _view_and_scope(spark, root)
    return dash.dashboard_product_sales(view)


DASHBOARD_PRODUCT_SALES_SQL = VIEW_SQL + """
SELECT product_name, CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS gross_sales
FROM v WHERE product_name IS NOT NULL GROUP BY product_name ORDER BY product_name
"""


def dashboard_detail(spark: SparkSession, root: str) -> DataFrame:
    view, _ = _view_and_scope(spark, root)
    return dash.dashboard_detail(view)


DASHBOARD_DETAIL_SQL = VIEW_SQL + """
SELECT sale_id, branch_name, sale_date AS date, name, product_name, gross_sales, received_amount,
       pending_amount, status
FROM v ORDER BY sale_id DESC
"""


def product_options(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return dash.product_options(sales_for_scope(t.sales, t.branches, first_super_admin(t.users)))


PRODUCT_OPTIONS_SQL = f"""
WITH u AS ({FIRST_SUPER_ADMIN_SQL})
SELECT s.product_name FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id, u
WHERE coalesce(lower(rtrim(u.role)) = 'super admin', false) OR s.branch_id = u.branch_id
GROUP BY s.product_name ORDER BY max(s.sale_id) DESC
"""
