"""Report jobs over a folder of ledger tables: scans, filters, joins, aggregates and top-k.

Each job takes ``(spark, root)``, reads the tables under ``root`` and returns a
lazy DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
views named after the tables; the tests compare each job with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.ledger import with_pending_amount, with_status
from feeledger.jobs.common import kept_location, ledger, snapshot_date, table
from feeledger.operators import aggregates as agg
from feeledger.operators import filters, joins, scans, topk
from feeledger.plans import listings, reports

SALE_COLS_SQL = (
    "sale_id, branch_id, sale_date, name, mobile_number, product_name, "
    "gross_sales, received_amount, pending_amount, status"
)


def _s_sql(alias: str) -> str:
    return ", ".join(f"{alias}.{c.strip()}" for c in SALE_COLS_SQL.split(","))


# --- scans -------------------------------------------------------------------

def all_sales(spark: SparkSession, root: str) -> DataFrame:
    return scans.all_sales(ledger(spark, root).sales)


ALL_SALES_SQL = f"SELECT {SALE_COLS_SQL} FROM customer_sales"


def all_branches(spark: SparkSession, root: str) -> DataFrame:
    return scans.all_branches(ledger(spark, root).branches)


ALL_BRANCHES_SQL = "SELECT branch_id, branch_name, branch_admin_name FROM branches"


def all_payments(spark: SparkSession, root: str) -> DataFrame:
    return scans.all_payments(ledger(spark, root).payments)


ALL_PAYMENTS_SQL = "SELECT payment_id, sale_id, payment_date, amount_paid, payment_method FROM payment_splits"


def all_users(spark: SparkSession, root: str) -> DataFrame:
    return scans.all_users(ledger(spark, root).users)


ALL_USERS_SQL = "SELECT user_id, username, email, branch_id, role FROM users"

# --- filters -----------------------------------------------------------------


def open_sales(spark: SparkSession, root: str) -> DataFrame:
    return filters.open_sales(ledger(spark, root).sales)


OPEN_SALES_SQL = f"SELECT {SALE_COLS_SQL} FROM customer_sales WHERE lower(rtrim(status)) = 'open'"


def closed_sales(spark: SparkSession, root: str) -> DataFrame:
    return filters.closed_sales(ledger(spark, root).sales)


CLOSED_SALES_SQL = f"SELECT {SALE_COLS_SQL} FROM customer_sales WHERE lower(rtrim(status)) = 'close'"


def customer_pending_report(spark: SparkSession, root: str) -> DataFrame:
    return filters.customer_pending_report(ledger(spark, root).sales)


CUSTOMER_PENDING_REPORT_SQL = (
    "SELECT name, gross_sales, received_amount, pending_amount, status FROM customer_sales "
    "WHERE pending_amount > 0"
)


def high_pending_sales(spark: SparkSession, root: str) -> DataFrame:
    return filters.high_pending_sales(ledger(spark, root).sales)


HIGH_PENDING_SALES_SQL = f"SELECT {SALE_COLS_SQL} FROM customer_sales WHERE pending_amount > 5000.00"


def high_value_sales(spark: SparkSession, root: str) -> DataFrame:
    return filters.high_value_sales(ledger(spark, root).sales)


HIGH_VALUE_SALES_SQL = f"SELECT {SALE_COLS_SQL} FROM customer_sales WHERE gross_sales > 10000.00"


def filter_date_range(spark: SparkSession, root: str) -> DataFrame:
    """The default window: the 31 days ending on the ledger's snapshot date."""
    t = ledger(spark, root)
    return filters.filter_date_range(t.sales, as_of=snapshot_date(t.payments))


FILTER_DATE_RANGE_SQL = f"""
WITH d AS (SELECT max(payment_date) AS as_of FROM payment_splits)
SELECT {SALE_COLS_SQL} FROM customer_sales, d
WHERE sale_date BETWEEN d.as_of - 30 AND d.as_of
"""


def _first_branch_name(branches: DataFrame) -> str | None:
    """The name of the branch with the lowest id (the flagship in the option list)."""
    row = branches.orderBy("branch_id").select("branch_name").first()
    return None if row is None else row["branch_name"]


def filter_branch(spark: SparkSession, root: str) -> DataFrame:
    """Sales of the branch chosen by the first name in the branch option list."""
    t = ledger(spark, root)
    name = _first_branch_name(t.branches)
    return t.sales.limit(0) if name is None else filters.filter_branch(t.sales, t.branches, name)


FILTER_BRANCH_SQL = f"""
WITH n AS (SELECT branch_name FROM branches ORDER BY branch_id LIMIT 1),
     c AS (SELECT min(b.branch_id) AS id FROM branches b, n WHERE b.branch_name = n.branch_name)
SELECT {_s_sql('s')} FROM customer_sales s, c WHERE s.branch_id = c.id
"""


def _most_sold_product(sales: DataFrame) -> str | None:
    """The non-NULL product with the most sales (ties by name)."""
    row = (
        sales.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .count()
        .orderBy(F.desc("count"), "product_name")
        .select("product_name")
        .first()
    )
    return None if row is None else row["product_name"]


def filter_product(spark: SparkSession, root: str) -> DataFrame:
    """Sales of the best-selling product, matched exactly."""
    t = ledger(spark, root)
    product = _most_sold_product(t.sales)
    return t.sales.limit(0) if product is None else filters.filter_product(t.sales, product)


MOST_SOLD_PRODUCT_SQL = """
SELECT product_name FROM customer_sales WHERE product_name IS NOT NULL
GROUP BY product_name ORDER BY count(*) DESC, product_name LIMIT 1
"""

FILTER_PRODUCT_SQL = f"""
WITH p AS ({MOST_SOLD_PRODUCT_SQL})
SELECT {_s_sql('s')} FROM customer_sales s, p WHERE s.product_name = p.product_name
"""


def open_bills(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return filters.open_bills(t.sales, t.branches)


OPEN_BILLS_SQL = """
SELECT s.sale_id, s.name, s.pending_amount,
       coalesce(s.name, '') || ' - Pending: Rs. ' || coalesce(CAST(s.pending_amount AS VARCHAR), '') AS label
FROM customer_sales s WHERE lower(s.status) = 'open'
  AND s.branch_id IN (SELECT branch_id FROM branches)
"""


def payable_amount(spark: SparkSession, root: str) -> DataFrame:
    return filters.payable_amount(ledger(spark, root).sales, table(spark, root, "payment_requests"))


PAYABLE_AMOUNT_SQL = """
SELECT sale_id, pending_amount AS max_amount FROM customer_sales
WHERE lower(rtrim(status)) = 'open' AND sale_id IN (SELECT sale_id FROM payment_requests)
"""


def branch_lookup(spark: SparkSession, root: str) -> DataFrame:
    return filters.branch_lookup(ledger(spark, root).branches)


BRANCH_LOOKUP_SQL = "SELECT branch_id, branch_name FROM branches"


def with_pending_amount_job(spark: SparkSession, root: str) -> DataFrame:
    return with_pending_amount(ledger(spark, root).sales)


WITH_PENDING_AMOUNT_SQL = """
SELECT sale_id, branch_id, sale_date, name, mobile_number, product_name, gross_sales, received_amount,
       CAST(gross_sales - received_amount AS DECIMAL(13,2)) AS pending_amount, status
FROM customer_sales
"""


def with_status_job(spark: SparkSession, root: str) -> DataFrame:
    return with_status(ledger(spark, root).sales)


WITH_STATUS_SQL = """
SELECT sale_id, branch_id, sale_date, name, mobile_number, product_name, gross_sales, received_amount,
       pending_amount, CASE WHEN pending_amount <= 0 THEN 'Close' ELSE 'Open' END AS status
FROM customer_sales
"""

# --- joins -------------------------------------------------------------------


def sales_with_branch(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return joins.sales_with_branch(t.sales, t.branches)


SALES_WITH_BRANCH_SQL = f"""
SELECT {_s_sql('s')}, b.branch_name FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id
ORDER BY s.sale_id DESC
"""


def sales_for_branch(spark: SparkSession, root: str) -> DataFrame:
    """The listing page with no branch chosen: every branch."""
    t = ledger(spark, root)
    return joins.sales_for_branch(t.sales, t.branches)


SALES_FOR_BRANCH_SQL = SALES_WITH_BRANCH_SQL


def user_scope(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return joins.user_scope(t.users, t.branches)


USER_SCOPE_SQL = """
SELECT u.user_id, u.username, u.role, u.branch_id, b.branch_name
FROM users u LEFT JOIN branches b ON u.branch_id = b.branch_id
"""


def sales_for_user(spark: SparkSession, root: str) -> DataFrame:
    """Sales visible to the first Super Admin account."""
    t = ledger(spark, root)
    return joins.sales_for_scope(t.sales, t.branches, joins.first_super_admin(t.users))


FIRST_SUPER_ADMIN_SQL = """
SELECT user_id, role, branch_id FROM users WHERE lower(rtrim(role)) = 'super admin'
ORDER BY user_id LIMIT 1
"""

SALES_FOR_USER_SQL = f"""
WITH u AS ({FIRST_SUPER_ADMIN_SQL})
SELECT {_s_sql('s')}, b.branch_name
FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id, u
WHERE coalesce(lower(rtrim(u.role)) = 'super admin', false) OR s.branch_id = u.branch_id
"""


def sales_for_branch_name(spark: SparkSession, root: str) -> DataFrame:
    """Sales of every branch sharing the first option-list name, ignoring case and trailing spaces."""
    t = ledger(spark, root)
    name = _first_branch_name(t.branches)
    return t.sales.limit(0) if name is None else joins.sales_for_branch_name(t.sales, t.branches, name)


SALES_FOR_BRANCH_NAME_SQL = f"""
WITH n AS (SELECT branch_name FROM branches ORDER BY branch_id LIMIT 1)
SELECT {SALE_COLS_SQL} FROM customer_sales
WHERE branch_id IN (SELECT b.branch_id FROM branches b, n
                    WHERE lower(rtrim(b.branch_name)) = lower(rtrim(n.branch_name)))
"""


def sale_details_with_branch(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return joins.sale_details_with_branch(t.sales, t.branches)


SALE_DETAILS_WITH_BRANCH_SQL = """
SELECT s.sale_id, s.name, s.product_name, s.gross_sales, b.branch_name
FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id
"""


def sales_with_payment_method(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return joins.sales_with_payment_method(t.sales, t.payments)


SALES_WITH_PAYMENT_METHOD_SQL = """
SELECT p.sale_id, s.name, p.payment_method FROM payment_splits p JOIN customer_sales s ON p.sale_id = s.sale_id
"""


def sales_with_branch_admin(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return joins.sales_with_branch_admin(t.sales, t.branches)


SALES_WITH_BRANCH_ADMIN_SQL = """
SELECT s.sale_id, s.name, b.branch_admin_name FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id
"""

# --- aggregates ----------------------------------------------------------------


def total_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    return agg.total_gross_sales(ledger(spark, root).sales)


TOTAL_GROSS_SALES_SQL = "SELECT CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS total_gross_sales FROM customer_sales"


def total_received_amount(spark: SparkSession, root: str) -> DataFrame:
    return agg.total_received_amount(ledger(spark, root).sales)


TOTAL_RECEIVED_AMOUNT_SQL = (
    "SELECT CAST(SUM(received_amount) AS DECIMAL(22,2)) AS total_received_amount FROM customer_sales"
)


def total_pending_amount(spark: SparkSession, root: str) -> DataFrame:
    return agg.total_pending_amount(ledger(spark, root).sales)


TOTAL_PENDING_AMOUNT_SQL = (
    "SELECT CAST(SUM(pending_amount) AS DECIMAL(23,2)) AS total_pending_amount FROM customer_sales"
)


def average_gross_sales(spark: SparkSession, root: str) -> DataFrame:
    return agg.average_gross_sales(ledger(spark, root).sales)


# Exact half-up mean to six decimals, computed on whole cents.
AVERAGE_GROSS_SALES_SQL = """
WITH t AS (SELECT SUM(CAST(gross_sales * 100 AS HUGEINT)) AS s, COUNT(gross_sales) AS n FROM customer_sales)
SELECT CAST(CAST(CASE WHEN s >= 0 THEN (2 * s * 10000 + n) // (2 * n)
                      ELSE -((-2 * s * 10000 + n) // (2 * n)) END AS DECIMAL(22,0))
            * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(16,6)) AS average_gross_sales
FROM t
"""


def gross_sales_by_branch(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return agg.gross_sales_by_branch(t.sales, t.branches)


GROSS_SALES_BY_BRANCH_SQL = """
SELECT b.branch_name, CAST(SUM(s.gross_sales) AS DECIMAL(22,2)) AS total_gross_sales
FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id GROUP BY b.branch_name
"""


def sales_count_by_branch(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return agg.sales_count_by_branch(t.sales, t.branches)


SALES_COUNT_BY_BRANCH_SQL = """
SELECT b.branch_name, COUNT(s.sale_id) AS total_sales_count
FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id GROUP BY b.branch_name
"""


def branch_receivables(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return agg.branch_receivables(t.sales, t.branches)


BRANCH_RECEIVABLES_SQL = """
SELECT b.branch_name, COUNT(s.sale_id) AS sales_count,
       CAST(SUM(s.gross_sales) AS DECIMAL(22,2)) AS total_gross,
       CAST(SUM(s.received_amount) AS DECIMAL(22,2)) AS total_received,
       CAST(SUM(s.pending_amount) AS DECIMAL(23,2)) AS total_pending
FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id GROUP BY b.branch_name
"""


def payment_total_by_sale(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return agg.payment_total_by_sale(t.sales, t.payments)


PAYMENT_TOTAL_BY_SALE_SQL = """
SELECT s.sale_id, s.name, CAST(p.total AS DECIMAL(22,2)) AS total_payment
FROM customer_sales s JOIN (SELECT sale_id, SUM(amount_paid) AS total FROM payment_splits GROUP BY sale_id) p
  ON s.sale_id = p.sale_id
"""


def collection_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    return agg.collection_by_payment_method(ledger(spark, root).payments)


COLLECTION_BY_PAYMENT_METHOD_SQL = """
SELECT m AS payment_method, CAST(SUM(amount_paid) AS DECIMAL(22,2)) AS total_collection
FROM (SELECT amount_paid, CASE lower(rtrim(payment_method)) WHEN 'cash' THEN 'Cash' WHEN 'upi' THEN 'UPI'
             WHEN 'card' THEN 'Card' ELSE payment_method END AS m FROM payment_splits)
GROUP BY m
"""


def daily_sales_trend(spark: SparkSession, root: str) -> DataFrame:
    return agg.daily_sales_trend(ledger(spark, root).sales)


DAILY_SALES_TREND_SQL = """
SELECT sale_date, CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS daily_sales
FROM customer_sales GROUP BY sale_date ORDER BY sale_date
"""


def monthly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return agg.monthly_sales_summary(ledger(spark, root).sales)


MONTHLY_SALES_SUMMARY_SQL = """
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS total_sales
FROM customer_sales GROUP BY 1, 2 ORDER BY 1, 2
"""


def next_sale_id(spark: SparkSession, root: str) -> DataFrame:
    return agg.next_sale_id(ledger(spark, root).sales)


NEXT_SALE_ID_SQL = "SELECT CAST(coalesce(max(sale_id), 0) + 1 AS BIGINT) AS next_sale_id FROM customer_sales"

# --- top-k and listing order ---------------------------------------------------


def top_sales(spark: SparkSession, root: str) -> DataFrame:
    return topk.top_sales(ledger(spark, root).sales)


TOP_SALES_SQL = f"SELECT {SALE_COLS_SQL} FROM customer_sales ORDER BY gross_sales DESC, sale_id LIMIT 3"


def top_branch(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return topk.top_branch(t.sales, t.branches)


TOP_BRANCH_SQL = """
SELECT b.branch_name, CAST(SUM(s.gross_sales) AS DECIMAL(22,2)) AS total_sales
FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id GROUP BY b.branch_name
ORDER BY total_sales DESC, b.branch_name LIMIT 1
"""


def newest_sales_first(spark: SparkSession, root: str) -> DataFrame:
    return topk.newest_sales_first(ledger(spark, root).sales)


NEWEST_SALES_FIRST_SQL = f"SELECT {SALE_COLS_SQL} FROM customer_sales ORDER BY sale_id DESC"

# --- catalogue -----------------------------------------------------------------


def run_report(spark: SparkSession, root: str, name: str = "monthly_sales_summary") -> DataFrame:
    """The rows of the canned report ``name``, over all sales and without user scoping."""
    return reports.run_report(ledger(spark, root).as_dict(), name)


RUN_REPORT_SQL = MONTHLY_SALES_SUMMARY_SQL


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """Every canned report published under its name, and the rows of all of them as text cells."""
    tables = ledger(spark, root).as_dict()
    published = reports.publish_reports(spark, tables, kept_location(spark, root, "reports"))
    return reports.report_cells(spark, published)


def branch_sales_listings(spark: SparkSession, root: str) -> DataFrame:
    """Each branch's sales listing published by itself, newest sale first, and the rows of all of them."""
    t = ledger(spark, root)
    published = listings.publish_listings(spark, t.sales, t.branches, kept_location(spark, root, "listings"))
    return listings.all_listings(spark, published)


BRANCH_SALES_LISTINGS_SQL = f"""
SELECT {_s_sql("s")}, b.branch_name, row_number() OVER (PARTITION BY s.branch_id ORDER BY s.sale_id DESC) AS position
FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id
"""

# --- further receivables reports -------------------------------------------------


def receivables_aging(spark: SparkSession, root: str) -> DataFrame:
    """Owed money by branch name and age bucket as of the ledger's snapshot date."""
    t = ledger(spark, root)
    return agg.receivables_aging(t.sales, t.branches, snapshot_date(t.payments))


RECEIVABLES_AGING_SQL = """
WITH d AS (SELECT max(payment_date) AS as_of FROM payment_splits),
a AS (SELECT s.branch_id, s.sale_id, s.pending_amount, date_diff('day', s.sale_date, d.as_of) AS age
      FROM customer_sales s, d WHERE s.pending_amount > 0)
SELECT b.branch_name,
       CASE WHEN age < 0 THEN 'dated_after_as_of' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END AS age_bucket,
       COUNT(a.sale_id) AS sales_count, CAST(SUM(a.pending_amount) AS DECIMAL(23,2)) AS total_pending
FROM a JOIN branches b ON a.branch_id = b.branch_id
GROUP BY 1, 2
"""


def monthly_collections(spark: SparkSession, root: str) -> DataFrame:
    return agg.monthly_collections(ledger(spark, root).payments)


MONTHLY_COLLECTIONS_SQL = """
SELECT CAST(year(payment_date) AS INTEGER) AS year, CAST(month(payment_date) AS INTEGER) AS month,
       COUNT(*) AS payments_count, CAST(SUM(amount_paid) AS DECIMAL(22,2)) AS total_collected
FROM payment_splits GROUP BY 1, 2 ORDER BY 1, 2
"""


def customer_balances(spark: SparkSession, root: str) -> DataFrame:
    return agg.customer_balances(ledger(spark, root).sales)


CUSTOMER_BALANCES_SQL = """
SELECT name, mobile_number, COUNT(sale_id) AS sales_count,
       CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS total_gross,
       CAST(SUM(received_amount) AS DECIMAL(22,2)) AS total_received,
       CAST(SUM(pending_amount) AS DECIMAL(23,2)) AS total_pending
FROM customer_sales WHERE trim(name) <> '' AND trim(mobile_number) <> ''
GROUP BY name, mobile_number HAVING COUNT(sale_id) > 1
"""


# The canned catalogue with its default parameters, one statement per report name.
CATALOGUE_SQL = {
    "all_sales": ALL_SALES_SQL,
    "all_branches": ALL_BRANCHES_SQL,
    "all_payments": ALL_PAYMENTS_SQL,
    "open_sales": OPEN_SALES_SQL,
    "sales_for_branch_name": f"""SELECT {SALE_COLS_SQL} FROM customer_sales WHERE branch_id IN
        (SELECT branch_id FROM branches WHERE lower(rtrim(branch_name)) = 'riverside')""",
    "total_gross_sales": TOTAL_GROSS_SALES_SQL,
    "total_received_amount": TOTAL_RECEIVED_AMOUNT_SQL,
    "total_pending_amount": TOTAL_PENDING_AMOUNT_SQL,
    "sales_count_by_branch": SALES_COUNT_BY_BRANCH_SQL,
    "average_gross_sales": AVERAGE_GROSS_SALES_SQL,
    "sale_details_with_branch": SALE_DETAILS_WITH_BRANCH_SQL,
    "payment_total_by_sale": PAYMENT_TOTAL_BY_SALE_SQL,
    "gross_sales_by_branch": GROSS_SALES_BY_BRANCH_SQL,
    "sales_with_payment_method": SALES_WITH_PAYMENT_METHOD_SQL,
    "sales_with_branch_admin": SALES_WITH_BRANCH_ADMIN_SQL,
    "high_pending_sales": HIGH_PENDING_SALES_SQL,
    "top_sales": TOP_SALES_SQL,
    "top_branch": TOP_BRANCH_SQL,
    "monthly_sales_summary": MONTHLY_SALES_SUMMARY_SQL,
    "collection_by_payment_method": COLLECTION_BY_PAYMENT_METHOD_SQL,
    "closed_sales": CLOSED_SALES_SQL,
    "daily_sales_trend": DAILY_SALES_TREND_SQL,
    "customer_pending_report": CUSTOMER_PENDING_REPORT_SQL,
    "high_value_sales": HIGH_VALUE_SALES_SQL,
}

# Orders that are part of a report's result.
_POSITION_SQL = {
    "daily_sales_trend": "sale_date",
    "monthly_sales_summary": "year, month",
    "top_sales": "gross_sales DESC, sale_id",
    "top_branch": "total_sales DESC, branch_name",
}


def _cells_sql(name: str, sql: str) -> str:
    place = f"CAST(row_number() OVER (ORDER BY {_POSITION_SQL[name]}) AS INTEGER)" if name in _POSITION_SQL else "NULL::INTEGER"
    return f"""
SELECT '{name}' AS report_name, position, list_value(*COLUMNS(* EXCLUDE (position))) AS cells
FROM (SELECT COLUMNS(* EXCLUDE (position))::VARCHAR, position FROM (SELECT *, {place} AS position FROM ({sql})))"""


PUBLISH_REPORTS_SQL = "\nUNION ALL\n".join(_cells_sql(name, sql) for name, sql in CATALOGUE_SQL.items())


def branch_product_mix(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return agg.branch_product_mix(t.sales, t.branches)


BRANCH_PRODUCT_MIX_SQL = """
WITH m AS (SELECT b.branch_name, s.product_name, CAST(SUM(s.gross_sales) AS DECIMAL(22,2)) AS gross_sales
           FROM customer_sales s JOIN branches b ON s.branch_id = b.branch_id GROUP BY b.branch_name, s.product_name),
t AS (SELECT branch_name, CAST(SUM(gross_sales) AS DOUBLE) AS total FROM m GROUP BY branch_name)
SELECT m.branch_name, m.product_name, m.gross_sales,
       CASE WHEN t.total > 0 THEN CAST(m.gross_sales AS DOUBLE) / t.total * 100 ELSE 0 END AS share_percent
FROM m JOIN t ON m.branch_name = t.branch_name
"""


def collections_by_branch(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return agg.collections_by_branch(t.sales, t.payments, t.branches)


COLLECTIONS_BY_BRANCH_SQL = """
WITH p AS (SELECT sale_id, amount_paid,
                  CASE lower(rtrim(payment_method)) WHEN 'cash' THEN 'Cash' WHEN 'upi' THEN 'UPI'
                       WHEN 'card' THEN 'Card' ELSE payment_method END AS payment_method
           FROM payment_splits)
SELECT b.branch_name, p.payment_method, COUNT(*) AS payments_count,
       CAST(SUM(p.amount_paid) AS DECIMAL(22,2)) AS total_collected
FROM p JOIN customer_sales s ON p.sale_id = s.sale_id JOIN branches b ON s.branch_id = b.branch_id
GROUP BY b.branch_name, p.payment_method
"""


def overdue_open_sales(spark: SparkSession, root: str) -> DataFrame:
    """Open sales with nothing paid in the 60 days before the ledger's snapshot date."""
    t = ledger(spark, root)
    return agg.overdue_open_sales(t.sales, t.payments, snapshot_date(t.payments))


OVERDUE_OPEN_SALES_SQL = """
WITH d AS (SELECT max(payment_date) AS as_of FROM payment_splits),
last AS (SELECT sale_id, max(payment_date) AS last_payment_date FROM payment_splits GROUP BY sale_id),
o AS (SELECT s.sale_id, s.branch_id, s.name, s.pending_amount, l.last_payment_date,
             CAST(date_diff('day', coalesce(l.last_payment_date, s.sale_date), d.as_of) AS INTEGER) AS days_since
      FROM customer_sales s LEFT JOIN last l ON s.sale_id = l.sale_id, d
      WHERE coalesce(lower(rtrim(s.status)) = 'open', false) AND s.pending_amount > 0)
SELECT * FROM o WHERE days_since > 60
"""


def monthly_billing_vs_collection(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return agg.monthly_billing_vs_collection(t.sales, t.payments, t.branches)


MONTHLY_BILLING_VS_COLLECTION_SQL = """
WITH b AS (SELECT branch_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
                  SUM(gross_sales) AS billed
           FROM customer_sales GROUP BY 1, 2, 3),
c AS (SELECT s.branch_id, CAST(year(p.payment_date) AS INTEGER) AS year,
             CAST(month(p.payment_date) AS INTEGER) AS month, SUM(p.amount_paid) AS collected
      FROM payment_splits p JOIN customer_sales s ON p.sale_id = s.sale_id GROUP BY 1, 2, 3),
j AS (SELECT coalesce(b.branch_id, c.branch_id) AS branch_id, coalesce(b.year, c.year) AS year,
             coalesce(b.month, c.month) AS month, b.billed, c.collected
      FROM b FULL OUTER JOIN c ON b.branch_id = c.branch_id AND b.year = c.year AND b.month = c.month)
SELECT br.branch_name, j.year, j.month, CAST(SUM(j.billed) AS DECIMAL(22,2)) AS total_billed,
       CAST(SUM(j.collected) AS DECIMAL(22,2)) AS total_collected
FROM j JOIN branches br ON j.branch_id = br.branch_id
GROUP BY br.branch_name, j.year, j.month ORDER BY br.branch_name, j.year, j.month
"""
