"""Jobs about customers and for staff: matching, suggestions, bills likely to be paid on, notices of closed and reopened bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.jobs.common import kept, kept_location, ledger, snapshot_date, table
from feeledger.jobs.ledger import APPLY_PAYMENT_CHANGES_SQL
from feeledger.operators import customers, likelihood
from feeledger.operators.balances import merge_payment_log
from feeledger.plans.notices import COLUMNS, changed_statuses, notices, queue_notices
from feeledger.session import shared_root
from feeledger.sources.kept_ledger import change_payments
from feeledger.sources.versions import latest, read_current, write_tables


def match_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customer of every sale; a table ``customers`` with their latest name and number is published too."""
    sales = ledger(spark, root).sales
    out = kept_location(spark, root, "customers")
    write_tables(
        spark,
        {"sale_customers": customers.match_customers(sales)},
        out,
        derive=lambda new: {"customers": customers.customer_table(sales, new["sale_customers"])},
    )
    return read_current(spark, out, "sale_customers")


MATCH_CUSTOMERS_SQL = """
WITH k AS (SELECT sale_id, right(nullif(regexp_replace(mobile_number, '[^0-9]', '', 'g'), ''), 10) AS mobile,
                  nullif(nfc_normalize(trim(regexp_replace(lower(name), '\\s+', ' ', 'g'))), '') AS person
           FROM customer_sales)
SELECT sale_id, CASE WHEN length(mobile) = 10 AND person IS NOT NULL
                     THEN min(sale_id) OVER (PARTITION BY mobile, person) ELSE sale_id END AS customer_id
FROM k
"""


def recommend_courses(spark: SparkSession, root: str) -> DataFrame:
    """Up to three further courses for every customer."""
    sales = ledger(spark, root).sales
    return customers.recommend_courses(sales, customers.match_customers(sales))


RECOMMEND_COURSES_SQL = f"""
WITH c AS ({MATCH_CUSTOMERS_SQL}),
t AS (SELECT DISTINCT customer_id, lower(trim(product_name)) AS course
      FROM customer_sales JOIN c USING (sale_id) WHERE trim(product_name) <> ''),
b AS (SELECT x.course, y.course AS other, count(*) AS bond
      FROM t x JOIN t y ON x.customer_id = y.customer_id AND x.course <> y.course GROUP BY 1, 2),
s AS (SELECT t.customer_id, b.other AS course, CAST(sum(b.bond) AS BIGINT) AS score FROM t JOIN b ON t.course = b.course
      WHERE NOT EXISTS (SELECT 1 FROM t h WHERE h.customer_id = t.customer_id AND h.course = b.other) GROUP BY 1, 2)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, course) AS INTEGER) AS rank, course, score
FROM s QUALIFY rank <= 3
"""


def payment_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """How likely each open bill is to be paid on in the 30 days after the latest payment.

    Two more tables are published with it: ``payment_record``, the past that this was learnt from, and
    ``likelihood_report``, how well the same method foretold the last 30 days from what was known before them.
    """
    t = ledger(spark, root)
    as_of = snapshot_date(t.payments)
    out = kept_location(spark, root, "likelihood")
    write_tables(
        spark,
        {"payment_record": likelihood.payment_record(t.sales, t.payments, as_of)},
        out,
        derive=lambda new: {
            "payment_likelihood": likelihood.payment_likelihood(t.sales, t.payments, as_of, new["payment_record"]),
            "likelihood_report": likelihood.likelihood_report(new["payment_record"]),
        },
    )
    return read_current(spark, out, "payment_likelihood")


def status_notices(spark: SparkSession, root: str) -> DataFrame:
    """All notices of bills that payment changes closed or reopened, queued as one message per user.

    Only changes that no earlier run has seen give new notices.
    """
    shared_root(spark)
    t = ledger(spark, root)
    before = kept(spark, root, "notified")
    outbox = latest(spark, kept_location(spark, root, "outbox"))
    after = change_payments(spark, before, table(spark, root, "payment_changes"), merge_payment_log)
    if after != before or "notices" not in outbox.tables:
        outbox = queue_notices(spark, outbox, notices(changed_statuses(spark, before, after), t.users, t.branches))
    return outbox.read(spark, "notices").select(*COLUMNS)


STATUS_NOTICES_SQL = f"""
WITH held AS ({APPLY_PAYMENT_CHANGES_SQL}),
o AS (SELECT sale_id, sum(amount_paid) AS paid FROM payment_splits GROUP BY sale_id),
n AS (SELECT sale_id, sum(amount_paid) AS paid FROM held GROUP BY sale_id),
s AS (SELECT s.sale_id, s.branch_id,
             CASE WHEN gross_sales - coalesce(o.paid, 0) <= 0 THEN 'Close' ELSE 'Open' END AS old_status,
             CASE WHEN gross_sales - coalesce(n.paid, 0) <= 0 THEN 'Close' ELSE 'Open' END AS new_status,
             CAST(gross_sales - coalesce(n.paid, 0) AS DECIMAL(23,2)) AS pending_amount
      FROM customer_sales s LEFT JOIN o ON s.sale_id = o.sale_id LEFT JOIN n ON s.sale_id = n.sale_id
      WHERE s.branch_id IN (SELECT branch_id FROM branches))
SELECT u.user_id, u.email, s.sale_id, s.old_status, s.new_status, s.pending_amount
FROM s JOIN users u ON u.branch_id = s.branch_id OR coalesce(lower(rtrim(u.role)) = 'super admin', false)
WHERE s.old_status <> s.new_status
"""
