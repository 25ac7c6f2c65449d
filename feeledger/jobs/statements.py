"""Statement and audit jobs over a folder of ledger tables, with SQL stating the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.jobs.common import ledger, table
from feeledger.operators import statements


def sale_statements(spark: SparkSession, root: str) -> DataFrame:
    """Each sale's instalments in order, with the total paid so far and the balance left."""
    t = ledger(spark, root)
    return statements.sale_statements(t.sales, t.payments)


SALE_STATEMENTS_SQL = """
WITH p AS (SELECT payment_id, sale_id, payment_date, amount_paid, row_number() OVER w AS instalment_no,
                  SUM(coalesce(amount_paid, 0)) OVER (w ROWS UNBOUNDED PRECEDING) AS paid
           FROM payment_splits
           WINDOW w AS (PARTITION BY sale_id ORDER BY payment_date, payment_id, amount_paid NULLS FIRST))
SELECT p.payment_id, p.sale_id, p.instalment_no, p.payment_date, p.amount_paid,
       CAST(p.paid AS DECIMAL(22,2)) AS paid_to_date, CAST(s.gross_sales - p.paid AS DECIMAL(23,2)) AS balance_left
FROM p JOIN customer_sales s ON p.sale_id = s.sale_id
"""


def double_entries(spark: SparkSession, root: str) -> DataFrame:
    """Payments that look keyed in twice, each with the first one it repeats."""
    return statements.double_entries(ledger(spark, root).payments)


DOUBLE_ENTRIES_SQL = """
SELECT payment_id, first_payment_id, sale_id, payment_date, amount_paid
FROM (SELECT *, min(payment_id) OVER (PARTITION BY sale_id, payment_date, amount_paid, lower(rtrim(payment_method)))
                AS first_payment_id FROM payment_splits)
WHERE payment_id > first_payment_id
"""


def payment_history(spark: SparkSession, root: str) -> DataFrame:
    """Every state of every payment with the time it held, from the stored payments and the change log."""
    return statements.payment_history(ledger(spark, root).payments, table(spark, root, "payment_changes"))


PAYMENT_HISTORY_SQL = """
WITH e AS (SELECT payment_id, sale_id, payment_date, amount_paid, payment_method, -1 AS seq, 'insert' AS kind,
                  CAST(NULL AS TIMESTAMP) AS valid_from FROM payment_splits
           UNION ALL
           SELECT DISTINCT payment_id, new_sale_id, new_payment_date, new_amount, new_payment_method, change_seq,
                  change_type, changed_at FROM payment_changes),
b AS (SELECT *, (SELECT max_by(x.kind, x.seq) FROM e x
                 WHERE x.payment_id = e.payment_id AND x.seq < e.seq AND x.kind <> 'update') AS before FROM e),
f AS (SELECT *, count(*) FILTER (kind <> 'delete') OVER (w ROWS UNBOUNDED PRECEDING) AS version,
             lead(valid_from) OVER w AS valid_to
      FROM b WHERE kind = 'insert' OR before = 'insert' WINDOW w AS (PARTITION BY payment_id ORDER BY seq))
SELECT payment_id, version, sale_id, payment_date, amount_paid, payment_method, valid_from, valid_to
FROM f WHERE kind <> 'delete'
"""


def collection_curve(spark: SparkSession, root: str) -> DataFrame:
    """How much of each month's gross sales was collected by each month after."""
    t = ledger(spark, root)
    return statements.collection_curve(t.sales, t.payments)


COLLECTION_CURVE_SQL = """
WITH m AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS sale_month,
                  CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS gross_sales FROM customer_sales GROUP BY 1),
l AS (SELECT max(payment_date) AS latest FROM payment_splits),
g AS (SELECT m.*, CAST(unnest(range(0, greatest(0, coalesce(date_diff('month', sale_month, latest), 0)) + 1)) AS INTEGER)
             AS months_since FROM m, l),
p AS (SELECT CAST(date_trunc('month', s.sale_date) AS DATE) AS sale_month,
             greatest(0, date_diff('month', s.sale_date, p.payment_date)) AS paid_after, SUM(p.amount_paid) AS paid
      FROM payment_splits p JOIN customer_sales s ON p.sale_id = s.sale_id GROUP BY 1, 2),
c AS (SELECT g.sale_month, g.months_since, g.gross_sales, CAST(coalesce(SUM(p.paid), 0) AS DECIMAL(22,2)) AS collected
      FROM g LEFT JOIN p ON p.sale_month = g.sale_month AND p.paid_after <= g.months_since GROUP BY 1, 2, 3)
SELECT *, CASE WHEN gross_sales > 0 THEN CAST(collected AS DOUBLE) / CAST(gross_sales AS DOUBLE) * 100 ELSE 0 END
       AS collected_percent FROM c
"""
