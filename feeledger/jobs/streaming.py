"""The balance stream run over a folder's change feed until everything available is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.jobs.common import kept_location, ledger
from feeledger.sources.tables import table_path
from feeledger.streaming.balances import stream_sale_balances as run_stream


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``; the file stream source needs a folder or a glob, not a file."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_sale_balances(spark: SparkSession, root: str) -> DataFrame:
    """Process what the feed has brought since the last run on this folder, and return all balances."""
    t = ledger(spark, root)
    return run_stream(
        spark,
        t.sales,
        t.payments,
        exact_glob(table_path(root, "payment_changes")),
        kept_location(spark, root, "balance-stream"),
    )


# The final balances as a batch statement: opening payments plus the net of each distinct change.
STREAM_SALE_BALANCES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM payment_changes),
d AS (SELECT new_sale_id AS sale_id, coalesce(new_amount, 0) AS delta FROM ch
      WHERE change_type IN ('insert', 'update') AND new_sale_id IS NOT NULL
      UNION ALL
      SELECT old_sale_id, -coalesce(old_amount, 0) FROM ch
      WHERE change_type IN ('delete', 'update') AND old_sale_id IS NOT NULL),
net AS (SELECT sale_id, SUM(delta) AS net FROM d GROUP BY sale_id),
op AS (SELECT sale_id, SUM(amount_paid) AS paid FROM payment_splits GROUP BY sale_id),
r AS (SELECT s.sale_id, s.gross_sales, CAST(coalesce(op.paid, 0) + net.net AS DECIMAL(12,2)) AS received
      FROM net JOIN customer_sales s ON net.sale_id = s.sale_id LEFT JOIN op ON op.sale_id = s.sale_id)
SELECT sale_id, received AS received_amount, CAST(gross_sales - received AS DECIMAL(13,2)) AS pending_amount,
       CASE WHEN gross_sales - received <= 0 THEN 'Close' ELSE 'Open' END AS status
FROM r
"""
