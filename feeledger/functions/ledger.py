"""Column expressions for the ledger rule.

    received_amount = sum of the sale's non-null payment amounts (0 when none)
    pending_amount  = gross_sales - received_amount        (NULL when received is NULL)
    status          = 'Close' when pending_amount <= 0, else 'Open' (also when NULL)

All arithmetic stays in decimal so no rounding is introduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.schemas import MONEY, PENDING, SALE_COLUMNS

OPEN = "Open"
CLOSE = "Close"


def pending_expr(gross: Column | str = "gross_sales", received: Column | str = "received_amount") -> Column:
    """Gross minus received as ``decimal(13,2)``; NULL propagates."""
    return (F.col(gross) if isinstance(gross, str) else gross) - (
        F.col(received) if isinstance(received, str) else received
    )


def status_expr(pending: Column | str = "pending_amount") -> Column:
    """'Close' when nothing is pending, 'Open' otherwise (a NULL pending is open)."""
    p = F.col(pending) if isinstance(pending, str) else pending
    return F.when(p <= 0, F.lit(CLOSE)).otherwise(F.lit(OPEN))


def with_pending_amount(sales: DataFrame) -> DataFrame:
    """Replace pending_amount by gross_sales - received_amount, as the stored computed column does."""
    return sales.withColumn("pending_amount", pending_expr().cast(PENDING)).select(*SALE_COLUMNS)


def with_status(sales: DataFrame) -> DataFrame:
    """Replace status by the status derived from the stored pending_amount."""
    return sales.withColumn("status", status_expr()).select(*SALE_COLUMNS)


def with_sale_defaults(rows: DataFrame) -> DataFrame:
    """Column defaults of a new sale: nothing received and status 'Open' when not supplied.

    Supplied values are kept as they are; no status is derived here.
    """
    return rows.withColumns(
        {
            "received_amount": F.coalesce(F.col("received_amount"), F.lit(0).cast(MONEY)),
            "status": F.coalesce(F.col("status"), F.lit(OPEN)),
        }
    )


def balance_columns(gross: Column, received: Column) -> dict[str, Column]:
    """received_amount, pending_amount and status for a recomputed received total."""
    received = received.cast(MONEY)
    pending = pending_expr(gross, received).cast(PENDING)
    return {"received_amount": received, "pending_amount": pending, "status": status_expr(pending)}
