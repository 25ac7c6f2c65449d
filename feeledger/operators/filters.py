"""Row filters over sales, and the small lookups the entry forms use.

Filters on stored columns (pending_amount, gross_sales, sale_date, product_name)
compare the column itself against a literal so Catalyst pushes them into the
Parquet scan as row-group filters.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.text import equals_folded, money_text
from feeledger.operators.sizing import bounded_broadcast
from feeledger.schemas import PENDING, SALE_COLUMNS

DateLike = dt.date | str | Column | None


def as_date_col(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(dt.date.fromisoformat(value))
    return F.lit(value)


def _money_lit(value: Decimal | int | str | float) -> Column:
    return F.lit(Decimal(str(value)))


def open_sales(sales: DataFrame) -> DataFrame:
    """Sales whose stored status is 'Open', ignoring case and trailing spaces."""
    return sales.where(equals_folded("status", "Open")).select(*SALE_COLUMNS)


def closed_sales(sales: DataFrame) -> DataFrame:
    """Sales whose stored status is 'Close', ignoring case and trailing spaces ('Closed' is not)."""
    return sales.where(equals_folded("status", "Close")).select(*SALE_COLUMNS)


def customer_pending_report(sales: DataFrame) -> DataFrame:
    """One row per sale that still has money owed; not grouped by customer."""
    return sales.where(F.col("pending_amount") > 0).select(
        "name", "gross_sales", "received_amount", "pending_amount", "status"
    )


def high_pending_sales(sales: DataFrame, threshold: Decimal | int | str = Decimal("5000.00")) -> DataFrame:
    """Sales whose stored pending amount is strictly above the threshold."""
    return sales.where(F.col("pending_amount") > _money_lit(threshold)).select(*SALE_COLUMNS)


def high_value_sales(sales: DataFrame, threshold: Decimal | int | str = Decimal("10000.00")) -> DataFrame:
    """Sales whose gross amount is strictly above the threshold."""
    return sales.where(F.col("gross_sales") > _money_lit(threshold)).select(*SALE_COLUMNS)


def date_bounds(start: DateLike = None, end: DateLike = None, as_of: DateLike = None) -> tuple[Column, Column]:
    """Inclusive bounds; by default the 31 days ending on as_of (today when not given)."""
    as_of_col = F.current_date() if as_of is None else as_date_col(as_of)
    start_col = F.date_sub(as_of_col, 30) if start is None else as_date_col(start)
    end_col = as_of_col if end is None else as_date_col(end)
    return start_col, end_col


def filter_date_range(
    sales: DataFrame, start: DateLike = None, end: DateLike = None, as_of: DateLike = None
) -> DataFrame:
    """Sales dated within [start, end], both ends inclusive; a start after the end keeps nothing."""
    start_col, end_col = date_bounds(start, end, as_of)
    return sales.where((F.col("sale_date") >= start_col) & (F.col("sale_date") <= end_col))


def _text_col(value: str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def filter_product(sales: DataFrame, product_name: str | Column | None = None) -> DataFrame:
    """Sales of one product matched exactly (case and spaces count); None keeps every sale."""
    if product_name is None:
        return sales
    return sales.where(F.col("product_name") == _text_col(product_name))


def branch_lookup(branches: DataFrame, name: str | None = None, branch_id: int | None = None) -> DataFrame:
    """Branch options: all branches, the lowest id carrying an exact name, or one id."""
    if name is not None and branch_id is not None:
        raise ValueError("give a branch name or a branch id, not both")
    b = branches.select("branch_id", "branch_name")
    if name is not None:
        return b.where(F.col("branch_name") == F.lit(name)).orderBy("branch_id").limit(1)
    if branch_id is not None:
        return b.where(F.col("branch_id") == F.lit(branch_id))
    return b


def first_branch_id(branches: DataFrame, name: str | Column, resolve: bool = True) -> Column:
    """The lowest branch_id whose name equals ``name`` exactly, NULL when none.

    Resolved to a literal by reading the (small) branch table first, so a filter
    on it is pushed into the sales scan; otherwise a scalar subquery.
    """
    chosen = branches.where(F.col("branch_name") == _text_col(name)).agg(F.min("branch_id").alias("_id"))
    if resolve:
        return F.lit(chosen.first()["_id"]).cast("int")
    return chosen.scalar()


def filter_branch(
    sales: DataFrame, branches: DataFrame, branch_name: str | Column | None = None, resolve: bool = True
) -> DataFrame:
    """Sales of the branch chosen by exact name (the lowest id of that name); None keeps all.

    The chosen id is looked up once and compared per row, so no join is planned
    over the sales.
    """
    if branch_name is None:
        return sales
    return sales.where(F.col("branch_id") == first_branch_id(branches, branch_name, resolve))


def open_bills(sales: DataFrame, branches: DataFrame, branch_id: int | None = None) -> DataFrame:
    """Open bills with a display label '<name> - Pending: Rs. <amount>'.

    Only sales of existing branches count; status must be exactly 'open' once
    lower-cased, so a trailing space or NULL is not open.
    """
    s = sales
    if branch_id is not None:
        s = s.where(F.col("branch_id") == F.lit(branch_id))
    s = s.where(F.lower(F.col("status")) == F.lit("open"))
    s = s.join(branches.select("branch_id"), "branch_id", "left_semi")
    label = F.concat(
        F.coalesce(F.col("name"), F.lit("")), F.lit(" - Pending: Rs. "), money_text("pending_amount")
    )
    return s.select("sale_id", "name", "pending_amount", label.alias("label"))


def payable_amount(sales: DataFrame, payment_requests: DataFrame) -> DataFrame:
    """The most that can still be paid on each open sale named by a payment request.

    The requested ids (at most one per request, counted) are broadcast to the
    sales scan when few enough, so the sales are filtered without a shuffle.
    """
    candidates = bounded_broadcast(payment_requests.select("sale_id").distinct(), payment_requests.count())
    return (
        sales.where(equals_folded("status", "Open"))
        .join(candidates, "sale_id", "left_semi")
        .select("sale_id", F.col("pending_amount").cast(PENDING).alias("max_amount"))
    )
