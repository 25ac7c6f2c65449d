"""Text helpers: comparisons that ignore case and trailing spaces, canonical spellings, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of the three constrained text columns, in their listed spelling.
ROLES = ["Super Admin", "Admin"]
STATUSES = ["Open", "Close"]
PAYMENT_METHODS = ["Cash", "UPI", "Card"]


def folded(c: Column | str) -> Column:
    """Key for comparing text ignoring case and trailing spaces."""
    return F.lower(F.rtrim(F.col(c) if isinstance(c, str) else c))


def equals_folded(c: Column | str, value: str) -> Column:
    """True when c equals value ignoring case and trailing spaces; NULL stays NULL."""
    return folded(c) == F.lit(value.rstrip(" ").lower())


def in_folded(c: Column | str, values: list[str]) -> Column:
    return folded(c).isin([v.rstrip(" ").lower() for v in values])


def canonical(c: Column | str, values: list[str]) -> Column:
    """The listed spelling of c when it matches one ignoring case and trailing spaces, else c as stored."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for v in values:
        cond = folded(col) == F.lit(v.lower())
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return expr.otherwise(col)


def is_super_admin(role: Column | str) -> Column:
    """Role check used for scoping; a NULL role is not a Super Admin."""
    return F.coalesce(equals_folded(role, "Super Admin"), F.lit(False))


def money_text(c: Column | str) -> Column:
    """A decimal amount printed with exactly two decimals and no grouping, NULL as ''."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("decimal(38,2)").cast("string"), F.lit(""))
