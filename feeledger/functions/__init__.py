"""Column expressions shared by the operators: the ledger rule, text comparison, field parsing."""

from feeledger.functions.ledger import (
    balance_columns,
    pending_expr,
    status_expr,
    with_pending_amount,
    with_sale_defaults,
    with_status,
)
from feeledger.functions.text import canonical, equals_folded, folded, is_super_admin

__all__ = [
    "balance_columns",
    "canonical",
    "equals_folded",
    "folded",
    "is_super_admin",
    "pending_expr",
    "status_expr",
    "with_pending_amount",
    "with_sale_defaults",
    "with_status",
]
