"""Composed plans: the role-scoped dashboard, the canned report catalogue and the ledger bootstrap."""
