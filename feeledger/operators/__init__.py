"""Operators over the ledger tables: scans, filters, joins, aggregates, top-k, balance maintenance, intake and checks."""
