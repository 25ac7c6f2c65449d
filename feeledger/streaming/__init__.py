"""Structured Streaming jobs that keep sale balances current from the payment change feed."""
