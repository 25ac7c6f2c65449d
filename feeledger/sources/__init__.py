"""Readers and writers: Parquet tables, raw CSV export lines and versioned table publication."""
