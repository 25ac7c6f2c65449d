"""Shared fixtures: one local Spark session, the table folders and a DuckDB connection over them."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from feeledger.session import local_session

LEDGER_TABLES = [
    "branches",
    "users",
    "customer_sales",
    "payment_splits",
    "sale_requests",
    "payment_requests",
    "sale_form_keys",
    "payment_form_keys",
    "payment_changes",
    "csv_lines",
]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app="feeledger-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="feeledger-tests-"))
    yield session
    session.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LEDGER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
