"""Reading the ledger tables and feeds from a folder of Parquet files.

Every read passes an explicit schema, so no footer-sampling job runs, and
selects only the declared columns, so Parquet column pruning and filter
pushdown reach the scan. The users password is never selected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from feeledger.schemas import TABLE_SCHEMAS, USER_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder, typed by its declared schema (users without the password)."""
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))
    if name == "users":
        df = df.select(*USER_COLUMNS)
    return df


@dataclass(frozen=True)
class Ledger:
    """The four ledger tables as lazy DataFrames."""

    branches: DataFrame
    users: DataFrame
    sales: DataFrame
    payments: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "branches": self.branches,
            "users": self.users,
            "customer_sales": self.sales,
            "payment_splits": self.payments,
        }


def read_ledger(spark: SparkSession, root: str) -> Ledger:
    return Ledger(
        branches=read_table(spark, root, "branches"),
        users=read_table(spark, root, "users"),
        sales=read_table(spark, root, "customer_sales"),
        payments=read_table(spark, root, "payment_splits"),
    )


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> None:
    """Register tables of the folder as temp views under their own names, for SQL users."""
    for name in names or list(TABLE_SCHEMAS):
        read_table(spark, root, name).createOrReplaceTempView(name)
