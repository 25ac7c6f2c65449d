"""Typed schemas of the ledger tables and the raw feeds that change them.

Money is ``decimal(12,2)``; the pending amount, a difference of two such values,
is ``decimal(13,2)``. Surrogate keys are ``bigint`` so fact tables may exceed
2^31 rows; branch ids stay ``int`` because callers choose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)
PENDING = DecimalType(13, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


BRANCHES = _schema(
    ("branch_id", IntegerType()),
    ("branch_name", StringType()),
    ("branch_admin_name", StringType()),
)

# Users as stored. The password is part of the stored row but is never selected
# by any job in this library; USERS below is the projection every job reads.
USERS_STORED = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("password", StringType()),
    ("email", StringType()),
    ("branch_id", IntegerType()),
    ("role", StringType()),
)
USERS = _schema(
    ("user_id", LongType()),
    ("username", StringType()),
    ("email", StringType()),
    ("branch_id", IntegerType()),
    ("role", StringType()),
)

CUSTOMER_SALES = _schema(
    ("sale_id", LongType()),
    ("branch_id", IntegerType()),
    ("sale_date", DateType()),
    ("name", StringType()),
    ("mobile_number", StringType()),
    ("product_name", StringType()),
    ("gross_sales", MONEY),
    ("received_amount", MONEY),
    ("pending_amount", PENDING),
    ("status", StringType()),
)

PAYMENT_SPLITS = _schema(
    ("payment_id", LongType()),
    ("sale_id", LongType()),
    ("payment_date", DateType()),
    ("amount_paid", MONEY),
    ("payment_method", StringType()),
)

SALE_REQUESTS = _schema(
    ("request_seq", LongType()),
    ("submitted_at", TimestampType()),
    ("submitted_by", LongType()),
    ("branch_id", IntegerType()),
    ("sale_date", DateType()),
    ("name", StringType()),
    ("mobile_number", StringType()),
    ("product_name", StringType()),
    ("gross_sales", MONEY),
    ("received_amount", MONEY),
    ("status", StringType()),
)

PAYMENT_REQUESTS = _schema(
    ("request_seq", LongType()),
    ("submitted_at", TimestampType()),
    ("submitted_by", LongType()),
    ("sale_id", LongType()),
    ("amount_paid", MONEY),
    ("payment_method", StringType()),
)

PAYMENT_CHANGES = _schema(
    ("change_seq", LongType()),
    ("changed_at", TimestampType()),
    ("change_type", StringType()),
    ("payment_id", LongType()),
    ("old_sale_id", LongType()),
    ("old_amount", MONEY),
    ("new_sale_id", LongType()),
    ("new_amount", MONEY),
    ("new_payment_date", DateType()),
    ("new_payment_method", StringType()),
)

# The key that the entry form gave each request; a form sent again keeps its key.
FORM_KEYS = _schema(("request_seq", LongType()), ("form_key", LongType()))

CSV_LINES = _schema(
    ("file_name", StringType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

SALE_COLUMNS = [f.name for f in CUSTOMER_SALES.fields]
PAYMENT_COLUMNS = [f.name for f in PAYMENT_SPLITS.fields]
BRANCH_COLUMNS = [f.name for f in BRANCHES.fields]
USER_COLUMNS = [f.name for f in USERS.fields]

# The four ledger tables with the key column that identifies a row of each.
LEDGER_KEYS = {
    "branches": "branch_id",
    "users": "user_id",
    "customer_sales": "sale_id",
    "payment_splits": "payment_id",
}

# Schemas of every table a job may read, by table name.
TABLE_SCHEMAS = {
    "branches": BRANCHES,
    "users": USERS_STORED,
    "customer_sales": CUSTOMER_SALES,
    "payment_splits": PAYMENT_SPLITS,
    "sale_requests": SALE_REQUESTS,
    "payment_requests": PAYMENT_REQUESTS,
    "sale_form_keys": FORM_KEYS,
    "payment_form_keys": FORM_KEYS,
    "payment_changes": PAYMENT_CHANGES,
    "csv_lines": CSV_LINES,
}


def create_tables(spark: SparkSession) -> dict[str, DataFrame]:
    """Return the four ledger tables, typed and empty, also registered as temp views."""
    tables = {
        "branches": spark.createDataFrame([], BRANCHES),
        "users": spark.createDataFrame([], USERS),
        "customer_sales": spark.createDataFrame([], CUSTOMER_SALES),
        "payment_splits": spark.createDataFrame([], PAYMENT_SPLITS),
    }
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables


def table_columns(spark: SparkSession) -> DataFrame:
    """One row per declared column of the four ledger tables, in declaration order."""
    rows = []
    for table, schema in (
        ("branches", BRANCHES),
        ("users", USERS),
        ("customer_sales", CUSTOMER_SALES),
        ("payment_splits", PAYMENT_SPLITS),
    ):
        for pos, field in enumerate(schema.fields, start=1):
            rows.append((table, pos, field.name, field.dataType.simpleString()))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string"
    )
