"""Publishing table versions: exact round trips and switching only after a complete write."""

from __future__ import annotations

import tempfile

import pytest

from feeledger.schemas import PAYMENT_SPLITS, create_tables, table_columns
from feeledger.sources.tables import read_ledger
from feeledger.sources.versions import current_version, read_current, write_tables


def test_round_trip_keeps_rows_columns_and_types(spark, data_dir):
    t = read_ledger(spark, f"{data_dir}/odd")
    root = tempfile.mkdtemp(prefix="tables-")
    counts = {r["table_name"]: r["row_count"] for r in write_tables(
        spark, {"customer_sales": t.sales, "payment_splits": t.payments}, root
    ).collect()}
    assert counts == {"customer_sales": t.sales.count(), "payment_splits": t.payments.count()}
    for name, df in (("customer_sales", t.sales), ("payment_splits", t.payments)):
        back = read_current(spark, root, name)
        assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in df.schema]
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_newest_committed_version_wins_and_failed_write_is_invisible(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    assert current_version(spark, root) is None
    first = spark.createDataFrame([(1, 1, None, None, "Cash")], PAYMENT_SPLITS)
    write_tables(spark, {"payment_splits": first}, root)
    v1 = current_version(spark, root)
    second = spark.createDataFrame([(2, 1, None, None, "UPI")], PAYMENT_SPLITS)
    write_tables(spark, {"payment_splits": second}, root)
    assert current_version(spark, root) > v1
    assert [r["payment_id"] for r in read_current(spark, root, "payment_splits").collect()] == [2]

    # A batch that fails while writing commits nothing.
    from pyspark.sql import functions as F

    broken = second.withColumn("payment_id", F.raise_error(F.lit("disk gone")).cast("long"))
    with pytest.raises(Exception):
        write_tables(spark, {"payment_splits": broken}, root)
    assert [r["payment_id"] for r in read_current(spark, root, "payment_splits").collect()] == [2]


def test_create_tables_declares_four_typed_empty_tables(spark):
    tables = create_tables(spark)
    assert sorted(tables) == ["branches", "customer_sales", "payment_splits", "users"]
    assert all(df.count() == 0 for df in tables.values())
    cols = [(r["table_name"], r["column_name"], r["data_type"]) for r in table_columns(spark).collect()]
    assert ("customer_sales", "pending_amount", "decimal(13,2)") in cols
    assert ("users", "password", "string") not in [(a, b, c) for a, b, c in cols]


def test_published_sales_are_clustered_by_branch_within_each_file(spark, data_dir):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    t = read_ledger(spark, f"{data_dir}/sf0.01")
    root = tempfile.mkdtemp(prefix="tables-")
    write_tables(spark, {"customer_sales": t.sales.repartition(4)}, root)
    back = read_current(spark, root, "customer_sales").select(
        "branch_id", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("pos")
    )
    previous = F.lag("branch_id").over(Window.partitionBy("file").orderBy("pos"))
    out_of_order = back.withColumn("prev", previous).where(F.col("prev") > F.col("branch_id"))
    assert out_of_order.count() == 0


def test_registered_views_answer_sql(spark, data_dir):
    from feeledger.sources.tables import register_views

    register_views(spark, f"{data_dir}/sf0.001", ["customer_sales", "users"])
    total = spark.sql("SELECT SUM(gross_sales) FROM customer_sales").first()[0]
    t = read_ledger(spark, f"{data_dir}/sf0.001")
    assert total == t.sales.agg({"gross_sales": "sum"}).first()[0]
    assert "password" not in spark.table("users").columns


def test_each_table_is_read_from_the_newest_commit_that_holds_it(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    rows = spark.createDataFrame([(1, 1, None, None, "Cash")], PAYMENT_SPLITS)
    write_tables(spark, {"payment_splits": rows, "other": rows}, root)
    write_tables(spark, {"other": rows}, root)
    assert read_current(spark, root, "payment_splits").count() == 1
    with pytest.raises(FileNotFoundError):
        read_current(spark, root, "never_written")


def test_a_storage_error_is_not_an_empty_ledger(spark):
    with pytest.raises(Exception, match="(?i)scheme|filesystem"):
        current_version(spark, "nosuchstore://ledger")
