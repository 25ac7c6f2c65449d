"""The balance stream: split into batches, stopped and restarted, with redelivered files."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from feeledger.jobs.streaming import STREAM_SALE_BALANCES_SQL
from feeledger.schemas import PAYMENT_CHANGES
from feeledger.sources.tables import read_ledger, read_table
from feeledger.streaming.balances import current_balances, start_balance_stream
from tests.conftest import duck_for
from tests.helpers import diff, same_rows


def _write_chunk(df, folder, name):
    df.coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_survives_restart_and_redelivery(spark, data_dir):
    root = f"{data_dir}/odd"
    t = read_ledger(spark, root)
    changes = read_table(spark, root, "payment_changes")
    lo, hi = changes.agg(F.min("change_seq"), F.max("change_seq")).first()
    cut1 = lo + (hi - lo) // 3
    cut2 = lo + 2 * (hi - lo) // 3
    feed = tempfile.mkdtemp(prefix="feed-")
    location = tempfile.mkdtemp(prefix="stream-")

    # First run: two files, one micro-batch each.
    _write_chunk(changes.where(F.col("change_seq") <= cut1), feed, "part-a")
    _write_chunk(changes.where((F.col("change_seq") > cut1) & (F.col("change_seq") <= cut2)), feed, "part-b")
    q = start_balance_stream(spark, t.sales, t.payments, f"{feed}/*", location, True, 1)
    q.awaitTermination()
    assert q.exception() is None
    first_batches = spark.read.parquet(f"{location}/balances").select("batch_id").distinct().count()
    assert first_batches >= 2

    # Restart after new rows arrive, one file of which repeats rows already counted.
    _write_chunk(changes.where(F.col("change_seq") > cut2), feed, "part-c")
    _write_chunk(changes.where(F.col("change_seq") <= cut1), feed, "part-d-redelivered")
    q = start_balance_stream(spark, t.sales, t.payments, f"{feed}/*", location, True, 1)
    q.awaitTermination()
    assert q.exception() is None

    got = current_balances(spark, location).collect()
    con = duck_for(root)
    expected = con.execute(STREAM_SALE_BALANCES_SQL).fetchall()
    assert same_rows(got, expected), diff(got, expected)


def test_stream_flags_overpaid_sales(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = read_ledger(spark, root)
    sale = t.sales.orderBy("sale_id").first()
    # A change row invented for this test: a payment far above the sale's gross.
    change = spark.createDataFrame(
        [(1, None, "insert", 10**12, None, None, sale["sale_id"], sale["gross_sales"], None, "Cash")],
        PAYMENT_CHANGES,
    )
    feed = tempfile.mkdtemp(prefix="feed-")
    location = tempfile.mkdtemp(prefix="stream-")
    _write_chunk(change, feed, "one")
    q = start_balance_stream(spark, t.sales, t.payments, f"{feed}/*", location)
    q.awaitTermination()
    flagged = current_balances(spark, location, with_flag=True).collect()
    assert len(flagged) == 1
    row = flagged[0]
    assert row["sale_id"] == sale["sale_id"]
    assert row["overpaid"] == (row["received_amount"] > sale["gross_sales"])


def test_stream_balances_equal_the_batch_merge(spark, data_dir):
    from feeledger.operators.balances import apply_payment_changes
    from feeledger.streaming.balances import stream_sale_balances

    root = f"{data_dir}/sf0.01"
    t = read_ledger(spark, root)
    changes = read_table(spark, root, "payment_changes")
    feed = tempfile.mkdtemp(prefix="feed-")
    _write_chunk(changes, feed, "all")
    streamed = stream_sale_balances(spark, t.sales, t.payments, f"{feed}/*", tempfile.mkdtemp(prefix="stream-"))
    merged = apply_payment_changes(t.sales, t.payments, changes).sales.join(streamed.select("sale_id"), "sale_id", "left_semi")
    got = streamed.collect()
    expected = merged.select("sale_id", "received_amount", "pending_amount", "status").collect()
    assert same_rows(got, expected), diff(got, expected)


def test_a_replayed_batch_attempt_changes_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    t = read_ledger(spark, root)
    feed = tempfile.mkdtemp(prefix="feed-")
    location = tempfile.mkdtemp(prefix="stream-")
    _write_chunk(read_table(spark, root, "payment_changes"), feed, "all")
    q = start_balance_stream(spark, t.sales, t.payments, f"{feed}/*", location)
    q.awaitTermination()
    before = sorted(current_balances(spark, location).collect())
    # What a batch re-run after a crash leaves behind: a second attempt of batch 0.
    first = spark.read.parquet(f"{location}/balances/batch_id=0")
    first.drop("attempt").write.parquet(f"{location}/balances/batch_id=0/attempt=replayed")
    assert sorted(current_balances(spark, location).collect()) == before
