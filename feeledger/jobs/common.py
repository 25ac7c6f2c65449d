"""Shared pieces of the table-folder jobs: reading the tables and the as-of dates of a run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.plans.posting import utc_day
from feeledger.session import ledger_location
from feeledger.sources.kept_ledger import open_ledger
from feeledger.sources.tables import Ledger, read_ledger, read_table, table_path
from feeledger.sources.versions import Version, fingerprint, latest


def ledger(spark: SparkSession, root: str) -> Ledger:
    return read_ledger(spark, root)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def kept_location(spark: SparkSession, root: str, name: str) -> str:
    """Where the job ``name`` keeps its ledger of the tables in ``root``.

    If the stored sales or payments are replaced, a new ledger begins; new feeds continue it.
    """
    state = [fingerprint(spark, table_path(root, t)) for t in ("customer_sales", "payment_splits")]
    return ledger_location(spark, "|".join([root.rstrip("/"), *state]), f"ledgers/{name}")


def opening(spark: SparkSession, root: str, name: str) -> Version:
    """The stored sales and payments of ``root`` as the state on which the job ``name`` publishes its next version.

    They are put into buckets once; all jobs share these files.
    """
    t = ledger(spark, root)
    start = open_ledger(spark, t.sales, t.payments, kept_location(spark, root, "opening"))
    own = latest(spark, kept_location(spark, root, name))
    return Version(own.root, own.number, start.tables)


def kept(spark: SparkSession, root: str, name: str) -> Version:
    """The ledger as the job ``name`` left it, or the opening state before its first run."""
    own = latest(spark, kept_location(spark, root, name))
    return own if own.number else opening(spark, root, name)


def snapshot_date(payments: DataFrame) -> Column:
    """The ledger's as-of date, the latest recorded payment date, as a literal.

    Sale dates may carry typo years far in the future, so the day the payment
    book was last written is the trustworthy "today" of a stored snapshot. It is
    looked up once so date filters built on it reach the Parquet reader.
    """
    return F.lit(payments.agg(F.max("payment_date").alias("d")).first()["d"]).cast("date")


def batch_date(requests: DataFrame) -> Column:
    """The processing date of a batch of submitted forms: the UTC day of the latest submission."""
    return F.lit(requests.agg(utc_day(F.max("submitted_at")).alias("d")).first()["d"]).cast("date")
