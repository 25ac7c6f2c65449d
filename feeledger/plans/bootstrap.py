"""Bootstrapping the ledger from raw CSV exports.

Load all four exports (with quarantine), recompute every loaded sale's balance
from the loaded payments, check integrity, and publish the four tables as one
new committed version.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from feeledger.operators.balances import rebalance
from feeledger.operators.quality import integrity_audit
from feeledger.sources.csv_exports import (
    LoadResult,
    load_branches_csv,
    load_payments_csv,
    load_sales_csv,
    load_users_csv,
)
from feeledger.sources.versions import latest, write_tables


@dataclass(frozen=True)
class Bootstrap:
    tables: dict[str, DataFrame]
    quarantine: DataFrame
    loads: tuple[LoadResult, ...] = ()
    audited: DataFrame | None = None

    def violations(self) -> DataFrame:
        """Integrity violations of the tables (planned on first use; planning is not free)."""
        return self.audited if self.audited is not None else integrity_audit(self.tables)

    def release(self) -> None:
        """Drop the persisted parses of the exports."""
        for load in self.loads:
            load.unpersist()


def bootstrap_ledger(lines: DataFrame) -> Bootstrap:
    """The four tables as loaded, with every loaded sale rebalanced from the loaded payments."""
    branches = load_branches_csv(lines)
    users = load_users_csv(lines)
    sales = load_sales_csv(lines)
    payments = load_payments_csv(lines)
    tables = {
        "branches": branches.rows,
        "users": users.rows,
        "customer_sales": rebalance(sales.rows, payments.rows, None),
        "payment_splits": payments.rows,
    }
    quarantine = reduce(
        lambda a, b: a.unionByName(b),
        [branches.quarantine, users.quarantine, sales.quarantine, payments.quarantine],
    )
    return Bootstrap(tables, quarantine, (branches, users, sales, payments))


def publish_bootstrap(spark: SparkSession, lines: DataFrame, root: str) -> Bootstrap:
    """Bootstrap and publish the tables, the quarantined lines and the integrity violations as one version.

    All that is returned is read back from the published version.
    """
    boot = bootstrap_ledger(lines)
    names = list(boot.tables)
    write_tables(
        spark,
        boot.tables | {"quarantined_lines": boot.quarantine},
        root,
        derive=lambda new: {"violations": integrity_audit({name: new[name] for name in names})},
    )
    boot.release()
    published = latest(spark, root)
    return Bootstrap(
        {name: published.read(spark, name) for name in names},
        published.read(spark, "quarantined_lines"),
        audited=published.read(spark, "violations"),
    )
