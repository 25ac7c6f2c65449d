"""Integrity rules of the ledger as data-quality jobs.

Each check returns violations as ``(table_name, rule, row_key)``; a clean table
gives no rows. Like a SQL CHECK, a rule fails only when it is false, so NULL
values pass every rule except the not-null one.

Repeated keys are found by counting them and semi-joining the repeated ones back, so
a key that occurs k times yields its k rows without ever gathering them into one group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feeledger.operators.sizing import bounded_broadcast, tasks_for

from feeledger.functions.text import PAYMENT_METHODS, ROLES, STATUSES, folded, in_folded
from feeledger.schemas import LEDGER_KEYS

VIOLATION_COLUMNS = ["table_name", "rule", "row_key"]

# Required columns per table, besides the key (which check_primary_keys covers).
REQUIRED_COLUMNS = {
    "branches": ["branch_name"],
    "users": ["username", "email"],
    "customer_sales": ["branch_id", "sale_date", "gross_sales"],
    "payment_splits": ["sale_id", "payment_date", "payment_method"],
}

# Constrained text columns and their allowed values, per table.
DOMAIN_RULES = {
    "users": ("role", ROLES),
    "customer_sales": ("status", STATUSES),
    "payment_splits": ("payment_method", PAYMENT_METHODS),
}


def _violations(df: DataFrame, table: str, rule, key: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        (F.lit(rule) if isinstance(rule, str) else rule).alias("rule"),
        F.col(key).cast("long").alias("row_key"),
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key is NULL or repeated, once per occurrence, in each ledger table.

    Nearly all keys are unique, so counting them before the shuffle would save nothing and
    hold every key of an input split in memory. They are counted after it, a bounded number to a task.
    """
    frames = []
    for table, key in LEDGER_KEYS.items():
        df = tables[table].select(key)
        dealt = df.where(F.col(key).isNotNull()).repartition(tasks_for(df), key)
        repeated = dealt.groupBy(key).count().where(F.col("count") > 1).select(key)
        hits = dealt.join(repeated, key, "left_semi").unionByName(df.where(F.col(key).isNull()))
        frames.append(_violations(hits, table, "primary_key", key))
    return _union(frames)


def check_unique_email(users: DataFrame) -> DataFrame:
    """Users whose email collides with another's ignoring case and trailing spaces (all members)."""
    keyed = users.where(F.col("email").isNotNull()).select("user_id", folded("email").alias("_email"))
    repeated = keyed.groupBy("_email").count().where(F.col("count") > 1).select("_email")
    return _violations(keyed.join(repeated, "_email", "left_semi"), "users", "unique_email", "user_id")


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per row and required column that is NULL; one scan per table."""
    frames = []
    for table, columns in REQUIRED_COLUMNS.items():
        key = LEDGER_KEYS[table]
        df = tables[table]
        rules = F.array(*[F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in columns])
        exploded = df.select(key, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("_rule"))
        frames.append(_violations(exploded, table, F.col("_rule"), key))
    return _union(frames)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Users and sales pointing to a missing branch, payments pointing to a missing sale."""
    branches = tables["branches"].select("branch_id")
    sales = tables["customer_sales"].select("sale_id")
    frames = []
    for table, key in (("users", "user_id"), ("customer_sales", "sale_id")):
        child = tables[table].select(key, "branch_id").where(F.col("branch_id").isNotNull())
        frames.append(
            _violations(child.join(branches, "branch_id", "left_anti"), table, "foreign_key:branch_id", key)
        )
    pays = tables["payment_splits"].select("payment_id", "sale_id").where(F.col("sale_id").isNotNull())
    tasks = tasks_for(tables["payment_splits"])
    pays, sales = (rows.repartition(tasks, "sale_id") for rows in (pays, sales))
    frames.append(
        _violations(pays.join(sales, "sale_id", "left_anti"), "payment_splits", "foreign_key:sale_id", "payment_id")
    )
    return _union(frames)


def check_domains(tables: dict[str, DataFrame]) -> DataFrame:
    """Roles, statuses and methods outside their lists, ignoring case and trailing spaces."""
    frames = []
    for table, (column, allowed) in DOMAIN_RULES.items():
        df = tables[table].where(~in_folded(column, allowed))
        frames.append(_violations(df, table, f"domain:{column}", LEDGER_KEYS[table]))
    return _union(frames)


def check_positive_payment(payments: DataFrame) -> DataFrame:
    """Payments whose amount is zero or negative (NULL passes)."""
    return _violations(payments.where(F.col("amount_paid") <= 0), "payment_splits", "positive_amount", "payment_id")


def check_no_overpayment(sales: DataFrame) -> DataFrame:
    """Sales whose stored received amount exceeds their gross (NULL passes)."""
    return _violations(
        sales.where(F.col("received_amount") > F.col("gross_sales")), "customer_sales", "no_overpayment", "sale_id"
    )


def _row_rules(table: str) -> list:
    """Rules judged on a row by itself: (rule name, column that is true on violation)."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED_COLUMNS[table]]
    if table in DOMAIN_RULES:
        column, allowed = DOMAIN_RULES[table]
        rules.append((f"domain:{column}", F.coalesce(~in_folded(column, allowed), F.lit(False))))
    if table == "payment_splits":
        rules.append(("positive_amount", F.coalesce(F.col("amount_paid") <= 0, F.lit(False))))
    if table == "customer_sales":
        rules.append(
            ("no_overpayment", F.coalesce(F.col("received_amount") > F.col("gross_sales"), F.lit(False)))
        )
    return rules


def check_row_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Not-null, domain, positive-amount and overpayment violations with one scan per table."""
    frames = []
    for table, key in LEDGER_KEYS.items():
        rules = F.array(*[F.when(hit, F.lit(name)) for name, hit in _row_rules(table)])
        hits = tables[table].select(key, F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("_rule"))
        frames.append(_violations(hits, table, F.col("_rule"), key))
    return _union(frames)


def integrity_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every table integrity check over the four ledger tables, all violations together.

    Row-local rules share one scan per table; keys, emails and references need
    their own aggregation or join.
    """
    return _union(
        [
            check_primary_keys(tables),
            check_unique_email(tables["users"]),
            check_foreign_keys(tables),
            check_row_rules(tables),
        ]
    )


def check_payment_changes(payments: DataFrame, changes: DataFrame) -> DataFrame:
    """Change-feed rows that would corrupt the ledger, with the first problem that applies.

    'conflicting_copy', 'bad_type', 'missing_values', 'unknown_payment' and
    'stale_old_values'. A payment exists before a change if its last earlier insert
    or delete says so, else if it is stored; it is unknown if it never existed. Its
    values are those of its last earlier change that had an effect, else the stored
    ones. The window groups hold only one payment's few changes.
    """
    rows = changes.distinct()
    copies = rows.groupBy("change_seq").count().where(F.col("count") > 1).select(
        "change_seq", F.lit(True).alias("_conflict")
    )
    rows = rows.join(copies, "change_seq", "left")
    t = F.col("change_type")
    has_new = (
        F.col("new_sale_id").isNotNull()
        | F.col("new_amount").isNotNull()
        | F.col("new_payment_date").isNotNull()
        | F.col("new_payment_method").isNotNull()
    )
    lacks_new = (
        F.col("new_sale_id").isNull() | F.col("new_payment_date").isNull() | F.col("new_payment_method").isNull()
    )
    has_old = F.col("old_sale_id").isNotNull() | F.col("old_amount").isNotNull()
    missing = (
        ((t == "insert") & (lacks_new | has_old))
        | ((t == "update") & (F.col("old_sale_id").isNull() | lacks_new))
        | ((t == "delete") & (F.col("old_sale_id").isNull() | has_new))
    )
    valid_type = t.isin("insert", "update", "delete")

    # only the payments that the feed names are looked up, so a small feed never shuffles all payments
    changed = bounded_broadcast(changes.select("payment_id").distinct(), changes.count())
    stored = payments.join(changed, "payment_id", "left_semi").select(
        "payment_id",
        F.struct(F.col("sale_id").alias("sale"), F.col("amount_paid").alias("amount")).alias("_stored"),
    )
    earlier = Window.partitionBy("payment_id").orderBy("change_seq").rowsBetween(Window.unboundedPreceding, -1)
    was_stored = F.col("_stored").isNotNull()
    new_values = F.struct(F.col("new_sale_id").alias("sale"), F.col("new_amount").alias("amount"))
    there = F.last(F.when(t == "insert", True).when(t == "delete", False), ignorenulls=True).over(earlier)
    inserted = F.max(t == "insert").over(earlier)
    effective = (t == "insert") | ((t == "update") & F.col("_exists"))
    state = (
        rows.where(valid_type & F.col("_conflict").isNull())
        .join(stored, "payment_id", "left")
        .withColumns({
            "_exists": F.coalesce(there, was_stored),
            "_unknown": ~(was_stored | F.coalesce(inserted, F.lit(False))),
        })
        .withColumn("_before", F.coalesce(F.last(F.when(effective, new_values), ignorenulls=True).over(earlier), F.col("_stored")))
        .withColumn("_before", F.when(F.col("_exists"), F.col("_before")))
        .select("change_seq", "_unknown", F.col("_before.sale").alias("_before_sale"), F.col("_before.amount").alias("_before_amount"))
    )
    checked = rows.join(state, "change_seq", "left")
    changes_old = t.isin("update", "delete")
    stale = ~(
        F.col("old_sale_id").eqNullSafe(F.col("_before_sale"))
        & F.col("old_amount").eqNullSafe(F.col("_before_amount"))
    )
    problem = (
        F.when(F.col("_conflict").isNotNull(), F.lit("conflicting_copy"))
        .when(~F.coalesce(valid_type, F.lit(False)), F.lit("bad_type"))
        .when(missing, F.lit("missing_values"))
        .when(changes_old & F.coalesce(F.col("_unknown"), F.lit(False)), F.lit("unknown_payment"))
        .when(changes_old & stale, F.lit("stale_old_values"))
    )
    return checked.select("change_seq", problem.alias("problem")).where(F.col("problem").isNotNull())
