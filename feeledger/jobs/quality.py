"""Integrity-check jobs over a folder of ledger tables, with their SQL statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feeledger.jobs.common import ledger, table
from feeledger.operators import quality
from feeledger.session import new_location


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return ledger(spark, root).as_dict()


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(_tables(spark, root))


def _pk_sql(table_name: str, key: str) -> str:
    return (
        f"SELECT '{table_name}' AS table_name, 'primary_key' AS rule, CAST({key} AS BIGINT) AS row_key "
        f"FROM {table_name} WHERE {key} IS NULL OR {key} IN "
        f"(SELECT {key} FROM {table_name} GROUP BY {key} HAVING COUNT(*) > 1)"
    )


CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    _pk_sql(t, k)
    for t, k in (
        ("branches", "branch_id"),
        ("users", "user_id"),
        ("customer_sales", "sale_id"),
        ("payment_splits", "payment_id"),
    )
)


def check_unique_email(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique_email(ledger(spark, root).users)


CHECK_UNIQUE_EMAIL_SQL = """
SELECT 'users' AS table_name, 'unique_email' AS rule, user_id AS row_key FROM users
WHERE email IS NOT NULL AND lower(rtrim(email)) IN
      (SELECT lower(rtrim(email)) FROM users WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1)
"""


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_tables(spark, root))


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, CAST({k} AS BIGINT) AS row_key FROM {t} WHERE {c} IS NULL"
    for t, k, c in (
        ("branches", "branch_id", "branch_name"),
        ("users", "user_id", "username"),
        ("users", "user_id", "email"),
        ("customer_sales", "sale_id", "branch_id"),
        ("customer_sales", "sale_id", "sale_date"),
        ("customer_sales", "sale_id", "gross_sales"),
        ("payment_splits", "payment_id", "sale_id"),
        ("payment_splits", "payment_id", "payment_date"),
        ("payment_splits", "payment_id", "payment_method"),
    )
)


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, root))


CHECK_FOREIGN_KEYS_SQL = """
SELECT 'users' AS table_name, 'foreign_key:branch_id' AS rule, user_id AS row_key FROM users
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
UNION ALL
SELECT 'customer_sales', 'foreign_key:branch_id', sale_id FROM customer_sales
WHERE branch_id IS NOT NULL AND branch_id NOT IN (SELECT branch_id FROM branches)
UNION ALL
SELECT 'payment_splits', 'foreign_key:sale_id', payment_id FROM payment_splits
WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT sale_id FROM customer_sales)
"""


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(_tables(spark, root))


CHECK_DOMAINS_SQL = """
SELECT 'users' AS table_name, 'domain:role' AS rule, user_id AS row_key FROM users
WHERE lower(rtrim(role)) NOT IN ('super admin', 'admin')
UNION ALL
SELECT 'customer_sales', 'domain:status', sale_id FROM customer_sales
WHERE lower(rtrim(status)) NOT IN ('open', 'close')
UNION ALL
SELECT 'payment_splits', 'domain:payment_method', payment_id FROM payment_splits
WHERE lower(rtrim(payment_method)) NOT IN ('cash', 'upi', 'card')
"""


def check_positive_payment(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_positive_payment(ledger(spark, root).payments)


CHECK_POSITIVE_PAYMENT_SQL = """
SELECT 'payment_splits' AS table_name, 'positive_amount' AS rule, payment_id AS row_key
FROM payment_splits WHERE amount_paid <= 0
"""


def check_no_overpayment(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_no_overpayment(ledger(spark, root).sales)


CHECK_NO_OVERPAYMENT_SQL = """
SELECT 'customer_sales' AS table_name, 'no_overpayment' AS rule, sale_id AS row_key
FROM customer_sales WHERE received_amount > gross_sales
"""


def integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """All violations together, written as a table under the shared folder and read back."""
    out = new_location(spark, "integrity-audit")
    quality.integrity_audit(_tables(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})"
    for q in (
        CHECK_PRIMARY_KEYS_SQL,
        CHECK_UNIQUE_EMAIL_SQL,
        CHECK_NOT_NULL_SQL,
        CHECK_FOREIGN_KEYS_SQL,
        CHECK_DOMAINS_SQL,
        CHECK_POSITIVE_PAYMENT_SQL,
        CHECK_NO_OVERPAYMENT_SQL,
    )
)


def check_payment_changes(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_payment_changes(ledger(spark, root).payments, table(spark, root, "payment_changes"))


CHECK_PAYMENT_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT * FROM payment_changes),
c AS (SELECT change_seq FROM r GROUP BY change_seq HAVING COUNT(*) > 1),
v AS (SELECT r.*, p.payment_id IS NOT NULL AS stored, p.sale_id AS stored_sale, p.amount_paid AS stored_amount
      FROM r LEFT JOIN payment_splits p ON r.payment_id = p.payment_id
      WHERE change_type IN ('insert', 'update', 'delete') AND change_seq NOT IN (SELECT change_seq FROM c)),
k AS (SELECT a.change_seq, a.payment_id, a.stored, a.stored_sale, a.stored_amount,
             coalesce(arg_max(e.change_type = 'insert', e.change_seq) FILTER (e.change_type <> 'update'), a.stored) AS there,
             a.stored OR coalesce(bool_or(e.change_type = 'insert'), false) AS known
      FROM v a LEFT JOIN v e ON e.payment_id = a.payment_id AND e.change_seq < a.change_seq
      GROUP BY a.change_seq, a.payment_id, a.stored, a.stored_sale, a.stored_amount),
f AS (SELECT v.payment_id, v.change_seq, v.new_sale_id, v.new_amount FROM v JOIN k ON v.change_seq = k.change_seq
      WHERE v.change_type = 'insert' OR (v.change_type = 'update' AND k.there)),
b AS (SELECT k.change_seq, NOT k.known AS unknown,
             CASE WHEN k.there THEN CASE WHEN f.change_seq IS NULL THEN k.stored_sale ELSE f.new_sale_id END END AS before_sale,
             CASE WHEN k.there THEN CASE WHEN f.change_seq IS NULL THEN k.stored_amount ELSE f.new_amount END END AS before_amount
      FROM k LEFT JOIN f ON f.payment_id = k.payment_id AND f.change_seq < k.change_seq
      QUALIFY row_number() OVER (PARTITION BY k.change_seq ORDER BY f.change_seq DESC NULLS LAST) = 1),
j AS (SELECT r.*, b.unknown, b.before_sale, b.before_amount,
             r.change_seq IN (SELECT change_seq FROM c) AS conflict
      FROM r LEFT JOIN b ON r.change_seq = b.change_seq),
q AS (SELECT change_seq,
        CASE WHEN conflict THEN 'conflicting_copy'
             WHEN change_type IS NULL OR change_type NOT IN ('insert', 'update', 'delete') THEN 'bad_type'
             WHEN (change_type = 'insert' AND (new_sale_id IS NULL OR new_payment_date IS NULL
                     OR new_payment_method IS NULL OR old_sale_id IS NOT NULL OR old_amount IS NOT NULL))
               OR (change_type = 'update' AND (old_sale_id IS NULL OR new_sale_id IS NULL
                     OR new_payment_date IS NULL OR new_payment_method IS NULL))
               OR (change_type = 'delete' AND (old_sale_id IS NULL OR new_sale_id IS NOT NULL
                     OR new_amount IS NOT NULL OR new_payment_date IS NOT NULL OR new_payment_method IS NOT NULL))
               THEN 'missing_values'
             WHEN change_type IN ('update', 'delete') AND coalesce(unknown, false) THEN 'unknown_payment'
             WHEN change_type IN ('update', 'delete')
                  AND NOT (old_sale_id IS NOT DISTINCT FROM before_sale
                           AND old_amount IS NOT DISTINCT FROM before_amount) THEN 'stale_old_values'
        END AS problem
      FROM j)
SELECT change_seq, problem FROM q WHERE problem IS NOT NULL
"""
