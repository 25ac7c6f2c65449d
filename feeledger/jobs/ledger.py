"""Ledger maintenance jobs: reconciliation, change batches, intake of new forms, ids and publication.

Jobs that change the ledger publish new versions of it under the shared folder
(see :mod:`feeledger.sources.kept_ledger`), with the sales left overpaid, and return
their result as published. Each job has a ledger of its own for every folder of
tables. Most begin with the folder's tables each time; :func:`post_form_intake`
continues where it left off. Intermediate results used by more than one output are
cut with a reliable ``checkpoint()`` in the shared checkpoint folder, so a lost
executor recomputes from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.ledger import with_sale_defaults
from feeledger.jobs.common import batch_date, kept, kept_location, ledger, opening, table
from feeledger.operators import balances, intake
from feeledger.operators.ids import assign_ids as assign_ids_op
from feeledger.operators.quality import check_no_overpayment
from feeledger.plans.enforcement import enforce_rules
from feeledger.plans.posting import post_forms, utc_day
from feeledger.plans.totals import follow_ledger
from feeledger.session import shared_root
from feeledger.sources.kept_ledger import append_rows, change_payments
from feeledger.sources.versions import Version, latest, read_current, write_tables

# Sale columns a rebalance never changes.
_KEPT_SALE_COLS_SQL = "sale_id, branch_id, sale_date, name, mobile_number, product_name, gross_sales"


def rebalance_sql(prefix: str) -> str:
    """SQL finishing a rebalance: ``prefix`` defines CTEs ``pay(sale_id, amount_paid)`` after the
    change and ``touched(sale_id)``; touched sales are recomputed, the rest kept."""
    return prefix + f"""
, tot AS (SELECT sale_id, SUM(amount_paid) AS paid FROM pay GROUP BY sale_id),
r AS (SELECT s.*, (t.sale_id IS NOT NULL) AS hit, CAST(coalesce(tot.paid, 0) AS DECIMAL(12,2)) AS paid
      FROM customer_sales s
      LEFT JOIN (SELECT DISTINCT sale_id FROM touched) t ON s.sale_id = t.sale_id
      LEFT JOIN tot ON s.sale_id = tot.sale_id)
SELECT {_KEPT_SALE_COLS_SQL},
       CASE WHEN hit THEN paid ELSE received_amount END AS received_amount,
       CASE WHEN hit THEN CAST(gross_sales - paid AS DECIMAL(13,2)) ELSE pending_amount END AS pending_amount,
       CASE WHEN hit THEN (CASE WHEN gross_sales - paid <= 0 THEN 'Close' ELSE 'Open' END) ELSE status END
         AS status
FROM r
"""


# --- reconciliation ------------------------------------------------------------


def reconcile_balances(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every sale from its payments and publish the result as a new customer_sales."""
    t = ledger(spark, root)
    out = kept_location(spark, root, "reconciled")
    write_tables(
        spark,
        {"customer_sales": balances.reconcile_balances(t.sales, t.payments)},
        out,
        derive=lambda new: {"overpaid_sales": check_no_overpayment(new["customer_sales"])},
    )
    return read_current(spark, out, "customer_sales")


RECONCILE_BALANCES_SQL = rebalance_sql(
    "WITH pay AS (SELECT sale_id, amount_paid FROM payment_splits), touched AS (SELECT sale_id FROM customer_sales)"
)


def stale_balances(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return balances.stale_balances(t.sales, t.payments)


STALE_BALANCES_SQL = """
WITH tot AS (SELECT sale_id, SUM(amount_paid) AS paid FROM payment_splits GROUP BY sale_id),
c AS (SELECT s.sale_id, s.received_amount, s.status,
             CAST(coalesce(tot.paid, 0) AS DECIMAL(22,2)) AS computed_received,
             CASE WHEN s.gross_sales - coalesce(tot.paid, 0) <= 0 THEN 'Close' ELSE 'Open' END AS computed_status
      FROM customer_sales s LEFT JOIN tot ON s.sale_id = tot.sale_id)
SELECT sale_id, received_amount AS stored_received, computed_received, status AS stored_status, computed_status
FROM c
WHERE received_amount IS NULL OR received_amount <> computed_received
   OR status IS NULL OR lower(rtrim(status)) <> lower(computed_status)
"""

# --- change batches ------------------------------------------------------------


def _apply(spark: SparkSession, root: str, kind: str | None, merge) -> Version:
    """The stored ledger after all changes of one kind (every kind when None), published."""
    shared_root(spark)
    changes = table(spark, root, "payment_changes")
    changes = changes if kind is None else changes.where(F.col("change_type") == kind)
    return change_payments(spark, opening(spark, root, f"payment-{kind or 'change'}s"), changes, merge)


def apply_payment_inserts(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, "insert", balances.insert_payments).read(spark, "customer_sales")


APPLY_PAYMENT_INSERTS_SQL = rebalance_sql("""
WITH ins AS (SELECT DISTINCT * FROM payment_changes WHERE change_type = 'insert'),
pay AS (SELECT sale_id, amount_paid FROM payment_splits UNION ALL SELECT new_sale_id, new_amount FROM ins),
touched AS (SELECT new_sale_id AS sale_id FROM ins)
""")


def apply_payment_updates(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, "update", balances.update_payments).read(spark, "customer_sales")


APPLY_PAYMENT_UPDATES_SQL = rebalance_sql("""
WITH u AS (SELECT DISTINCT * FROM payment_changes WHERE change_type = 'update'),
w AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq DESC) = 1),
hit AS (SELECT p.payment_id, p.sale_id AS before_sale, w.new_sale_id, w.new_amount
        FROM payment_splits p JOIN w ON p.payment_id = w.payment_id),
pay AS (SELECT sale_id, amount_paid FROM payment_splits WHERE payment_id NOT IN (SELECT payment_id FROM hit)
        UNION ALL SELECT new_sale_id, new_amount FROM hit),
touched AS (SELECT before_sale AS sale_id FROM hit UNION ALL SELECT new_sale_id FROM hit)
""")


def apply_payment_deletes(spark: SparkSession, root: str) -> DataFrame:
    return _apply(spark, root, "delete", balances.delete_payments).read(spark, "customer_sales")


APPLY_PAYMENT_DELETES_SQL = rebalance_sql("""
WITH del AS (SELECT DISTINCT payment_id FROM payment_changes WHERE change_type = 'delete'),
pay AS (SELECT sale_id, amount_paid FROM payment_splits WHERE payment_id NOT IN (SELECT payment_id FROM del)),
touched AS (SELECT sale_id FROM payment_splits WHERE payment_id IN (SELECT payment_id FROM del))
""")


def apply_payment_changes(spark: SparkSession, root: str) -> DataFrame:
    """The payment table after the whole change log, published together with the rebalanced sales."""
    return _apply(spark, root, None, balances.merge_payment_log).read(spark, "payment_splits")


APPLY_PAYMENT_CHANGES_SQL = """
WITH ch AS (SELECT DISTINCT * FROM payment_changes WHERE change_type IN ('insert', 'update', 'delete')),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq DESC) = 1),
lsd AS (SELECT payment_id, change_type AS lsd_type FROM ch WHERE change_type <> 'update'
        QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY change_seq DESC) = 1),
dec AS (SELECT l.*, lsd.lsd_type, (p.payment_id IS NOT NULL) AS stored
        FROM last l LEFT JOIN lsd ON l.payment_id = lsd.payment_id
        LEFT JOIN payment_splits p ON l.payment_id = p.payment_id)
SELECT payment_id, sale_id, payment_date, amount_paid, payment_method FROM payment_splits
WHERE payment_id NOT IN (SELECT payment_id FROM ch)
UNION ALL
SELECT payment_id, new_sale_id, new_payment_date, new_amount, new_payment_method FROM dec
WHERE change_type = 'insert'
   OR (change_type = 'update' AND (lsd_type = 'insert' OR (lsd_type IS NULL AND stored)))
"""

# --- new sale forms ---------------------------------------------------------------


def with_sale_defaults_job(spark: SparkSession, root: str) -> DataFrame:
    return with_sale_defaults(table(spark, root, "sale_requests")).select("request_seq", "received_amount", "status")


WITH_SALE_DEFAULTS_SQL = """
SELECT request_seq, coalesce(received_amount, CAST(0 AS DECIMAL(12,2))) AS received_amount,
       coalesce(status, 'Open') AS status
FROM sale_requests
"""


def initialize_sale_status(spark: SparkSession, root: str) -> DataFrame:
    return intake.initialize_sale_status(table(spark, root, "sale_requests")).select(
        "request_seq", "received_amount", "pending_amount", "status"
    )


INITIALIZE_SALE_STATUS_SQL = """
WITH r AS (SELECT request_seq, gross_sales, coalesce(received_amount, CAST(0 AS DECIMAL(12,2))) AS received
           FROM sale_requests)
SELECT request_seq, received AS received_amount, CAST(gross_sales - received AS DECIMAL(13,2)) AS pending_amount,
       CASE WHEN gross_sales - received <= 0 THEN 'Close' ELSE 'Open' END AS status
FROM r
"""


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    return assign_ids_op(ledger(spark, root).sales, table(spark, root, "sale_requests")).select(
        "request_seq", "sale_id"
    )


ASSIGN_IDS_SQL = """
SELECT request_seq,
       CAST((SELECT coalesce(max(sale_id), 0) FROM customer_sales)
            + row_number() OVER (ORDER BY request_seq) AS BIGINT) AS sale_id
FROM sale_requests
"""


def validate_new_sales(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return intake.validate_new_sales(table(spark, root, "sale_requests"), t.users, t.branches).select(
        "request_seq", "branch_used", "reject_reason"
    )


VALIDATED_SALES_SQL = """
WITH j AS (SELECT r.*, u.user_id AS submitter,
                  CASE WHEN coalesce(lower(rtrim(u.role)) = 'super admin', false) THEN r.branch_id
                       ELSE u.branch_id END AS branch_used
           FROM sale_requests r LEFT JOIN users u ON r.submitted_by = u.user_id),
v AS (SELECT j.*,
             CASE WHEN submitter IS NULL OR branch_used IS NULL THEN 'no_branch'
                  WHEN branch_used NOT IN (SELECT branch_id FROM branches) THEN 'unknown_branch'
                  WHEN coalesce(name, '') = '' THEN 'empty_name'
                  WHEN coalesce(product_name, '') = '' THEN 'empty_product'
                  WHEN gross_sales < 0 THEN 'negative_gross'
                  WHEN coalesce(length(name) > 100 OR length(mobile_number) > 15 OR length(product_name) > 30,
                                false) THEN 'too_long'
             END AS reject_reason
      FROM j)
"""

VALIDATE_NEW_SALES_SQL = VALIDATED_SALES_SQL + "SELECT request_seq, branch_used, reject_reason FROM v"


def add_sales(spark: SparkSession, root: str) -> DataFrame:
    """Append the accepted sale forms; an undated one gets the UTC day on which it was sent."""
    shared_root(spark)
    start = opening(spark, root, "added-sales")
    t = ledger(spark, root)
    requests = table(spark, root, "sale_requests")
    result = intake.add_sales(requests, t.sales, t.users, t.branches, as_of=utc_day(F.col("submitted_at")))
    accepted = result.accepted.checkpoint()
    out = append_rows(spark, start, sales=accepted, accepted_forms=accepted, rejected_forms=result.rejected)
    return out.read(spark, "accepted_forms")


ADD_SALES_SQL = VALIDATED_SALES_SQL + f"""
, a AS (SELECT * FROM v WHERE reject_reason IS NULL),
k AS (SELECT coalesce(max(sale_id), 0) AS base FROM customer_sales),
x AS (SELECT a.*, coalesce(a.received_amount, CAST(0 AS DECIMAL(12,2))) AS received FROM a)
SELECT request_seq, CAST(k.base + row_number() OVER (ORDER BY request_seq) AS BIGINT) AS sale_id,
       branch_used AS branch_id,
       coalesce(sale_date, CAST(timezone('UTC', submitted_at) AS DATE)) AS sale_date, name, mobile_number, product_name,
       gross_sales, received AS received_amount, CAST(gross_sales - received AS DECIMAL(13,2)) AS pending_amount,
       CASE WHEN gross_sales - received <= 0 THEN 'Close' ELSE 'Open' END AS status
FROM x, k
"""

# --- new payment forms ------------------------------------------------------------


def validate_new_payments(spark: SparkSession, root: str) -> DataFrame:
    t = ledger(spark, root)
    return intake.validate_new_payments(table(spark, root, "payment_requests"), t.sales, t.payments, t.users)


def add_payments(spark: SparkSession, root: str) -> DataFrame:
    """Admit payment forms in order, append them dated by the batch's processing day, rebalance, publish."""
    shared_root(spark)
    start = opening(spark, root, "added-payments")
    t = ledger(spark, root)
    requests = table(spark, root, "payment_requests")
    judged = intake.validate_new_payments(requests, t.sales, t.payments, t.users).checkpoint()
    result = intake.add_payments(
        requests, t.sales, t.payments, t.users, as_of=batch_date(requests), judged=judged
    )
    accepted = result.accepted.checkpoint()
    out = append_rows(spark, start, payments=accepted, accepted_forms=accepted, rejected_forms=result.rejected)
    return out.read(spark, "accepted_forms")


def post_form_intake(spark: SparkSession, root: str) -> DataFrame:
    """All sales after every submitted form has been posted once.

    The ledger is kept: a repeated run finds the forms that earlier runs posted, and posts
    only new ones. Its table ``posted_forms`` tells what became of each request.
    """
    shared_root(spark)
    t = ledger(spark, root)
    forms = [table(spark, root, n) for n in ("sale_requests", "payment_requests", "sale_form_keys", "payment_form_keys")]
    return post_forms(spark, kept(spark, root, "posted-forms"), *forms, t.branches, t.users).read(spark, "customer_sales")


# --- publication -------------------------------------------------------------------


def write_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the given customer_sales and payment_splits as a new version; row counts read back."""
    t = ledger(spark, root)
    return write_tables(
        spark, {"customer_sales": t.sales, "payment_splits": t.payments}, kept_location(spark, root, "written")
    )


WRITE_TABLES_SQL = """
SELECT 'customer_sales' AS table_name, COUNT(*) AS row_count FROM customer_sales
UNION ALL SELECT 'payment_splits', COUNT(*) FROM payment_splits
"""


def _admit_step(state: str) -> str:
    """One admission step: reject reason and new state of request ``n`` given ``state``."""
    return f"""
SELECT sale_id, rn, request_seq, reason,
       CAST(CASE WHEN reason IS NULL THEN paid + amount ELSE paid END AS DECIMAL(38,2)) AS paid,
       CAST(CASE WHEN reason IS NULL THEN gross - paid - amount ELSE pending END AS DECIMAL(38,2)) AS pending,
       CASE WHEN reason IS NULL THEN gross - paid - amount > 0 ELSE is_open END AS is_open
FROM (SELECT n.sale_id, n.rn, n.request_seq, n.amount, n.gross, {state},
             CASE WHEN NOT is_open THEN 'not_open'
                  WHEN n.amount <= 0 THEN 'not_positive'
                  WHEN n.amount > pending THEN 'above_pending'
                  WHEN NOT n.method_ok THEN 'bad_method'
                  WHEN paid + n.amount > n.gross THEN 'overpayment' END AS reason
      FROM {{source}})"""


# Requests of a sale are admitted one by one in request_seq order: a recursive walk
# over each sale's numbered requests, carrying paid, pending and open.
VALIDATED_PAYMENTS_SQL = """
WITH RECURSIVE
paid0 AS (SELECT sale_id, SUM(amount_paid) AS paid FROM payment_splits GROUP BY sale_id),
j AS (SELECT r.request_seq, r.sale_id, r.amount_paid AS amount, r.payment_method,
             s.sale_id AS known, s.branch_id AS sale_branch, s.gross_sales AS gross,
             CAST(coalesce(p.paid, 0) AS DECIMAL(38,2)) AS paid0,
             CAST(coalesce(s.pending_amount, s.gross_sales - coalesce(p.paid, 0)) AS DECIMAL(38,2)) AS pending0,
             coalesce(lower(rtrim(s.status)) = 'open', false) AS open0,
             u.user_id AS submitter, u.role, u.branch_id AS user_branch,
             coalesce(lower(rtrim(r.payment_method)) IN ('cash', 'upi', 'card'), false) AS method_ok
      FROM payment_requests r
      LEFT JOIN customer_sales s ON r.sale_id = s.sale_id
      LEFT JOIN paid0 p ON r.sale_id = p.sale_id
      LEFT JOIN users u ON r.submitted_by = u.user_id),
fixed AS (SELECT request_seq,
                 CASE WHEN known IS NULL THEN 'unknown_sale'
                      WHEN submitter IS NULL OR NOT (coalesce(lower(rtrim(role)) = 'super admin', false)
                           OR coalesce(user_branch = sale_branch, false)) THEN 'out_of_scope' END AS reason
          FROM j),
queue AS (SELECT j.*, row_number() OVER (PARTITION BY j.sale_id ORDER BY j.request_seq) AS rn
          FROM j JOIN fixed f ON j.request_seq = f.request_seq WHERE f.reason IS NULL),
walk AS (""" + _admit_step("n.paid0 AS paid, n.pending0 AS pending, n.open0 AS is_open").replace(
    "{source}", "queue n WHERE n.rn = 1"
) + """
         UNION ALL
         """ + _admit_step("w.paid AS paid, w.pending AS pending, w.is_open AS is_open").replace(
    "{source}", "walk w JOIN queue n ON n.sale_id = w.sale_id AND n.rn = w.rn + 1"
) + """)
"""

VALIDATE_NEW_PAYMENTS_SQL = VALIDATED_PAYMENTS_SQL + """
SELECT request_seq, reason AS reject_reason FROM fixed WHERE reason IS NOT NULL
UNION ALL
SELECT request_seq, reason FROM walk
"""

ADD_PAYMENTS_SQL = VALIDATED_PAYMENTS_SQL + """
, a AS (SELECT request_seq FROM walk WHERE reason IS NULL),
d AS (SELECT CAST(timezone('UTC', max(submitted_at)) AS DATE) AS as_of FROM payment_requests),
k AS (SELECT coalesce(max(payment_id), 0) AS base FROM payment_splits)
SELECT r.request_seq, CAST(k.base + row_number() OVER (ORDER BY r.request_seq) AS BIGINT) AS payment_id,
       r.sale_id, d.as_of AS payment_date, r.amount_paid,
       CASE lower(rtrim(r.payment_method)) WHEN 'cash' THEN 'Cash' WHEN 'upi' THEN 'UPI' ELSE 'Card' END
         AS payment_method
FROM payment_requests r JOIN a ON r.request_seq = a.request_seq, d, k
"""




def _counted_forms_sql(name: str, requests: str, keys: str) -> str:
    """A CTE of the requests that count: the first of each form key, and all without a key."""
    return f"""
{name} AS (SELECT r.* FROM {requests} r LEFT JOIN {keys} k ON r.request_seq = k.request_seq
           QUALIFY k.form_key IS NULL OR row_number() OVER (PARTITION BY k.form_key ORDER BY r.request_seq) = 1)"""


POST_FORM_INTAKE_SQL = rebalance_sql(f"""
WITH {_counted_forms_sql("sale_forms", "sale_requests", "sale_form_keys")},
{_counted_forms_sql("payment_forms", "payment_requests", "payment_form_keys")},
new_sales AS ({ADD_SALES_SQL.replace("sale_requests", "sale_forms")}),
ledger_sales AS (SELECT * FROM customer_sales UNION ALL SELECT * EXCLUDE (request_seq) FROM new_sales),
new_payments AS ({ADD_PAYMENTS_SQL.replace("payment_requests", "payment_forms").replace("customer_sales", "ledger_sales")}),
pay AS (SELECT sale_id, amount_paid FROM payment_splits UNION ALL SELECT sale_id, amount_paid FROM new_payments),
touched AS (SELECT sale_id FROM new_payments)
""").replace("FROM customer_sales s", "FROM ledger_sales s")


def payment_intake_by_submitter(spark: SparkSession, root: str) -> DataFrame:
    """Payment forms per submitting user and outcome ('accepted' or the reject reason)."""
    t = ledger(spark, root)
    requests = table(spark, root, "payment_requests")
    judged = intake.validate_new_payments(requests, t.sales, t.payments, t.users)
    return intake.intake_by_submitter(requests, judged)


PAYMENT_INTAKE_BY_SUBMITTER_SQL = VALIDATED_PAYMENTS_SQL + """
, outcome AS (SELECT request_seq, reason FROM fixed WHERE reason IS NOT NULL
              UNION ALL SELECT request_seq, reason FROM walk)
SELECT r.submitted_by, coalesce(o.reason, 'accepted') AS outcome, COUNT(*) AS forms,
       CAST(SUM(r.amount_paid) AS DECIMAL(22,2)) AS total_amount
FROM payment_requests r JOIN outcome o ON r.request_seq = o.request_seq
GROUP BY r.submitted_by, coalesce(o.reason, 'accepted')
"""


def sale_intake_by_submitter(spark: SparkSession, root: str) -> DataFrame:
    """Sale forms per submitting user and outcome ('accepted' or the reject reason)."""
    t = ledger(spark, root)
    requests = table(spark, root, "sale_requests")
    return intake.sale_intake_by_submitter(requests, intake.validate_new_sales(requests, t.users, t.branches))


SALE_INTAKE_BY_SUBMITTER_SQL = VALIDATED_SALES_SQL + """
SELECT submitted_by, coalesce(reject_reason, 'accepted') AS outcome, COUNT(*) AS forms,
       CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS total_gross
FROM v GROUP BY submitted_by, coalesce(reject_reason, 'accepted')
"""


def refresh_report_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals per branch id and day after the submitted sale forms and then the payment changes came in.

    Ledger and totals are both kept: a repeated run posts only new forms, applies only new
    changes, and reads only the sales in buckets that these touch.
    """
    shared_root(spark)
    t = ledger(spark, root)
    requests, changes = table(spark, root, "sale_requests"), table(spark, root, "payment_changes")
    no_payments = table(spark, root, "payment_requests").limit(0)
    no_keys = table(spark, root, "sale_form_keys").limit(0)

    state = kept(spark, root, "totalled")
    totals = follow_ledger(spark, latest(spark, kept_location(spark, root, "totals")), state)
    state = post_forms(spark, state, requests, no_payments, no_keys, no_keys, t.branches, t.users)
    totals = follow_ledger(spark, totals, state)
    state = change_payments(spark, state, changes, balances.merge_payment_log)
    return follow_ledger(spark, totals, state).read(spark, "totals")


REFRESH_REPORT_TOTALS_SQL = """
SELECT branch_id, sale_date, COUNT(*) AS sales_count, CAST(SUM(gross_sales) AS DECIMAL(22,2)) AS gross_sales,
       CAST(coalesce(SUM(received_amount), 0) AS DECIMAL(22,2)) AS received_amount,
       CAST(coalesce(SUM(pending_amount), 0) AS DECIMAL(23,2)) AS pending_amount
FROM (""" + rebalance_sql(f"""
WITH new_sales AS ({ADD_SALES_SQL}),
ledger_sales AS (SELECT * FROM customer_sales UNION ALL SELECT * EXCLUDE (request_seq) FROM new_sales),
pay AS ({APPLY_PAYMENT_CHANGES_SQL}),
touched AS (SELECT old_sale_id AS sale_id FROM payment_changes UNION ALL SELECT new_sale_id FROM payment_changes)
""").replace("FROM customer_sales s", "FROM ledger_sales s") + ") GROUP BY branch_id, sale_date"


def enforce_ledger_rules(spark: SparkSession, root: str) -> DataFrame:
    """The sales that keep the ledger's rules, with balances from the payments that do; the rest is set aside."""
    shared_root(spark)
    t = ledger(spark, root)
    out = kept_location(spark, root, "enforced")
    write_tables(spark, enforce_rules(t.sales, t.payments, t.branches), out)
    return read_current(spark, out, "customer_sales")
