"""Joins of sales to branches and payments, and user scoping.

Branches and users are dimension tables; their joins are left to Catalyst,
which broadcasts them when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a sort-merge join.
Only one-row results (a resolved user) are referenced as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feeledger.functions.text import equals_folded, folded, is_super_admin
from feeledger.schemas import SALE_COLUMNS


def with_branch_name(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Inner join to branches: sales of a missing branch drop out."""
    return sales.join(branches.select("branch_id", "branch_name"), "branch_id", "inner").select(
        *SALE_COLUMNS, "branch_name"
    )


def sales_with_branch(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Every sale of an existing branch with its branch name, newest id first."""
    return with_branch_name(sales, branches).orderBy(F.desc("sale_id"))


def sales_for_branch(sales: DataFrame, branches: DataFrame, branch_id: int | None = None) -> DataFrame:
    """The sales listing page: one branch id, or every branch when None; newest id first."""
    s = sales if branch_id is None else sales.where(F.col("branch_id") == F.lit(branch_id))
    return with_branch_name(s, branches).orderBy(F.desc("sale_id"))


def user_scope(users: DataFrame, branches: DataFrame, username: str | None = None) -> DataFrame:
    """Users with their role, branch id and branch name; users without a branch are kept.

    With a username, only the lowest user_id whose name matches ignoring case and
    trailing spaces is returned.
    """
    u = users
    if username is not None:
        u = u.where(equals_folded("username", username)).orderBy("user_id").limit(1)
    return u.join(branches.select("branch_id", "branch_name"), "branch_id", "left").select(
        "user_id", "username", "role", "branch_id", "branch_name"
    )


def resolve_user(users: DataFrame, username: str) -> DataFrame:
    """At most one row: the user a login name resolves to."""
    return (
        users.where(equals_folded("username", username))
        .orderBy("user_id")
        .limit(1)
        .select("user_id", "role", "branch_id")
    )


def first_super_admin(users: DataFrame) -> DataFrame:
    """At most one row: the Super Admin with the lowest user_id."""
    return users.where(is_super_admin("role")).orderBy("user_id").limit(1).select("user_id", "role", "branch_id")


def scope_values(scope: DataFrame) -> tuple[bool, int | None] | None:
    """(is Super Admin, own branch_id) of a one-row scope, or None when nobody matched."""
    row = scope.select(is_super_admin("role").alias("_super"), "branch_id").first()
    return None if row is None else (bool(row["_super"]), row["branch_id"])


def scope_filter(scope: DataFrame, resolve: bool = True) -> Column:
    """Row predicate for a one-row scope: every branch for a Super Admin, else the user's own.

    With ``resolve`` the one-row scope is read first and the predicate is a
    literal comparison, which Catalyst pushes into the Parquet reader (row groups
    of other branches are skipped when files are clustered by branch). Without
    it the role and branch are scalar subqueries, keeping the plan fully lazy.
    """
    if resolve:
        values = scope_values(scope)
        if values is None:
            return F.lit(False)
        is_super, own_branch = values
        if is_super:
            return F.lit(True)
        return F.lit(False) if own_branch is None else F.col("branch_id") == F.lit(own_branch)
    is_super = F.coalesce(scope.select(is_super_admin("role")).scalar(), F.lit(False))
    own_branch = scope.select("branch_id").scalar()
    return is_super | F.coalesce(F.col("branch_id") == own_branch, F.lit(False))


def sales_for_scope(sales: DataFrame, branches: DataFrame, scope: DataFrame, resolve: bool = True) -> DataFrame:
    """Sales (with branch name) a resolved user may see; nothing for an empty scope."""
    return with_branch_name(sales.where(scope_filter(scope, resolve)), branches)


def sales_for_user(sales: DataFrame, branches: DataFrame, users: DataFrame, username: str) -> DataFrame:
    """Sales a user may see: a Super Admin every branch, anyone else only their own."""
    return sales_for_scope(sales, branches, resolve_user(users, username))


def sales_for_branch_name(sales: DataFrame, branches: DataFrame, branch_name: str | Column) -> DataFrame:
    """Sales of every branch whose name matches ignoring case and trailing spaces."""
    name = branch_name if isinstance(branch_name, Column) else F.lit(branch_name)
    ids = branches.where(folded("branch_name") == folded(name)).select("branch_id")
    return sales.join(ids, "branch_id", "left_semi").select(*SALE_COLUMNS)


def sale_details_with_branch(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Customer, product and gross of each sale of an existing branch, with its branch name."""
    return sales.join(branches.select("branch_id", "branch_name"), "branch_id", "inner").select(
        "sale_id", "name", "product_name", "gross_sales", "branch_name"
    )


def sales_with_payment_method(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per payment of a known sale: sale id, customer name and payment method.

    The payment side may be heavily skewed (one corporate sale owns many
    instalments); the inner join lets AQE split that partition.
    """
    return payments.select("sale_id", "payment_method").join(
        sales.select("sale_id", "name"), "sale_id", "inner"
    ).select("sale_id", "name", "payment_method")


def sales_with_branch_admin(sales: DataFrame, branches: DataFrame) -> DataFrame:
    """Each sale's customer with the admin named for its branch (from branches, not users)."""
    return sales.join(branches.select("branch_id", "branch_admin_name"), "branch_id", "inner").select(
        "sale_id", "name", "branch_admin_name"
    )
