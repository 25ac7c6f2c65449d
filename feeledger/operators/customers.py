"""Customers recognised across sales, and courses to suggest to them.

The ledger has no customer table. Sales belong to one customer if their mobile numbers and
names agree once differences of spelling are taken away.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

MOBILE_DIGITS = 10


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case with single spaces and composed accents; NULL for a blank one."""
    return names.map(lambda name: unicodedata.normalize("NFC", " ".join(name.lower().split())) or None, na_action="ignore")


def _mobile_key(mobile: Column) -> Column:
    """The last ten digits of a mobile number; NULL if it has fewer."""
    digits = F.regexp_replace(mobile, "[^0-9]", "")
    return F.when(F.length(digits) >= MOBILE_DIGITS, F.right(digits, F.lit(MOBILE_DIGITS)))


def match_customers(sales: DataFrame) -> DataFrame:
    """``(sale_id, customer_id)`` for every sale; the id is the lowest sale_id among the customer's sales.

    A sale without a full mobile number or without a name is a customer of its own. Groups
    are reduced before their rows meet, so a customer with a large share of all sales is no task of its own.
    """
    keyed = sales.select("sale_id", _mobile_key(F.col("mobile_number")).alias("mobile"), plain_name("name").alias("person"))
    first = keyed.where("mobile IS NOT NULL AND person IS NOT NULL").groupBy("mobile", "person").agg(F.min("sale_id").alias("first"))
    return keyed.join(first, ["mobile", "person"], "left").select("sale_id", F.coalesce("first", "sale_id").alias("customer_id"))


def customer_table(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per customer, with name and mobile number as in their latest sale."""
    latest = F.max_by(F.struct("name", "mobile_number"), F.struct("sale_date", "sale_id"))
    known = sales.select("sale_id", "sale_date", "name", "mobile_number").join(customers, "sale_id")
    return known.groupBy("customer_id").agg(latest.alias("latest")).select("customer_id", "latest.*")


def recommend_courses(sales: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` courses that each customer has not taken and that go best with those they have.

    Two courses are bound by the number of customers who took both, and a course scores the
    sum of its bonds with the customer's courses. Customers with the same courses get the
    same suggestions, so these are worked out once for each set of courses that occurs.
    """
    course = F.lower(F.regexp_replace("product_name", r"(?U)^\s+|\s+$", ""))
    taken = sales.select("sale_id", course.alias("course")).where("course <> ''").join(customers, "sale_id")
    baskets = taken.groupBy("customer_id").agg(F.array_sort(F.collect_set("course")).alias("basket"))
    sets = baskets.groupBy("basket").agg(F.count("*").alias("customers"))
    pairs = sets.select("customers", F.explode("basket").alias("course"), "basket").select("customers", "course", F.explode("basket").alias("other"))
    bonds = pairs.where("course <> other").groupBy("course", "other").agg(F.sum("customers").alias("bond"))
    scored = (
        sets.select("basket", F.explode("basket").alias("course"))
        .join(bonds, "course")
        .where(~F.array_contains("basket", F.col("other")))
        .groupBy("basket", "other")
        .agg(F.sum("bond").alias("score"))
    )
    rank = F.row_number().over(Window.partitionBy("basket").orderBy(F.desc("score"), "other"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= n)
    return baskets.join(best, "basket").select("customer_id", "rank", F.col("other").alias("course"), "score")
