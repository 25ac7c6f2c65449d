"""Written intermediate tables of the operators in this package."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.operators.sizing import BROADCAST_ROW_LIMIT
from feeledger.session import new_location


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = new_location(spark, f"llm/{kind}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if a count shows that it is small enough; Spark shuffles it otherwise."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROW_LIMIT else df


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
