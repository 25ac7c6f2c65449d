"""Spark session and shared-storage helpers.

Jobs that persist data (table versions, stream checkpoints, audit tables) write
under the folder the cluster names in ``spark.checkpoint.dir``, which must be a
shared filesystem every executor can reach. A local session without that
setting gets a fresh scratch folder so tests and single-machine runs work.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry. Shuffle partitions are sized per
# cluster; AQE coalesces small shuffles and splits skewed join partitions (one
# corporate sale may own a large share of all payments).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "feeledger") -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a new scratch folder is
    created and registered as the checkpoint folder. On a cluster the setting is
    required, because a machine-local folder is not visible to every executor.
    """
    sc = spark.sparkContext
    # the setting itself, not the subfolder that each application makes in it: what is published must be found again
    current = sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not re.match(r"local(\[.*\])?$", sc.master):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for jobs that persist data"
        )
    folder = tempfile.mkdtemp(prefix="feeledger-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def new_location(spark: SparkSession, kind: str) -> str:
    """A fresh, never-used folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/{kind}/{uuid.uuid4().hex}"


def ledger_location(spark: SparkSession, source: str, kind: str) -> str:
    """The lasting folder under the shared root for ``kind`` of data derived from ``source``.

    It is the same in every application, so later jobs find what earlier ones
    published and a stopped stream resumes. ``source`` is a folder of tables, or any
    text that names one state of them.
    """
    return f"{shared_root(spark)}/{kind}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
