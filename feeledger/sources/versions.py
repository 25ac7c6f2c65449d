"""Publishing new versions of the ledger tables on shared storage.

Parquet cannot be updated in place, and overwriting a folder that the same plan
reads deletes its input. So every publish writes to fresh folders and then adds a
version record, ``<root>/_versions/<number>.json``, which names the folders that
make up each table. Readers follow the newest record, so a publish that fails (or a
task that Spark repeats) is never visible. Tables that a version does not change
keep their folders.

A large table can be kept in buckets of sale ids, one folder each. A later version
then writes only the buckets it changes and refers to the old folders for the rest.

A record is put in place by a rename that fails if its number is taken. Of two jobs
that started from the same version, the second therefore gets :class:`VersionConflict`
and changes nothing; it can start again from the new version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Columns each fact table is sorted by inside every written file, so Parquet
# row-group statistics let filters and lookups on them skip most of a file.
CLUSTER_KEYS = {
    "customer_sales": ["branch_id", "sale_id"],
    "payment_splits": ["sale_id", "payment_id"],
}

#: Published tables are written once and kept, so smaller files are worth more than the quickest writing.
COMPRESSION = "zstd"

#: Consecutive sale ids that share a bucket. Payments mostly go to recent sales, so a batch touches few buckets.
STRETCH = 100_000
#: Stretches are dealt over this many buckets in turn, so a version record stays small however large the ledger is.
BUCKETS = 1_024


class VersionConflict(RuntimeError):
    """Another job published a version after this one had read the ledger."""


@dataclass(frozen=True)
class StoredTable:
    """The folders that hold a table. With ``stretch`` they are buckets of that many sale ids."""

    schema: str
    folders: list[str]
    stretch: int | None = None

    def in_buckets(self, buckets: Iterable[int]) -> StoredTable:
        """The part of the table that lies in ``buckets``."""
        wanted = set(buckets)
        return StoredTable(self.schema, [f for f in self.folders if _bucket(f) in wanted], self.stretch)

    def with_buckets(self, buckets: Iterable[int], written: StoredTable) -> StoredTable:
        """The table with all that lies in ``buckets`` replaced by what was written."""
        gone = set(buckets)
        return StoredTable(self.schema, [f for f in self.folders if _bucket(f) not in gone] + written.folders, self.stretch)

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.schema))
        return spark.read.schema(schema).parquet(*self.folders) if self.folders else spark.createDataFrame([], schema)


@dataclass(frozen=True)
class Version:
    """One published state of the tables under ``root``; number 0 stands for none yet."""

    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        if table not in self.tables:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return self.tables[table].read(spark)


def _bucket(folder: str) -> int:
    return int(folder.rpartition("bucket=")[2])


def bucket_of(sale_id: Column, stretch: int) -> Column:
    """The bucket of a sale id; -1 for NULL."""
    return F.coalesce(F.pmod(F.floor(sale_id / stretch), F.lit(BUCKETS)), F.lit(-1)).cast("int")


def buckets_of(sale_ids: DataFrame, stretch: int) -> list[int]:
    """The buckets in which the ids of the column ``sale_id`` lie, at most ``BUCKETS`` + 1 numbers."""
    return [r[0] for r in sale_ids.select(bucket_of(F.col("sale_id"), stretch)).distinct().collect()]


def _storage(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def fingerprint(spark: SparkSession, path: str) -> str:
    """A text that changes when the files under ``path`` are replaced or added to."""
    storage, place = _storage(spark, path)
    content = storage.getContentSummary(place)
    return f"{content.getFileCount()}-{content.getLength()}-{storage.getFileStatus(place).getModificationTime()}"


def latest(spark: SparkSession, root: str) -> Version:
    """The newest version under ``root``."""
    root = root.rstrip("/")
    storage, folder = _storage(spark, f"{root}/_versions")
    names = [s.getPath().getName() for s in storage.listStatus(folder)] if storage.exists(folder) else []
    numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith(".")]
    if not numbers:
        return Version(root)
    stream = storage.open(_storage(spark, f"{root}/_versions/{max(numbers):012d}.json")[1])
    try:
        record = json.loads(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    return Version(root, max(numbers), {name: StoredTable(**table) for name, table in record.items()})


def commit(spark: SparkSession, base: Version, changed: dict[str, StoredTable]) -> Version:
    """Make ``changed`` current, together with the other tables of ``base``, the version it was computed from."""
    new = Version(base.root, base.number + 1, base.tables | changed)
    record = json.dumps({name: asdict(table) for name, table in new.tables.items()})
    storage, draft = _storage(spark, f"{base.root}/_versions/.{uuid.uuid4().hex}")
    out = storage.create(draft, False)
    out.write(bytearray(record.encode()))
    out.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    target = hadoop.Path(f"{base.root}/_versions/{new.number:012d}.json")
    never_overwrite = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 0)
    context = hadoop.FileContext.getFileContext(storage.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(storage.makeQualified(draft), storage.makeQualified(target), never_overwrite)
    except Py4JJavaError as error:
        storage.delete(draft, False)
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        raise VersionConflict(f"version {new.number} of {base.root} was published by another job") from error
    return new


def write_table(df: DataFrame, root: str, name: str, keys: list[str] | None = None) -> StoredTable:
    """Write ``df`` to a fresh folder, each task's rows sorted by ``keys``; nothing becomes current yet."""
    keys = [c for c in (CLUSTER_KEYS.get(name, []) if keys is None else keys) if c in df.columns]
    path = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    (df.sortWithinPartitions(*keys) if keys else df).write.mode("errorifexists").parquet(path, compression=COMPRESSION)
    return StoredTable(df.schema.json(), [path])


def write_parts(df: DataFrame, root: str, name: str, part: str, keys: list[str]) -> dict[str, str]:
    """Write ``df`` to one fresh folder for each value of its column ``part``, and return the folders by value.

    Rows are dealt by that column, which the files leave out; a part too large for one
    task is split over several. Each task's rows are sorted by ``keys``.
    """
    path = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"
    dealt = df.hint("rebalance", part).sortWithinPartitions(part, *keys)
    dealt.write.mode("errorifexists").partitionBy(part).parquet(path, compression=COMPRESSION)
    storage, place = _storage(df.sparkSession, path)
    names = sorted(s.getPath().getName() for s in storage.listStatus(place))
    return {n.partition("=")[2]: f"{path}/{n}" for n in names if n.startswith(f"{part}=")}


def write_buckets(df: DataFrame, root: str, name: str, stretch: int = STRETCH) -> StoredTable:
    """Write ``df`` to one fresh folder for each bucket of its ``sale_id``."""
    bucketed = df.withColumn("bucket", bucket_of(F.col("sale_id"), stretch))
    folders = write_parts(bucketed, root, name, "bucket", CLUSTER_KEYS.get(name, ["sale_id"]))
    return StoredTable(df.schema.json(), list(folders.values()), stretch)


def write_tables(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    root: str,
    cluster_keys: dict[str, list[str]] | None = None,
    derive: Callable[[dict[str, DataFrame]], dict[str, DataFrame]] | None = None,
    based_on: Version | None = None,
) -> DataFrame:
    """Write every table in full to new folders, then make them current together.

    ``derive`` may compute further tables from the written copies; they belong to the
    same version. ``based_on`` is the version that the tables were computed from, by
    default the newest one when the writing starts. Returns ``(table_name, row_count)``,
    counted by reading each written copy back.
    """
    base = latest(spark, root) if based_on is None else based_on
    keys = CLUSTER_KEYS if cluster_keys is None else cluster_keys
    written = {name: write_table(df, root, name, keys.get(name, [])) for name, df in tables.items()}
    copies = {name: table.read(spark) for name, table in written.items()}
    more = derive(copies) if derive else {}
    commit(spark, base, written | {name: write_table(df, root, name, []) for name, df in more.items()})
    counts = [
        copies[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name in tables
    ]
    return reduce(DataFrame.unionByName, counts)


def read_if_written(reader: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``reader`` reads, or None if its path does not exist; any other error is raised."""
    try:
        return reader()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def current_version(spark: SparkSession, root: str) -> int | None:
    """The number of the newest version under ``root``, or None if there is none."""
    return latest(spark, root).number or None


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One table as the newest version has it."""
    return latest(spark, root).read(spark, table)
