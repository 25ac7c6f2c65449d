"""Published tables take little room."""

from __future__ import annotations

import glob
import tempfile

import pyarrow.parquet as pq

from feeledger.sources.versions import write_buckets, write_table


def test_published_files_are_compressed_well(spark):
    rows = spark.range(100).withColumnRenamed("id", "sale_id")
    root = tempfile.mkdtemp(prefix="stored-")
    for stored in (write_table(rows, root, "plain"), write_buckets(rows, root, "dealt")):
        files = [f for folder in stored.folders for f in glob.glob(f"{folder.removeprefix('file:')}/*.parquet")]
        groups = [pq.ParquetFile(f).metadata.row_group(0) for f in files if pq.ParquetFile(f).metadata.num_rows]
        assert groups and {g.column(0).compression for g in groups} == {"ZSTD"}
        assert stored.read(spark).count() == 100
