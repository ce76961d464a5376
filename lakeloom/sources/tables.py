"""Reading the input tables: one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Column pruning and filter pushdown happen at the scan, so callers select
    only what they need and Catalyst narrows the ``ReadSchema``.
    """
    return spark.read.parquet(table_path(base_dir, name))


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are; a single file as a
    glob that matches exactly that file (streams need a folder or a glob)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        head, name = path.rstrip("/").rsplit("/", 1)
        return f"{head}/{name[:-1]}[{name[-1]}]"
    return path
