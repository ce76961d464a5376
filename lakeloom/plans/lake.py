"""Lake housekeeping: object listings, newest snapshot folders, incremental copy.

An object listing is a DataFrame ``(bucket, key, size, last_modified)``. It
can come from a stored inventory table or from :func:`list_prefixes`, which
lists stores level by level in parallel.
"""

from __future__ import annotations

import contextlib
import functools
import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

SOURCE_BUCKET = "walls-archive"
TARGET_BUCKET = "walls-archive-new"
# Snapshot folders end in -YYYY-MM-DD-HH-MM-SS-ffffff.
SNAPSHOT_FOLDER_RE = r"^(.*)-(\d{4}-\d{2}-\d{2}-\d{2}-\d{2}-\d{2}-\d{6})$"


def read_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bucket_objects")


# --------------------------------------------------------------------------- listing

LISTED_ROWS = 10_000

def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What lies directly in each folder: ``key`` relative to ``root``; folders have no ``size``."""
    from pyarrow import fs

    for batch in batches:
        for root, folder in zip(batch["root"], batch["key"]):
            filesystem, base = fs.FileSystem.from_uri(root)
            base = base.rstrip("/")
            found = filesystem.get_file_info(fs.FileSelector(f"{base}/{folder}", allow_not_found=True))
            for at in range(0, len(found), LISTED_ROWS):
                part = found[at:at + LISTED_ROWS]
                sizes = [None if info.type == fs.FileType.Directory else info.size for info in part]
                yield pd.DataFrame({"root": root, "key": [info.path[len(base):].lstrip("/") for info in part],
                                    "size": pd.array(sizes, dtype="Int64")})


def list_prefixes(spark: SparkSession, roots: Sequence[str], prefix: str = "") -> DataFrame:
    """All files under each root URI (``file:///…``, ``s3://…``, ``hdfs://…``): ``root``, ``key``, ``size``.

    The folders of one level are listed at a time, spread over up to four tasks
    per core, and what they hold is stored; its folders are the next level. So
    neither a task nor the driver holds a folder tree, and a deep folder is
    listed by many tasks. With ``prefix``, folders that cannot hold a key
    starting with it are not entered. Empty objects and names starting with
    ``_`` or ``.`` are kept; a root that does not exist gives no rows.
    """
    levels = []
    folders, left = spark.createDataFrame([(r, "") for r in roots], "root string, key string"), len(roots)
    while left:
        tasks = min(left, 4 * spark.sparkContext.defaultParallelism)
        levels.append(checkpointed(folders.repartition(tasks).mapInPandas(_list_folders, "root string, key string, size bigint")))
        within = F.concat("key", F.lit("/"))
        folders = levels[-1].where(F.col("size").isNull()).where(
            within.startswith(F.lit(prefix)) | F.lit(prefix).startswith(within)).select("root", "key")
        left = folders.count()
    listed = functools.reduce(DataFrame.union, levels, spark.createDataFrame([], "root string, key string, size bigint"))
    return listed.where(F.col("size").isNotNull() & F.col("key").startswith(F.lit(prefix)))


def list_store(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Every object under ``root`` whose key starts with ``prefix``, as ``(key, size)``; keys are relative to the root."""
    return list_prefixes(spark, [root], prefix).select("key", "size")


def store_manifest(spark: SparkSession, root: str, prefix: str = "",
                   contains: str | None = None) -> DataFrame:
    """Keys and sizes of every object of a store under ``prefix``, optionally containing a text (case-sensitive)."""
    listed = list_store(spark, root, prefix)
    return listed if contains is None else listed.filter(F.col("key").contains(F.lit(contains)))


def sync_stores(spark: SparkSession, src_root: str, dst_root: str) -> DataFrame:
    """Copy every object of ``src_root`` that ``dst_root`` lacks (by name).

    Both stores are listed in parallel, the backlog is an anti join, and the
    copies run as Spark tasks; one ``(key, status, error, bytes)`` row per
    missing key. Running it again copies nothing.
    """
    src = list_store(spark, src_root)
    dst = list_store(spark, dst_root).select("key")
    return sync_missing(src.join(dst, "key", "left_anti"), src_root, dst_root)


def manifest(listing: DataFrame, bucket: str, prefix: str = "",
             contains: str | None = None) -> DataFrame:
    """Keys and sizes of ``bucket`` under ``prefix``, optionally containing a text."""
    cond = (F.col("bucket") == F.lit(bucket)) & F.col("key").startswith(F.lit(prefix))
    if contains is not None:
        cond = cond & F.col("key").contains(F.lit(contains))
    return listing.filter(cond).select("key", "size")


def object_manifest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return manifest(read_listing(spark, base_dir), SOURCE_BUCKET)


# --------------------------------------------------------------------------- diffs

def missing_keys(listing: DataFrame, source: str = SOURCE_BUCKET, target: str = TARGET_BUCKET,
                 prefix: str = "") -> DataFrame:
    """Source keys with no target object of the same name (sizes and times ignored)."""
    src = manifest(listing, source, prefix)
    dst = manifest(listing, target, prefix).select("key")
    return src.join(dst, "key", "left_anti")


def lake_missing_keys_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_keys(read_listing(spark, base_dir))


def latest_snapshots(listing: DataFrame, bucket: str = SOURCE_BUCKET) -> DataFrame:
    """Newest dated snapshot folder of each group (name order is time order)."""
    folder = F.substring_index(F.col("key"), "/", 1)
    folders = (listing.filter(F.col("bucket") == F.lit(bucket)).select(folder.alias("folder"))
               .filter(F.col("folder").rlike(SNAPSHOT_FOLDER_RE)))
    return folders.groupBy(F.regexp_extract("folder", SNAPSHOT_FOLDER_RE, 1).alias("group")).agg(
        F.max("folder").alias("folder"))


def latest_wall_snapshot_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_snapshots(read_listing(spark, base_dir))


def migration_status(listing: DataFrame, source: str = SOURCE_BUCKET, target: str = TARGET_BUCKET) -> DataFrame:
    """Per top-level folder of ``source``: which objects arrived in ``target`` whole.

    ``n_differs`` counts objects that are there with another size, as broken or
    outdated copies are; ``bytes_left`` is the size of all that must be copied
    (again). Keys without a folder belong to ``''``.
    """
    there = manifest(listing, target).select("key", F.col("size").alias("copied_size"), F.lit(True).alias("found"))
    folder = F.when(F.col("key").contains("/"), F.substring_index("key", "/", 1)).otherwise("")
    whole = F.coalesce(F.col("found") & F.col("size").eqNullSafe(F.col("copied_size")), F.lit(False))
    return (manifest(listing, source).join(there, "key", "left")
            .select(folder.alias("folder"), "size", "found", whole.alias("whole")).groupBy("folder").agg(
                F.count("*").alias("n_source"), F.count_if("whole").alias("n_copied"),
                F.count_if(F.col("found").isNull()).alias("n_missing"),
                F.count_if(F.col("found") & ~F.col("whole")).alias("n_differs"),
                F.coalesce(F.sum(F.when(~F.col("whole"), F.col("size"))), F.lit(0)).cast("bigint").alias("bytes_left"))
            .withColumn("complete", F.col("n_copied") == F.col("n_source")))


def lake_migration_status_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return migration_status(read_listing(spark, base_dir))


LOG_FOLDER = "fluent-bit-logs/"
LOG_HOUR_RE = r"(?s)\A" + LOG_FOLDER + r"(?:.*/)?([0-9]{4})/([0-9]{2})/([0-9]{2})/([0-9]{2})/[^/]+\z"


def log_archive_gaps(listing: DataFrame, bucket: str = SOURCE_BUCKET) -> DataFrame:
    """Runs of hours without logs between the first and the last hour that has some.

    A log object's last four folders name its hour, ``YYYY/MM/DD/HH``; empty
    objects do not count. Only the distinct hours are put in order, about nine
    thousand a year.
    """
    parts = [F.regexp_extract("key", LOG_HOUR_RE, i).cast("int") for i in range(1, 5)]
    hour = F.call_function("try_make_timestamp_ntz", *parts, F.lit(0), F.lit(0).cast("decimal(16,6)"))
    covered = (manifest(listing, bucket, LOG_FOLDER).where((F.col("size") > 0) & F.col("key").rlike(LOG_HOUR_RE))
               .select(hour.alias("hour")).where("hour IS NOT NULL").distinct())
    before = F.lag("hour").over(Window.orderBy("hour"))
    missing = F.expr("timestampdiff(HOUR, before, hour) - 1")
    return covered.withColumn("before", before).select(
        F.expr("before + INTERVAL 1 HOUR").alias("gap_start"), F.expr("hour - INTERVAL 1 HOUR").alias("gap_end"),
        missing.cast("bigint").alias("n_hours")).where("n_hours > 0")


def log_archive_gaps_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return log_archive_gaps(read_listing(spark, base_dir))


# --------------------------------------------------------------------------- copy

def _copy_batches(src_root: str, dst_root: str, unfinished_dir: str = ""):
    """Copies keys; each attempt writes to a name of its own in ``unfinished_dir`` (below ``dst_root``) first."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        src_fs, src_base = fs.FileSystem.from_uri(src_root)
        dst_fs, dst_base = fs.FileSystem.from_uri(dst_root)
        for batch in batches:
            status, errors, copied = [], [], []
            for key in batch["key"]:
                dst_path = f"{dst_base.rstrip('/')}/{key}"
                unfinished = f"{dst_base.rstrip('/')}/{unfinished_dir}{uuid.uuid4().hex}.copying"
                try:
                    dst_fs.create_dir(dst_path.rsplit("/", 1)[0], recursive=True)
                    n = 0
                    with src_fs.open_input_stream(f"{src_base.rstrip('/')}/{key}") as r, \
                            dst_fs.open_output_stream(unfinished) as w:
                        while chunk := r.read(1 << 20):
                            w.write(chunk)
                            n += len(chunk)
                    dst_fs.move(unfinished, dst_path)
                    status.append("copied")
                    errors.append(None)
                    copied.append(n)
                except Exception as exc:  # keep going; the failure is reported per key
                    with contextlib.suppress(OSError):
                        dst_fs.delete_file(unfinished)
                    status.append("failed")
                    errors.append(f"{type(exc).__name__}: {exc}")
                    copied.append(None)
            yield pd.DataFrame({"key": batch["key"], "status": status, "error": errors,
                                "bytes": pd.array(copied, dtype="Int64")})
    return run


def sync_missing(missing: DataFrame, src_root: str, dst_root: str,
                 tasks: int | None = None) -> DataFrame:
    """Copy every missing key from ``src_root`` to ``dst_root``; one status row per key.

    Copies stream in 1 MiB chunks inside Spark tasks, spread over ``tasks``
    partitions; a failing object is reported and the job continues. An object
    gets its name only when it is complete, so the next sync copies what broke
    off. Attempts do not share files, so a task that runs twice does no harm;
    what a lost executor leaves behind goes with the folder of unfinished
    copies. The copy runs once: the status rows are stored, and reading the
    result again copies nothing.
    """
    from pyarrow import fs

    spark = missing.sparkSession
    n = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    dst_fs, dst_base = fs.FileSystem.from_uri(dst_root)
    unfinished = f".unfinished-{uuid.uuid4().hex}/"
    dst_fs.create_dir(f"{dst_base.rstrip('/')}/{unfinished}", recursive=True)
    try:
        return checkpointed(missing.select("key").repartition(n, "key")
                            .mapInPandas(_copy_batches(src_root, dst_root, unfinished),
                                         "key string, status string, error string, bytes bigint"))
    finally:
        dst_fs.delete_dir(f"{dst_base.rstrip('/')}/{unfinished}")


# --------------------------------------------------------------------------- SQL statements of the results

MANIFEST_SQL = f"SELECT key, size FROM bucket_objects WHERE bucket = '{SOURCE_BUCKET}'"

MISSING_KEYS_SQL = f"""
SELECT s.key, s.size FROM bucket_objects s
WHERE s.bucket = '{SOURCE_BUCKET}'
  AND NOT EXISTS (SELECT 1 FROM bucket_objects t WHERE t.bucket = '{TARGET_BUCKET}' AND t.key = s.key)
"""

LATEST_SNAPSHOTS_SQL = f"""
SELECT regexp_extract(folder, '{SNAPSHOT_FOLDER_RE}', 1) AS "group", max(folder) AS folder
FROM (SELECT split_part(key, '/', 1) AS folder FROM bucket_objects WHERE bucket = '{SOURCE_BUCKET}')
WHERE regexp_full_match(folder, '{SNAPSHOT_FOLDER_RE}')
GROUP BY 1
"""

LOG_ARCHIVE_GAPS_SQL = f"""
WITH named AS (SELECT regexp_extract(key, '^{LOG_FOLDER}(.*/)?(\\d{{4}}/\\d\\d/\\d\\d/\\d\\d)/[^/]+$', 2) AS folder
               FROM bucket_objects WHERE bucket = '{SOURCE_BUCKET}' AND size > 0),
     covered AS (SELECT DISTINCT try_strptime(folder, '%Y/%m/%d/%H') AS t FROM named),
     steps AS (SELECT t, lag(t) OVER (ORDER BY t) AS before FROM covered WHERE t IS NOT NULL)
SELECT before + INTERVAL 1 HOUR AS gap_start, t - INTERVAL 1 HOUR AS gap_end, date_diff('hour', before, t) - 1 AS n_hours
FROM steps WHERE date_diff('hour', before, t) > 1
"""
