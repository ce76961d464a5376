"""Wide-column table access over geo rows: import, put, get and value scans.

A wide-column table maps a row key to cells ``family:qualifier → value``, each
with a version (write time); reads see the newest version of each cell. Here
the table is a cell DataFrame ``(row_key, family, qualifier, value, version)``:

* import turns CSV-shaped rows into cells (``unpivot``);
* puts are appended cells; the visible cell is ``max_by(value, version)``;
* get and scan pivot the visible cells of each row back into columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

QUOTED_EMPTY = "\x01"  # tells quoted from missing values while reading
FAMILIES = ("city", "provcode", "provname", "regcode", "regname", "postcode", "salekey", "ip")


def read_geo_csv(spark: SparkSession, path: str) -> DataFrame:
    """Geo CSV files without a header, by position: row key, the eight attributes, and the time of the write.

    An empty field is null, a quoted one is an empty text.
    """
    columns = ", ".join(f"{c} string" for c in ("row_key", *FAMILIES))
    marked = spark.read.schema(f"{columns}, put_ts timestamp_ntz").csv(
        path, header=False, escape='"', multiLine=True, emptyValue=QUOTED_EMPTY)
    return marked.replace(QUOTED_EMPTY, "")


def row_history(writes: DataFrame) -> DataFrame:
    """How every row looked after each write, and from when to when.

    A write without a value leaves the earlier one in force, as in
    :func:`latest_cells`. ``valid_to`` is null for a row's last write. A write
    that is repeated counts once.
    """
    order = Window.partitionBy("row_key").orderBy("put_ts")
    values = [F.last(family, ignorenulls=True).over(order).alias(family) for family in FAMILIES]
    return writes.select("row_key", "put_ts", *FAMILIES).distinct().select(
        "row_key", F.col("put_ts").alias("valid_from"), F.lead("put_ts").over(order).alias("valid_to"), *values)


def import_cells(rows: DataFrame, version_col: str = "put_ts",
                 families: Sequence[str] = FAMILIES) -> DataFrame:
    """One cell per non-null attribute: ``row_key, family, qualifier='', value, version``."""
    long = rows.unpivot("row_key" if version_col is None else ["row_key", version_col],
                        list(families), "family", "value")
    version = F.col(version_col) if version_col else F.current_timestamp().cast("timestamp_ntz")
    return long.filter(F.col("value").isNotNull()).select(
        "row_key", "family", F.lit("").alias("qualifier"), "value", version.alias("version"))


def wide_import_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return import_cells(read_table(spark, base_dir, "geo_rows"))


def put_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Append new cell versions to the table."""
    return cells.unionByName(puts)


def latest_cells(cells: DataFrame) -> DataFrame:
    """The visible cell of every (row_key, family): the value of the newest version.

    A later write that lacks a family leaves the earlier cell visible. One
    partial aggregate per task keeps hot row keys cheap.
    """
    return cells.groupBy("row_key", "family").agg(
        F.max_by("value", "version").alias("value"), F.max("version").alias("version"))


def wide_latest_cells_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_cells(wide_import_query(spark, base_dir))


def get_rows(visible: DataFrame, keys: Sequence[str] | None = None,
             families: Sequence[str] = FAMILIES) -> DataFrame:
    """Whole rows: one column per family holding its visible value (NULL if absent).

    With ``keys`` only those row keys are fetched (filter pushed below the
    pivot); without, all rows are scanned.
    """
    if keys is not None:
        visible = visible.filter(F.col("row_key").isin(list(keys)))
    return visible.groupBy("row_key").agg(
        *[F.max(F.when(F.col("family") == f, F.col("value"))).alias(f) for f in families])


def rows_from_cells(cells: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """Visible rows straight from all cell versions in one aggregation.

    Same result as :func:`get_rows` over :func:`latest_cells`, with one
    shuffle instead of two: per row key and family, the value of the newest
    version.
    """
    return cells.groupBy("row_key").agg(*[
        F.max_by(F.when(F.col("family") == f, F.col("value")),
                 F.when(F.col("family") == f, F.col("version"))).alias(f)
        for f in families])


def wide_get_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full scan of the visible rows."""
    return rows_from_cells(wide_import_query(spark, base_dir))


def value_scan(rows: DataFrame, family: str, value: str, filter_if_missing: bool = False) -> DataFrame:
    """Rows whose visible ``family`` cell equals ``value`` exactly.

    Rows without that cell pass unless ``filter_if_missing``. Results come
    ordered by row key as bytes (Spark compares strings by their UTF-8 bytes).
    """
    hit = F.col(family) == F.lit(value)
    cond = hit if filter_if_missing else (hit | F.col(family).isNull())
    return rows.filter(cond).orderBy("row_key")


def wide_value_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in the most common visible city (rows without a city pass too)."""
    rows = checkpointed(wide_get_rows_query(spark, base_dir))
    top = (rows.filter(F.col("city").isNotNull()).groupBy("city").count()
           .orderBy(F.desc("count"), F.asc("city")).limit(1).collect())
    return value_scan(rows, "city", top[0]["city"] if top else "")


# --------------------------------------------------------------------------- SQL statements of the results

IMPORT_CELLS_SQL = """
SELECT row_key, family, '' AS qualifier, value, put_ts AS version
FROM (UNPIVOT (SELECT row_key, put_ts, city, provcode, provname, regcode, regname, postcode, salekey, ip
               FROM geo_rows)
      ON city, provcode, provname, regcode, regname, postcode, salekey, ip
      INTO NAME family VALUE value)
WHERE value IS NOT NULL
"""

LATEST_CELLS_SQL = f"""
SELECT row_key, family, arg_max(value, version) AS value, max(version) AS version
FROM ({IMPORT_CELLS_SQL}) GROUP BY row_key, family
"""

GET_ROWS_SQL = f"""
SELECT row_key,
       {", ".join(f"max(value) FILTER (WHERE family = '{f}') AS {f}" for f in FAMILIES)}
FROM ({LATEST_CELLS_SQL}) GROUP BY row_key
"""

WIDE_VALUE_SCAN_SQL = f"""
WITH rows AS ({GET_ROWS_SQL}),
     top AS (SELECT city FROM rows WHERE city IS NOT NULL GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
SELECT * FROM rows WHERE city = (SELECT city FROM top) OR city IS NULL
"""
