"""Delimited text: lossless write and read-back settings, plus plain readers.

Spark's CSV defaults lose information on a round trip: the writer trims
values and an empty string comes back as NULL. The settings below quote
values that need it, double inner quotes, keep blanks, and write NULL as a
marker distinct from ``''``, so a folder written and read with them gives
back the same rows (multi-line values included). A value that looks like the
marker gets one backslash more on the way out and loses it on the way in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_MARKER = "\\N"


def lossless_options(sep: str = ";") -> dict[str, str]:
    return {
        "sep": sep,
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "emptyValue": '""',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": "true",
        "lineSep": "\n",
    }


def _text_columns(df: DataFrame, pattern: str, change) -> DataFrame:
    """Apply ``change`` to the text values that match ``pattern``."""
    return df.select(*[
        F.when(df[f.name].rlike(pattern), change(df[f.name])).otherwise(df[f.name]).alias(f.name)
        if isinstance(f.dataType, T.StringType) else df[f.name] for f in df.schema])


def write_csv(df: DataFrame, path: str, sep: str = ";", mode: str = "overwrite") -> None:
    """Write a CSV folder with a header; one file per partition."""
    marked = _text_columns(df, r"\A\\+N\z", lambda c: F.concat(F.lit("\\"), c))
    marked.write.mode(mode).options(**lossless_options(sep)).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a folder written by :func:`write_csv` (or any CSV with the same
    conventions) under an explicit schema. Multi-line records make each file
    one split, so write many files for parallel reads."""
    opts = lossless_options(sep)
    opts["emptyValue"] = ""
    stored = spark.read.schema(schema).options(**opts).csv(path)
    return _text_columns(stored, r"\A\\{2,}N\z", lambda c: F.substring(c, 2, 1 << 30))


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ",",
                   header: bool = True) -> DataFrame:
    """Plain comma or tab files, with or without a header line."""
    return spark.read.schema(schema).csv(path, sep=sep, header=header)
