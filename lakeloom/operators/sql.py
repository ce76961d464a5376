"""SQL over DataFrames: named frames and bound parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_frames(spark: SparkSession, query: str, **frames: DataFrame) -> DataFrame:
    """Run ``query`` with ``{name}`` placeholders bound to DataFrames.

    ``sql_over_frames(spark, "SELECT stream, count(*) FROM {logs} GROUP BY 1", logs=df)``
    plans the SQL over the frames' logical plans; nothing is materialised.
    """
    return spark.sql(query, **frames)


def sql_with_params(spark: SparkSession, query: str, params: dict[str, Any]) -> DataFrame:
    """Run ``query`` with named markers (``:name``) bound to values.

    Values never become part of the query text, so quotes in them cannot
    change the statement; table and column names are bound with
    ``IDENTIFIER(:name)``.
    """
    return spark.sql(query, args=params)
