"""Generic relational building blocks: top-k, value counts, column profiles, unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeloom.session import checkpointed


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with a 1-based ``rank`` column.

    ``order`` must be a total order (add tie-breaking columns). Spark plans a
    partial per-partition group limit before the single final window, so at
    most ``n`` rows per partition move.
    """
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def value_counts(df: DataFrame, *cols: str, name: str = "n") -> DataFrame:
    """Frequencies of the value combinations of ``cols`` (nulls form groups)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def profile_columns(df: DataFrame, columns: Sequence[str], accuracy: int = 1_000) -> DataFrame:
    """Count, mean, sample deviation, extremes and approximate quartiles per column.

    All statistics come from one aggregation pass (partial aggregates per
    partition, merged once); the quartiles are Greenwald-Khanna sketches
    whose rank error is at most ``1 / accuracy`` of the count. One output row
    per column. The expressions are generated as SQL text so that many
    columns cost one call into the JVM rather than one per expression.
    """
    aggs, rows = [], []
    for i, c in enumerate(columns):
        v = f"CAST(`{c.replace('`', '``')}` AS DOUBLE)"
        aggs += [f"count({v}) AS c{i}_n", f"avg({v}) AS c{i}_mean", f"stddev_samp({v}) AS c{i}_sd",
                 f"min({v}) AS c{i}_min", f"max({v}) AS c{i}_max",
                 f"percentile_approx({v}, array(0.25, 0.5, 0.75), {int(accuracy)}) AS c{i}_q"]
        name = c.replace("\\", "\\\\").replace("'", "\\'")
        rows.append(f"named_struct('column', '{name}', 'count', c{i}_n, 'mean', c{i}_mean, "
                    f"'stddev', c{i}_sd, 'min', c{i}_min, 'q25', c{i}_q[0], 'q50', c{i}_q[1], "
                    f"'q75', c{i}_q[2], 'max', c{i}_max)")
    return df.selectExpr(*aggs).selectExpr(f"inline(array({', '.join(rows)}))")


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column.

    The columns are unpivoted into ``(column, value)`` pairs and counted by the
    value's MD5, so that long texts are not shuffled. A second scan looks up
    the most frequent values. Each task keeps the greatest of them per column,
    which also breaks ties.
    """
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])))
    pairs = pairs.withColumn("digest", F.unhex(F.md5("value")))
    counts = checkpointed(pairs.groupBy("column", "digest").agg(F.count(F.lit(1)).alias("freq")))
    known = counts.where("digest IS NOT NULL")
    summary = checkpointed(counts.groupBy("column").agg(
        F.coalesce(F.sum(F.when(F.col("digest").isNotNull(), F.col("freq"))), F.lit(0)).cast("bigint").alias("count"),
        F.count("digest").alias("distinct"),
        F.max(F.when(F.col("digest").isNotNull(), F.col("freq"))).alias("top_freq")))
    most = known.join(summary.select("column", F.col("top_freq").alias("freq")), ["column", "freq"]).select("column", "digest")
    top = pairs.join(most, ["column", "digest"], "left_semi").groupBy("column").agg(F.max("value").alias("top"))
    return summary.join(top, "column", "left").select("column", "count", "distinct", "top", "top_freq")


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; a frame given twice counts twice."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal rows evenly over ``partitions`` tasks before CPU-heavy narrow work (regex parsing).

    For inputs of a few large files that cannot be split; without a number the
    scan's own splits are kept.
    """
    return df if partitions is None else df.repartition(partitions)


def project_once(df: DataFrame, columns: Sequence[Column]) -> DataFrame:
    """``df.select(*columns)`` that later filters cannot copy expressions out of.

    The optimizer pushes a filter on a computed column below the projection
    by substituting the column's expression, so an expensive expression (a
    regex parse) ends up evaluated twice. Emitting the row through a
    one-element generator keeps the computed values as plain attributes.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))
