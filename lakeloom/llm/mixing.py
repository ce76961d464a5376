"""Mixing sources to target weights by repeating documents.

The words of each source are summed, each source gets a target, and the
repetition rate is target over size. A document is taken floor(rate) times,
plus once more when a draw seeded by its id and text falls below the fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")
    return F.coalesce(F.size(words), F.lit(0)).cast("bigint")


def draw(seed: int, *cols: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11) / F.lit(float(1 << 53))


def _ranked(sources: DataFrame) -> DataFrame:
    """Number the sources from 0 by code point, null last, without one task seeing them all."""
    order = [F.col("source").isNull(), F.col("source")]
    dealt = checkpointed(sources.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    before = dealt.groupBy("part").count().withColumn(
        "before", F.sum("count").over(Window.orderBy("part")) - F.col("count"))  # one row per partition
    own = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    return dealt.withColumn("own", own).join(before.drop("count"), "part").select(
        "source", "source_size", (F.col("before") + F.col("own")).alias("rank"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target per source from rows of ``source`` and ``size``.

    The weights go round the sources in code-point order, null last. The
    targets divide ``share`` times the total size by weight, but none exceeds
    ``most`` times its source's size: what is cut off is divided among the
    others by weight, until no target is above its limit. Returns ``source``,
    ``source_size``, ``target`` and ``rate`` (0 for a source without words).
    """
    if share > most:
        raise ValueError("share must not exceed most: the limits could not hold it")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    limits = checkpointed(_ranked(sources).select(
        "source", "source_size", (F.col("source_size") * most).alias("limit"),
        F.get(cycle, (F.col("rank") % len(weights)).cast("int")).alias("weight")))
    # A target is the lesser of its limit and weight x level; the level rises until the shares add up.
    budget = share * (limits.agg(F.sum("source_size")).first()[0] or 0)
    level, last = 0.0, -1.0
    while level > last:
        full = F.col("limit") <= F.col("weight") * level
        held, free = limits.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        last, level = level, (budget - (held or 0.0)) / free if free else level
    target = F.least("limit", F.col("weight") * level)
    return limits.select("source", "source_size", target.alias("target"),
                         F.coalesce(F.try_divide(target, F.col("source_size")), F.lit(0.0)).alias("rate"))


def copies(rate: Column, chance: Column) -> Column:
    """How often a document is taken: floor(rate), plus one if ``chance`` is below the fraction."""
    return F.floor(rate) + (chance < rate - F.floor(rate)).cast("int")


def mix_sources(docs: DataFrame, seed: int = 17, **targets) -> DataFrame:
    """``docs`` with each row repeated as its source's rate asks; columns stay as they are.

    Needs ``doc_id``, ``text`` and ``source``. Null sources form one source;
    a null or empty text counts no words and is repeated like its source's
    other documents; rows equal in id and text share their draw. Sources
    without words and empty tables give no rows.
    """
    rates = source_targets(docs.select("source", word_count(F.col("text")).alias("size")), **targets).select(
        F.col("source").alias("__source"), F.col("rate").alias("__rate"))
    taken = copies(F.col("__rate"), draw(seed, F.col("doc_id"), F.col("text"))).cast("int")
    return (docs.join(rates, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(0), taken)))
            .select(*docs.columns))


def source_mix_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the mix takes of it."""
    docs = read_table(spark, base_dir, "documents")
    sized = checkpointed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                     draw(17, F.col("doc_id"), F.col("text")).alias("chance")))
    rates = source_targets(sized).withColumnRenamed("source", "__source")
    return sized.join(rates, F.col("source").eqNullSafe(F.col("__source"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * copies(F.col("rate"), F.col("chance"))).cast("bigint").alias("taken"))
