"""Exact duplicate documents by most-significant-digit radix partitioning.

Documents are split by the bytes of their text, a stretch at a time, from the
first byte on. A group of one needs no further look. A group whose texts have
ended holds equal texts, since all their bytes have been compared. Everything
else goes on to the next, longer stretch. No digest decides on equality.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table


def stretches(first: int = 64, growth: int = 16) -> Iterator[tuple[int, int]]:
    """Start (from 0) and length of each stretch of bytes; each is ``growth`` times as long as the last."""
    start, length = 0, first
    while True:
        yield start, length
        start, length = start + length, min(length * growth, 1 << 24)


def exact_duplicates(docs: DataFrame, first: int = 64, growth: int = 16) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the group's largest ``doc_id``),
    ``group_size``, ``kept`` and ``text_sha256`` (lowercase hex of the text in
    UTF-8, for later reference only). Null counts as an empty text. Rows that
    share the largest id are all marked kept; a group without any id keeps all
    its rows and has a null ``keep_id``. Other columns are ignored.

    Per stretch, rows are counted by group and bytes before the shuffle, so a
    group of very many copies is a few rows there; the join that hands out the
    new group numbers carries texts only of rows that still share all bytes. It
    is a merge join at every size: the groups have no bound to broadcast under.
    """
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", F.sha2(body, 256).alias("text_sha256"), F.lit(0).cast("bigint").alias("group"),
                       body.alias("body"))
    finished = []
    for start, length in stretches(first, growth):
        digit = F.substring("body", start + 1, length)
        ended = F.octet_length("body") <= start + length
        rows = rows.withColumns({"digit": digit, "ended": ended})
        shared = checkpointed(
            rows.groupBy("group", "digit", "ended").agg(F.count("*").alias("size"), F.max("doc_id").alias("largest"))
            .where("size > 1").withColumn("next", F.monotonically_increasing_id()))
        split = checkpointed(
            rows.join(shared.hint("merge"), ["group", "digit", "ended"], "left").select(
                "doc_id", "text_sha256", F.col("next").alias("group"), F.coalesce("size", F.lit(1)).alias("group_size"),
                F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("largest")).alias("keep_id"),
                (F.col("size").isNull() | F.col("ended")).alias("done"),
                F.when(~F.col("ended") & F.col("size").isNotNull(), F.col("body")).alias("body")))
        finished.append(split.where("done").select("doc_id", "keep_id", "group_size", "text_sha256"))
        rows = split.where("NOT done").select("doc_id", "text_sha256", "group", "body")
        if rows.isEmpty():
            break
    out = finished[0]
    for more in finished[1:]:
        out = out.union(more)
    return out.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                      "text_sha256")


def exact_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of equal texts and whether it stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
