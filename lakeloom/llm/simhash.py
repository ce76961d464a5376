"""Near-duplicate documents by SimHash fingerprints and exact tiled comparison.

A fingerprint bit is set when more than half of a document's shingle hashes
have it. Equal fingerprints are grouped first. The distinct ones are compared
exactly: two that differ in at most ``radius`` bits agree in at least two of
``radius + 2`` bit blocks, so only fingerprints that share two blocks meet. For
four bits that is some 21 bits to agree in, which keeps the groups of a billion
fingerprints to a few hundred. They meet sorted by population count, in tiles: a tile pair whose counts lie more
than ``radius`` apart is skipped, all others are compared by exclusive-or and
bit counts in numpy. No candidate is dropped; large groups are dealt out
over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.graph import connected_components
from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

HASH_SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
TILE = 512
GROUP_ROWS = 4096


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """64-bit SimHash over shingles of ``shingle`` words, A-Z lower-cased; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[s:e], HASH_SEED) for s, e in zip(starts, ends[width - 1:].tolist())], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    whole = len(bits) // 255 * 255  # sums of 255 rows fit into bytes
    counts = bits[whole:].sum(axis=0, dtype=np.int64)
    if whole:
        counts += np.add.reduce(bits[:whole].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed integer) of every row."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, "doc_id bigint, fingerprint bigint")


def linked(prints: np.ndarray, radius: int, tile: int = TILE) -> list[tuple[int, int]]:
    """Pairs of indexes that connect all of ``prints`` (uint64) lying within ``radius`` bits.

    Per connected set of ``k`` members, ``k - 1`` pairs are returned.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    sorted_prints = prints[order]
    ones = np.bitwise_count(sorted_prints).astype(np.int64)
    near = np.zeros((len(prints), len(prints)), dtype=bool)
    for i in range(0, len(prints), tile):
        for j in range(i, len(prints), tile):
            if ones[j] - ones[min(i + tile, len(prints)) - 1] > radius:
                break  # later tiles have still more bits set
            hit = np.bitwise_count(sorted_prints[i:i + tile, None] ^ sorted_prints[None, j:j + tile]) <= radius
            near[i:i + tile, j:j + tile] = hit
            near[j:j + tile, i:i + tile] = hit.T
    pairs = []
    left = near.sum(axis=1) > 1
    while left.any():
        first = int(left.argmax())
        seen = np.zeros(len(prints), dtype=bool)
        reach = near[first]
        while (fresh := reach & ~seen).any():
            seen |= fresh
            reach = near[fresh].any(axis=0)
        left &= ~seen
        pairs += [(int(order[first]), int(order[k])) for k in np.flatnonzero(seen) if k != first]
    return pairs


def near_links(prints: DataFrame, radius: int = 4, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Pairs ``a``, ``b`` of ``doc_id`` connecting all distinct fingerprints within ``radius`` bits."""
    cuts = [64 * i // (radius + 2) for i in range(radius + 3)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:])]
    # Two blocks of the fingerprint, the other bits cleared, together with which two they are.
    bands = [F.struct(F.lit(i).alias("blocks"), F.col("fingerprint").bitwiseAND(
                F.lit(int(np.uint64(a | b).astype(np.int64)))).alias("bits"))
             for i, (a, b) in enumerate(combinations(masks, 2))]
    rows = prints.select("doc_id", "fingerprint", F.explode(F.array(*bands)).alias("band"))
    # Two blocks with more fingerprints than a task should compare at once is split into parts,
    # and every pair of parts meets in a group of its own.
    large = rows.groupBy("band").count().where(F.col("count") > group_rows).select(
        "band", F.ceil(F.col("count") * 2 / group_rows).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (rows.join(large, "band", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .select("doc_id", "fingerprint", "band", part.alias("part"), other.alias("other"))
             .select("doc_id", "fingerprint", F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other"))
                     .alias("group")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((3, 0), np.int64)  # the group that may go on in the next batch
        for batch in batches:
            held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            cut = int(np.searchsorted(held[2], held[2, -1])) if held.shape[1] else 0
            yield pairs(held[:, :cut])
            held = held[:, cut:]
        yield pairs(held)

    def pairs(rows: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(rows[2], prepend=np.nan, append=np.nan)) if rows.shape[1] else []
        found = []
        for lo, hi in zip(edges[:-1], edges[1:]):
            if hi - lo > 1:
                found += [(rows[0, lo + i], rows[0, lo + j])
                          for i, j in linked(rows[1, lo:hi].view(np.uint64), radius)]
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return (dealt.repartition("group").sortWithinPartitions("group").select("doc_id", "fingerprint", "group")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included. Null and empty texts have fingerprint 0 and are
    linked like any other; fewer words than a shingle form one. Repeated rows
    are returned as often as they occur. A row without ``doc_id`` gets the
    component of its fingerprint but names none. Other columns are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")))
    links = near_links(distinct.where("doc_id IS NOT NULL"), radius)
    groups = distinct.join(connected_components(links), F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the smallest ``doc_id``.

    Of several rows with that id one stays; rows without ``doc_id`` all stay.
    """
    groups = near_duplicates(docs, shingle, radius)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("__id")).distinct()
    repeated = checkpointed(groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("__id")).count()
                            .where("count > 1").select("__id"))
    if repeated.isEmpty():
        return docs.join(gone, F.col("doc_id") == F.col("__id"), "left_anti")
    once = docs.join(repeated, F.col("doc_id") == F.col("__id"), "left_semi").dropDuplicates(["doc_id"])
    return docs.join(gone.union(repeated), F.col("doc_id") == F.col("__id"), "left_anti").union(once)


def near_duplicates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return near_duplicates(read_table(spark, base_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
