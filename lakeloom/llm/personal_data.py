"""Personal data in text: exact forms first, then identifiers known by their context.

E-mail addresses, IP addresses, card and phone numbers of a recognisable form
are found directly. They also serve as seeds: the words around them are
patterns. Ordinary phrases surround a seed now and then too, so a second pass
counts how often each pattern occurs at all, and only those that seeds fill for
the most part are followed. A third pass collects what else stands in them.
Over several rounds a pattern is then trusted as far as its values are, and a
value as far as its patterns are. Tokens in trusted patterns are reported too,
although their form alone says nothing.

Patterns and values are 64-bit hashes. Tasks look patterns up in a bitmap of
bounded size; what it lets through by chance is dropped by a join.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starts and ends of digit runs only, so that long numbers stay cheap.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
TOKEN = re.compile(r"[^\x09-\x0D\x20]+")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MOST_BITS = 28


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from their @ outwards so that long texts stay cheap."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAIL_NAME:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in text.split("."))


def is_card(text: str) -> bool:
    """12 to 19 digits whose Luhn sum ends in 0."""
    number = digits(text) if len(text) < 40 else ""
    if not 12 <= len(number) <= 19:
        return False
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything whose form is enough, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if is_ip(m[0])]
        found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if is_card(m[0])]
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return sorted(found)


def token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased tokens of all texts, and where those of each text start (with a last end)."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.utf8_lower(texts)))
    tokens = lists.flatten().dictionary_encode()
    hashes = np.array([xxhash.xxh64_intdigest(t) for t in tokens.dictionary.to_pylist()], np.uint64)
    return (hashes[tokens.indices.to_numpy()] if len(tokens) else np.zeros(0, np.uint64),
            np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy())))


def pattern(left: np.ndarray, right: np.ndarray, side: int) -> np.ndarray:
    """Number of the pattern that two token hashes make: ``left right _`` for side 1, ``left _ right`` for side 2."""
    mixed = (left * MULTIPLIER + right) * MULTIPLIER + np.uint64(side)
    return (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIER


def seed_patterns(texts: pa.Array, spans: list[list[tuple[int, int, int]]]) -> list[list[dict]]:
    """For each text: the patterns around its exact spans, with the hash of what stands there."""
    found: list[list[dict]] = [[] for _ in spans]
    rows = [i for i, own in enumerate(spans) if own]
    hashes, starts = token_hashes(texts.take(pa.array(rows, pa.int64())))
    for i, low, high in zip(rows, starts.tolist(), starts[1:].tolist()):
        text = texts[i].as_py()
        places = [m.start() for m in TOKEN.finditer(text)]
        for start, kind, end in spans[i]:
            first = low + bisect.bisect_right(places, start) - 1
            after = low + bisect.bisect_left(places, end)
            value = np.uint64(xxhash.xxh64_intdigest(text[start:end].lower())).astype(np.int64)
            around = [(first - 2, first - 1, 1)] * (first - 2 >= low) + [(first - 1, after, 2)] * (first > low and after < high)
            found[i] += [{"pattern": pattern(hashes[a:a + 1], hashes[b:b + 1], side).astype(np.int64)[0], "kind": kind, "value": value}
                         for a, b, side in around]
    return found


SPAN = "struct<start: int, kind: int, end: int>"
SPAN_TYPE = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
SEED_TYPE = pa.struct([("pattern", pa.int64()), ("kind", pa.int32()), ("value", pa.int64())])


def exact_finds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Exact spans and seeds of ``row``, ``doc_id`` and ``text``."""
    for batch in batches:
        spans = [exact_spans(text.as_py()) for text in batch["text"]]
        listed = [[{"start": a, "kind": k, "end": b} for a, k, b in own] for own in spans]
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(listed, pa.list_(SPAN_TYPE)),
             pa.array(seed_patterns(batch["text"], spans), pa.list_(SEED_TYPE))], names=["row", "doc_id", "spans", "seeds"])


def bitmap(patterns: DataFrame) -> np.ndarray:
    """A bit for each value of the leading bits of ``pattern``: at least 16 per pattern, at most 32 MB."""
    width = min(MOST_BITS, max(18, (16 * patterns.count()).bit_length()))
    place = F.shiftrightunsigned("pattern", 64 - width) + 1
    parts = patterns.groupBy(F.call_function("bitmap_bucket_number", place).alias("bucket")).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", place)).alias("bits")).collect()
    bits = np.zeros((1 << width) // 32768 * 4096, np.uint8)
    for part in parts:
        bits[(part.bucket - 1) * 4096:part.bucket * 4096] = np.frombuffer(part.bits, np.uint8)
    return bits


def occurrences(texts: pa.Array, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where patterns in ``bits`` occur: the place of the text, the token's place in it, and the pattern."""
    hashes, starts = token_hashes(texts)
    token = np.arange(len(hashes))
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    own = token - starts[text]
    shift, found = np.uint64(64 - (8 * len(bits)).bit_length() + 1), []
    for side, before, after in ((1, 2, 0), (2, 1, 1)):
        at = token[(own >= before) & (token + after < starts[text + 1])]
        made = pattern(hashes[at - before], hashes[at - 1 if side == 1 else at + 1], side)
        place = made >> shift
        hit = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        found.append((text[at[hit]], own[at[hit]], made[hit].view(np.int64)))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def pattern_counts(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """``pattern`` and ``mentions``: how often each of ``patterns`` occurs, whatever stands in it."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(patterns))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = np.unique(occurrences(batch["text"], shared.value)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], names=["pattern", "mentions"])

    return texts.mapInArrow(count, "pattern bigint, mentions bigint").groupBy("pattern").agg(
        F.sum("mentions").alias("mentions")).join(patterns, "pattern", "left_semi")


def other_mentions(texts: DataFrame, patterns: DataFrame) -> DataFrame:
    """Tokens in one of ``patterns`` that no exact span touches: ``row``, ``start``, ``end``, ``value``, ``pattern``."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap(patterns))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            rows, tokens, patterns = occurrences(batch["text"], shared.value)
            order = np.argsort(rows, kind="stable")
            edges = np.flatnonzero(np.diff(rows[order], prepend=-1, append=-1))
            for group in (order[a:b] for a, b in zip(edges, edges[1:])):
                row, text = batch["row"][rows[group[0]]].as_py(), batch["text"][rows[group[0]]].as_py()
                places = [m.span() for m in TOKEN.finditer(text)]
                taken = {at for a, _, b in exact_spans(text) for at in range(
                    bisect.bisect_right(places, (a, len(text))) - 1, bisect.bisect_left(places, (b,)))}
                for at, made in zip(tokens[group].tolist(), patterns[group].tolist()):
                    start, end = places[at]
                    if at not in taken:
                        value = np.uint64(xxhash.xxh64_intdigest(text[start:end].lower())).astype(np.int64)
                        found.append((row, start, end, value, made))
            columns = [*zip(*found)] or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             names=["row", "start", "end", "value", "pattern"])

    return texts.mapInArrow(find, "row bigint, start int, end int, value bigint, pattern bigint").join(
        patterns, "pattern", "left_semi")


def trusted_patterns(links: DataFrame, rounds: int = 3, trust: float = 0.8) -> DataFrame:
    """``pattern``, ``kind`` and ``trust`` of the patterns in ``links`` that deserve ``trust``.

    ``links`` has ``pattern``, ``value`` and ``kind`` (null for values of
    unknown form), each once. A pattern's trust for a kind is the mean belief
    in its values, with one value more that is wrong: few values prove little.
    Seeds keep full belief in their kind; another value is believed as far as
    the most trusted pattern around it, less a part of ``1 - trust`` per round.
    """
    links = checkpointed(links)
    unknown = links.where("kind IS NULL").select("pattern", "value")
    seeds = checkpointed(links.groupBy("pattern").agg(F.count_distinct("value").alias("values")).join(
        links.where("kind IS NOT NULL").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")), "pattern"))
    patterns = seeds.withColumn("trust", F.col("seeds") / (F.col("values") + 1))
    for _ in range(rounds):
        beliefs = unknown.join(patterns, "pattern").groupBy("value", "kind").agg((F.max("trust") * trust).alias("belief"))
        gained = unknown.join(beliefs, "value").groupBy("pattern", "kind").agg(F.sum("belief").alias("gained"))
        patterns = checkpointed(seeds.join(gained, ["pattern", "kind"], "left").withColumn(
            "trust", (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("values") + 1)).drop("gained"))
    return patterns.where(F.col("trust") >= trust).select("pattern", "kind", "trust")


def find_personal_data(docs: DataFrame, least_share: float = 0.5, **options) -> DataFrame:
    """``doc_id``, ``exact`` and ``spans`` of every row of ``docs`` (``doc_id``, ``text``).

    Both are arrays of ``start``, ``kind`` (place in ``KINDS``) and ``end`` in
    code points, end exclusive, in order. ``spans`` holds the exact ones and
    those found by context. Patterns are followed if at least ``least_share``
    of their mentions are exact finds, of two different values or more. So
    other mentions never outnumber the exact ones, however large ``docs`` is.
    Null texts count as empty; repeated rows are returned as often as they
    occur; other columns are ignored.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint"),
                        F.coalesce("text", F.lit("")).alias("text"))
    scanned = checkpointed(texts.mapInArrow(
        exact_finds, f"row bigint, doc_id bigint, spans array<{SPAN}>, seeds array<struct<pattern: bigint, kind: int, value: bigint>>"))
    seeds = checkpointed(scanned.select(F.inline("seeds")).groupBy("pattern", "kind", "value").agg(F.count("*").alias("n")))
    around = checkpointed(seeds.groupBy("pattern").agg(F.sum("n").alias("n"), F.count_distinct("value").alias("values")).where("values > 1"))
    filled = around.join(pattern_counts(texts, around.select("pattern")), "pattern").where(
        F.col("n") >= least_share * F.greatest("n", "mentions"))
    followed = checkpointed(filled.select("pattern"))
    others = checkpointed(other_mentions(texts, followed))
    links = seeds.join(followed, "pattern", "left_semi").select("pattern", "value", "kind").union(
        others.select("pattern", "value", F.lit(None).cast("int")).distinct())
    found = (others.join(trusted_patterns(links, **options), "pattern").groupBy("row", "start", "end")
             .agg(F.max_by("kind", F.struct("trust", "kind")).alias("kind"))
             .groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("found")))  # spans of one text
    return scanned.join(found, "row", "left").select(
        "doc_id", F.col("spans").alias("exact"),
        F.array_sort(F.concat("spans", F.coalesce("found", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


def personal_data_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how often each kind of personal data occurs, and where."""
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: str):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: int):
        return F.size(F.filter("exact", lambda s: s["kind"] == kind)).cast("bigint")

    counts = [number(kind).alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return find_personal_data(read_table(spark, base_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed("exact"), 256).alias("base_sha256"), listed("spans").alias("spans"))
