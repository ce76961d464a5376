"""Spelling variants: words one letter apart, and the usual form of each.

Two words that differ in one letter have the same beginning or the same end up
to the middle, so only words sharing one of these meet, in blocks of one length
and the next. Within a block, the product of the matrices of letter counts
gives the squared distance of every two words: one edit changes it by two at
most. The few pairs that remain are compared letter by letter. Large blocks are
split over several tasks; no pair is dropped, and none is found twice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import checkpointed

# Latin-1 letters from A-Z to lower case, everything else to a blank.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
TILE = 256
BLOCK_ROWS = 4096
COUNTED_WORDS = 400_000
COMPARED_LETTERS = 4 << 20


def words(text: str | None) -> list[bytes]:
    """Runs of the letters A-Z, a-z and U+00C0 to U+00FF in Latin-1, with A-Z lower-cased."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def word_counts(docs: DataFrame, least_length: int, least_uses: int) -> DataFrame:
    """``word`` and ``n`` of the words in ``text``."""
    def rows(counts: Counter) -> pa.RecordBatch:
        kept = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= least_length]
        return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                                          names=["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words(text.as_py()))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return docs.select("text").mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(
        F.col("n") >= least_uses)


def blocks(counts: DataFrame, least_length: int, block_rows: int) -> DataFrame:
    """``counts`` once per block: words of ``length`` and one letter more that share ``affix``.

    A block with more than ``block_rows`` words is dealt into parts; each two
    parts ``low`` and ``high`` meet in a block of their own.
    """
    half = F.floor(F.col("length") / 2).cast("int")
    start = F.concat(F.substring("word", F.lit(1), half), F.lit("*"))
    end = F.concat(F.lit("*"), F.right("word", F.col("length") - half))
    rows = (counts.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length"))
            .where(F.col("length") >= least_length).select("word", "n", "length", F.explode(F.array(start, end)).alias("affix")))
    sizes = rows.groupBy("length", "affix").count().where("count > 1").select(
        "length", "affix", F.ceil(F.col("count") * 2 / block_rows).alias("parts"))
    sizes = sizes.withColumn("parts", F.when(F.col("parts") > 2, F.col("parts")).otherwise(1))
    return (rows.join(sizes, ["length", "affix"])
            .withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
            .select("word", "n", "length", "affix", "part", F.least("part", "other").alias("low"),
                    F.greatest("part", "other").alias("high")))


class Words:
    """Rows of sorted blocks with what comparing them takes."""

    def __init__(self, rows: pa.RecordBatch):
        self.word = np.array([w.encode("latin-1") for w in rows["word"].to_pylist()], object)
        self.n, self.length, self.part = (rows[c].to_numpy() for c in ("n", "length", "part"))
        affix = rows["affix"].dictionary_encode()
        self.start = np.array([a.as_py().endswith("*") for a in affix.dictionary])[affix.indices.to_numpy()]
        keys = np.stack([self.length, affix.indices.to_numpy(), rows["low"].to_numpy(), rows["high"].to_numpy()])
        self.block = np.cumsum((np.diff(keys, axis=1, prepend=-1) != 0).any(axis=0))
        self.split = keys[2] != keys[3]
        self.size = np.fromiter(map(len, self.word), np.int64, len(self.word))
        self.letters = np.frombuffer(b"".join(self.word), np.uint8)
        self.first = np.cumsum(self.size) - self.size
        used, letter = np.unique(self.letters, return_inverse=True)
        row = np.repeat(np.arange(len(self.word)), self.size)
        self.count = np.bincount(row * len(used) + letter, minlength=len(self.word) * len(used)).reshape(-1, len(used)).astype(np.float32)
        self.square = (self.count ** 2).sum(axis=1)

    def close(self, a: slice, b: slice) -> tuple[np.ndarray, np.ndarray]:
        """Rows of two tiles whose letter counts allow for one edit."""
        distance = self.square[a, None] + self.square[b] - 2 * (self.count[a] @ self.count[b].T)
        near = (distance <= 2) & (self.block[a, None] == self.block[b])
        i, j = np.nonzero(near)
        i, j = i + a.start, j + b.start
        longer = (self.size[i] > self.length[i]) & (self.size[j] > self.length[j])  # these meet in the next block
        kept = (i < j) & ~longer & (~self.split[i] | (self.part[i] != self.part[j]))
        return i[kept], j[kept]

    def common(self, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many letters each pair shares at its start and at its end."""
        size = np.minimum(self.size[i], self.size[j])
        first = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(first, size)
        shared = []
        for a, b in ((self.first[i], self.first[j]), (self.first[i] + self.size[i] - size, self.first[j] + self.size[j] - size)):
            differs = self.letters[np.repeat(a, size) + at] != self.letters[np.repeat(b, size) + at]
            shared.append(np.where(differs, at if not shared else np.repeat(size, size) - 1 - at, np.repeat(size, size)))
        return np.minimum.reduceat(shared[0], first), np.minimum.reduceat(shared[1], first)

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows of words that are one edit apart."""
        for at in range(0, len(self.word), TILE):
            for to in range(at, len(self.word), TILE):
                if self.block[to] > self.block[min(at + TILE, len(self.word)) - 1]:
                    break  # the blocks of the first tile have ended
                i, j = self.close(slice(at, at + TILE), slice(to, to + TILE))
                step = max(1, COMPARED_LETTERS // int(self.size[i].max(initial=1)))
                for k in range(0, len(i), step):
                    a, b = i[k:k + step], j[k:k + step]
                    start, end = self.common(a, b)
                    # Pairs that also share their start are left to the block of that start.
                    one = (start + end >= np.maximum(self.size[a], self.size[b]) - 1) & (self.start[a] | (start < self.length[a] // 2))
                    yield a[one], b[one]

    def nearest(self) -> pa.RecordBatch:
        """Per word: how many others are near, and the most frequent of them."""
        found = [*self.pairs()]
        i = np.concatenate([p for a, b in found for p in (a, b)] or [np.zeros(0, int)])
        j = np.concatenate([p for a, b in found for p in (b, a)] or [np.zeros(0, int)])
        place = np.empty(len(self.word), int)
        place[np.argsort(self.word, kind="stable")] = np.arange(len(self.word))
        order = np.lexsort((place[j], -self.n[j], i))
        i, j = i[order], j[order]
        first = np.flatnonzero(np.diff(i, prepend=-1))
        text = lambda rows: pa.array([w.decode("latin-1") for w in self.word[rows]], pa.string())
        return pa.RecordBatch.from_arrays(
            [text(i[first]), pa.array(np.diff(first, append=len(i))), text(j[first]), pa.array(self.n[j[first]])],
            names=["word", "n_near", "form", "form_n"])


def near_words(counts: DataFrame, least_length: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``word``, ``n_near``, and ``form`` and ``form_n`` of the most frequent near word; words without one are left out."""
    key = ["length", "affix", "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the block that may go on in the next batch
        for batch in batches:
            last = [batch[c][len(batch) - 1] for c in key]
            cut = len(batch)
            while cut and [batch[c][cut - 1] for c in key] == last:
                cut -= 1
            if cut:
                yield Words(pa.concat_batches([*held, batch.slice(0, cut)])).nearest()
                held = []
            held.append(batch.slice(cut))
        if held:
            yield Words(pa.concat_batches(held)).nearest()

    found = blocks(counts, least_length, block_rows).repartition(*key).sortWithinPartitions(*key).mapInArrow(
        compare, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` (the last of its forms) of every word in ``forms``.

    Each round doubles the steps taken. A form is more frequent than its word,
    so there are no circles.
    """
    roots = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = checkpointed(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, least_length: int = 5, least_uses: int = 3, ratio: float = 2) -> DataFrame:
    """Words of ``docs`` (``text``) with their usual form: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words have at least ``least_length`` letters and ``least_uses`` uses, ``n``.
    ``n_near`` counts the words with one letter more, less or replaced. The most
    frequent of them, of equals the first in code-point order, is the ``form``
    if it has ``ratio`` times the uses of the word; ``root`` is what following
    the forms leads to. Null texts hold no words; repeated rows count each time;
    other columns are ignored.
    """
    counts = checkpointed(word_counts(docs, least_length, least_uses))
    usual = F.col("form_n") >= ratio * F.col("n")
    near = checkpointed(counts.join(near_words(counts, least_length), "word", "left").select(
        "word", F.when(usual, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form_n")).alias("form_n")))
    return near.join(follow(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
