"""Finding benchmark passages in training text with an FM-index per shard.

A phrase is a window of consecutive benchmark words. Each task takes its texts
in shards of some million words, numbers the words by the benchmark's
vocabulary and builds an FM-index over them: suffix order, Burrows-Wheeler
transform, a wavelet matrix for rank queries, and sampled suffix positions.
All phrases are searched backwards at once; the places found give the spans to
remove. Stretches of known words too short for any phrase cannot hold one and
are left out of the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.tables import read_table

WINDOW_WORDS = 13
SHARD_WORDS = 2_000_000
BLOCK_CHARS = 64 << 20
SAMPLE_EVERY = 8

# Bytes that end a word become a space; A-Z become a-z. Bytes over 127 belong to words.
FOLD = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
             for b in range(256))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


class WaveletMatrix:
    """Rank queries over a sequence of small numbers, one bit level at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(symbols) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class FMIndex:
    """Full-text index over numbers; 0 separates stretches and is never searched."""

    def __init__(self, text: np.ndarray, alphabet: int):
        text = np.append(text, 0).astype(np.int64)
        order = _suffix_order(text)
        self.shifted = text[order - 1]
        self.wavelet = WaveletMatrix(self.shifted, max(1, int(alphabet).bit_length()))
        self.first = np.searchsorted(text[order], np.arange(alphabet + 2))
        # Stretch starts are sampled too, so a walk never crosses a separator.
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.shifted == 0)
        self.before = np.concatenate([[0], np.cumsum(self.sampled)])
        self.samples = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges ``[low, high)`` of ``phrases``: one a row, padded on the left with 0."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.shifted), np.int64)
        for symbol in phrases.T[::-1]:
            go = np.flatnonzero((symbol > 0) & (low < high))
            low[go] = self.first[symbol[go]] + self.wavelet.rank(symbol[go], low[go])
            high[go] = self.first[symbol[go]] + self.wavelet.rank(symbol[go], high[go])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        at, steps, out = rows.copy(), np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        open_ = np.arange(len(rows))
        while len(open_):
            hit = self.sampled[at[open_]]
            done = open_[hit]
            out[done] = self.samples[self.before[at[done]]] + steps[done]
            open_ = open_[~hit]
            symbol = self.shifted[at[open_]]
            at[open_] = self.first[symbol] + self.wavelet.rank(symbol, at[open_])
            steps[open_] += 1
        return out


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length until all differ.

    The text ends with the only suffix that is a lone 0.
    """
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64) + 1
    rank[-1] = 0
    step = 1
    while True:
        key = rank * (len(text) + 2)
        key[:-step] += rank[step:] + 1
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        rank[order] = fresh
        if fresh[-1] == len(text) - 1:
            return order
        step *= 2


class Phrases:
    """The windows of a block of benchmark items, ready to be sent to the tasks."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.words: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            numbers = [self.words.setdefault(w, len(self.words) + 1) for w in split_words(text)]
            for i in range(max(1, len(numbers) - window + 1) if numbers else 0):
                owners.setdefault(tuple(numbers[i:i + window]), set()).add(item_id)
        self.items = [sorted(ids) for ids in owners.values()]
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.table = np.zeros((len(owners), window), np.int64)
        for row, phrase in enumerate(owners):
            self.table[row, window - len(phrase):] = phrase

    def find(self, docs: list[list[int]]) -> dict[int, tuple[np.ndarray, set[str]]]:
        """Per index of a document with a phrase: which words are covered, and the items' ids."""
        if not docs or not len(self.table):
            return {}
        sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        text = np.zeros(int(sizes.sum()) + len(docs), np.int64)  # a 0 after each document
        starts = np.concatenate([[0], np.cumsum(sizes + 1)])
        for at, numbers in zip(starts.tolist(), docs):
            text[at:at + len(numbers)] = numbers
        edges = np.flatnonzero(np.diff((text > 0).astype(np.int8), prepend=0, append=0))
        low, high = edges[::2], edges[1::2]
        long = high - low >= self.lengths.min()
        low, high = low[long], high[long]
        if not len(low):
            return {}
        spans = high - low + 1  # with the 0 that ends the stretch
        offset = np.concatenate([[0], np.cumsum(spans)])
        places = np.arange(offset[-1]) + np.repeat(low - offset[:-1], spans)
        index = FMIndex(text[places], len(self.words))
        first, last = index.search(self.table)
        count = last - first
        phrase = np.repeat(np.arange(len(count)), np.maximum(count, 0))
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(np.maximum(count, 0)) - np.maximum(count, 0),
                                                  np.maximum(count, 0)) + first[phrase]
        at = places[index.locate(rows)]
        doc = np.searchsorted(starts, at, side="right") - 1
        found: dict[int, tuple[np.ndarray, set[str]]] = {}
        for d, begin, p in zip(doc.tolist(), (at - starts[doc]).tolist(), phrase.tolist()):
            covered, ids = found.setdefault(d, (np.zeros(len(docs[d]), bool), set()))
            covered[begin:begin + int(self.lengths[p])] = True
            ids.update(self.items[p])
        return found


def _blocks(items: DataFrame, chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of bounded size, one at least, read a partition at a time."""
    block, size, first = [], 0, True
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item_id or "", text or ""))
        size += len(text or "")
        if size >= chars:
            yield block
            block, size, first = [], 0, False
    if block or first:
        yield block


HITS = "n_words bigint, hits array<struct<start: int, end: int>>, items array<string>"


def mark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, block_chars: int = BLOCK_CHARS,
                  shard_words: int = SHARD_WORDS) -> DataFrame:
    """``docs`` with a column ``passages``: its word count, word spans found in ``items``, and their ids.

    A window is ``window`` consecutive words of an item (``item_id``, ``text``),
    or all of a shorter one. Spans are merged, counted in words, end exclusive.
    The benchmark is sent to the tasks in blocks of ``block_chars`` characters;
    each further block is one more pass over the texts and adds to the spans.
    Null texts and items have no words. All columns and repeated rows stay; an
    existing column ``passages`` is replaced.
    """
    plain = docs.drop("passages")
    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in plain.schema)
    text_at = plain.columns.index("text")
    out = plain.withColumn("passages", F.lit(None).cast(f"struct<{_fields(HITS)}>"))
    for block in _blocks(items, block_chars):
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases(block, window))
        out = out.mapInArrow(_marker(phrases, text_at, shard_words), f"{schema}, passages struct<{_fields(HITS)}>")
    return out


def _fields(columns: str) -> str:
    return columns.replace("n_words ", "n_words: ").replace("hits ", "hits: ").replace("items ", "items: ")


def _marker(phrases, text_at: int, shard_words: int):
    kind = pa.struct([("n_words", pa.int64()),
                      ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                      ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = phrases.value.words.get
        for batch in batches:
            earlier, texts = batch.column(batch.num_columns - 1), batch.column(text_at)
            start, docs, words = 0, [], 0
            for i, text in enumerate(texts):
                docs.append([number(w, 0) for w in split_words(text.as_py())])
                words += len(docs[-1])
                if words >= shard_words or i + 1 == len(texts):
                    marks = _marks(phrases.value.find(docs), docs, earlier.slice(start, len(docs)))
                    part = batch.slice(start, len(docs))
                    yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(marks, kind)],
                                                     names=batch.schema.names)
                    start, docs, words = i + 1, [], 0

    return run


def _marks(found: dict, docs: list, earlier: pa.Array) -> list[dict]:
    marks = []
    for i, numbers in enumerate(docs):
        covered, ids = found.get(i, (None, set()))
        old = earlier[i].as_py()
        if old and old["items"]:
            covered = np.zeros(len(numbers), bool) if covered is None else covered
            for span in old["hits"]:
                covered[span["start"]:span["end"]] = True
            ids = ids | set(old["items"])
        edges = [] if covered is None else np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).tolist()
        marks.append({"n_words": len(numbers), "items": sorted(ids),
                      "hits": [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])]})
    return marks


def hit_words(passages: Column) -> Column:
    """Number of words inside the spans of a ``passages`` column."""
    return F.aggregate(passages["hits"], F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(passages: Column) -> Column:
    """Whether benchmark passages make up at least one twentieth of the words."""
    hits = hit_words(passages)
    return (hits > 0) & (20 * hits >= passages["n_words"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows that benchmark passages make up to a twentieth or more."""
    marked = mark_passages(docs, items, **options)
    return marked.where(~is_contaminated(F.col("passages"))).select(*docs.columns)


def benchmark_passages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the benchmark items found."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    passages = F.col("passages")
    return mark_passages(docs, read_table(spark, base_dir, "benchmark")).select(
        "doc_id", passages["n_words"].alias("n_words"), hit_words(passages).alias("n_hit"),
        F.size(passages["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(passages["items"], ","), 256).alias("items_sha256"),
        is_contaminated(passages).alias("contaminated"), passages["hits"].alias("hits"))
