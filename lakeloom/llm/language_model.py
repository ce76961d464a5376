"""Scoring text by context-tree weighting over bytes.

Each byte is coded as eight binary decisions. A decision's probability mixes
the Krichevsky-Trofimov estimates of all contexts from no byte up to ``DEPTH``
preceding ones; how much each depth counts follows from how well it would have
coded the training text. The tree is built from the deepest level upwards and
turned into probabilities on the way down: contexts that share their nearest
bytes within a task, the levels above them by grouping and joining.

Texts are taken in blocks of some tens of megabytes. A block asks the model
only for the byte sequences and words that it holds, so no task needs the whole
model, however large it grows. What a block asks travels as one compressed row
per bucket of contexts or words, not as a row per sequence; so do the answers.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

DEPTH = 6
SPLIT = 3  # nearest context bytes by which the tree is dealt out to tasks
BLOCK_BYTES = 32 << 20
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 256
LEAST_BUCKETS = 64
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
END = -1  # key of the token that ends each document, written as the empty word

PARCEL = "block bigint, bucket bigint, size bigint, keys binary, counts binary"


def folded(text: bytes | None) -> bytes:
    return (text or b"").translate(LOWER)


def word_key(word: bytes) -> int:
    """Number by which a word is dealt to a bucket: a negative 63-bit hash."""
    return -2 - (xxhash.xxh64_intdigest(word) >> 2) if word else END


def context_bucket(context, buckets: int):
    """Bucket of the ``SPLIT`` nearest context bytes."""
    return context * 2654435761 % 4294967291 % buckets


def sequences(texts: list[bytes]) -> np.ndarray:
    """Every coded byte of ``texts`` with the ``DEPTH`` bytes before it, as one number each.

    The coded byte is the lowest, the nearest one before it the highest, so
    sequences in order have their common contexts together. A zero byte ends
    each text; before its first byte stand zeros.
    """
    pad = bytes(DEPTH)
    data = np.frombuffer(pad + pad.join(texts) + pad, np.uint8)
    codes = np.zeros((len(data) - DEPTH, 8), np.uint8)
    codes[:, 0] = data[DEPTH:]
    for back in range(1, DEPTH + 1):
        codes[:, DEPTH + 1 - back] = data[DEPTH - back:-back]
    keep = np.ones(len(codes), bool)
    ends = np.cumsum([len(t) + DEPTH for t in texts])
    for back in range(1, DEPTH):
        keep[ends - back] = False
    return codes.view("<i8").ravel()[keep]


def merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in order, and the sum of each one's counts. No part may hold a code twice."""
    together = np.sort(np.concatenate(codes))
    together = together[np.append(True, together[1:] != together[:-1])]
    sums = np.zeros(len(together), np.int64)
    for part, count in zip(codes, counts):
        sums[np.searchsorted(together, part)] += count
    return together, sums


def packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte: all lowest bytes, then the next ones."""
    return pa.Codec("zstd", 3).compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), asbytes=True)


def unpacked(data: pa.Scalar, size: int, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.Codec("zstd").decompress(data.as_buffer(), size * width), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def packed_words(words: list[bytes]) -> tuple[int, bytes]:
    """Number of bytes and compressed text of words, which hold no spaces."""
    text = b"".join(word + b" " for word in words)
    return len(text), packed(np.frombuffer(text, np.uint8))


def unpacked_words(data: pa.Scalar, size: int) -> list[bytes]:
    return unpacked(data, size, "u1").tobytes().split(b" ")[:-1]


class Block:
    """Texts of one block, packed slice by slice, and how often their words and sequences occur in training texts."""

    def __init__(self):
        self.words: Counter[bytes] = Counter()
        self.codes, self.counts = [], []
        self.texts: list[tuple[int | None, bool, bytes]] = []
        self.size = self.waiting = 0

    def add(self, doc_id: int | None, held_out: bool, text: bytes) -> None:
        words = [*text.split(), b""]
        self.words.update(dict.fromkeys(words, 0) if held_out else words)
        self.texts.append((doc_id, held_out, text))
        self.waiting += len(text) + 1

    def pack_texts(self) -> bytes:
        """The texts that wait, as one compressed table; their sequences are counted."""
        for held_out in (False, True):
            if texts := [text for _, held, text in self.texts if held == held_out]:
                codes = np.sort(sequences(texts))
                first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
                self.codes.append(codes[first])
                self.counts.append(np.diff(np.append(first, len(codes))) * (not held_out))
        if sum(map(len, self.codes[1:])) > len(self.codes[0]) // 2 + SLICE_BYTES // 4:  # bounds what is held
            self.codes, self.counts = ([x] for x in merged(self.codes, self.counts))
        ids, held, texts = zip(*self.texts)
        table = pa.table([pa.array(ids, pa.int64()), pa.array(held), pa.array(texts, pa.large_binary())],
                         names=["doc_id", "held_out", "text"])
        self.size, self.waiting, self.texts = self.size + self.waiting, 0, []
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
            out.write_table(table)
        return sink.getvalue().to_pybytes()

    def parcels(self, buckets: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """``bucket``, ``size``, ``keys`` and ``counts`` of all that the block holds; words have negative buckets."""
        codes, counts = merged(self.codes, self.counts)
        bucket = context_bucket(codes >> 8 * (DEPTH + 1 - SPLIT), buckets)
        order = np.argsort(bucket, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1):
            yield int(bucket[part[0]]), len(part), packed(codes[part]), packed(counts[part])
        dealt = defaultdict(list)
        for word in self.words:
            dealt[-1 - word_key(word) % buckets].append(word)
        for at, words in dealt.items():
            words.sort()
            yield at, *packed_words(words), packed(np.fromiter(map(self.words.__getitem__, words), np.int64, len(words)))


def deal_texts(buckets: int, block_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes blocks of a task's texts: rows with packed ``texts``, then what the block asks of each bucket."""
    schema = pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()),
                        ("counts", pa.binary()), ("texts", pa.binary())])

    def row(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    def finished(number: int, block: Block) -> Iterator[pa.RecordBatch]:
        if block.texts:
            yield row(number, None, None, None, None, block.pack_texts())
        if block.size:
            yield from (row(number, *parcel, None) for parcel in block.parcels(buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block = 0, Block()
        for batch in batches:
            number = number or batch.column(0)[0].as_py() << 32
            for doc_id, held_out, text in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                block.add(doc_id, held_out, folded(text.as_py()))
                if block.waiting >= SLICE_BYTES or len(block.texts) == SLICE_TEXTS:
                    yield row(number, None, None, None, None, block.pack_texts())
                if block.size + block.waiting >= block_bytes:
                    yield from finished(number, block)
                    number, block = number + 1, Block()
        yield from finished(number, block)
    return run


def _log_gamma(x, log):
    """Natural logarithm of the gamma function for x >= 0.5, by Stirling's series from x + 6 on."""
    far = x + 6
    near = x
    for i in range(1, 6):
        near = near * (x + i)
    return (far - 0.5) * log(far) - far + 0.9189385332046727 + 1 / (12 * far) - 1 / (360 * far * far * far) - log(near)


def log_kt(zeros, ones, log=np.log):
    """Log of the Krichevsky-Trofimov probability of a sequence with so many zeros and ones.

    Takes arrays, or columns with ``log=F.log``.
    """
    return (_log_gamma(zeros + 0.5, log) + _log_gamma(ones + 0.5, log) - _log_gamma(zeros + ones + 1.0, log)
            - float(np.log(np.pi)))


class Subtree:
    """The deep levels of the tree for byte sequences that share their nearest context bytes.

    ``codes`` are different and in order. A place is a context and a decision
    in one number, the decision in the lowest byte. ``parents`` leads from each
    level to the one above it; the first entry leads from the eight decisions
    of every sequence to the deepest level.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.bits = codes >> 7 - np.arange(8)[:, None] & 1
        ones = counts * self.bits
        self.zeros, self.ones = (counts - ones).ravel(), ones.ravel()
        self.parents, self.shares, self.estimates = [], [], []
        for depth in range(DEPTH, SPLIT - 1, -1):
            if depth == DEPTH:
                places, first, up = self.decisions(codes)
            else:  # without the farthest byte
                codes, shorter = np.unique(codes >> 16 << 8 | codes & 255, return_inverse=True)
                below = first
                places, first, up = self.decisions(codes)
                up = up.reshape(8, -1)[:, shorter].ravel()[below]
            self.places = places[first]
            self.zeros, self.ones = np.bincount(up, self.zeros), np.bincount(up, self.ones)
            self.own = log_kt(self.zeros, self.ones)
            if depth == DEPTH:
                share, mixed = np.ones(len(self.own)), self.own
            else:
                self.inner = np.bincount(up, mixed)
                either = np.logaddexp(self.own, self.inner)
                share, mixed = np.exp(self.own - either), either - np.log(2)
            self.parents.append(up)
            self.shares.append(share)
            self.estimates.append((self.ones + 0.5) / (self.zeros + self.ones + 1))

    @staticmethod
    def decisions(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of the first decisions of all codes, then of the second ones; which are new; and the new ones' numbers."""
        step, last = np.arange(8)[:, None], codes & 255
        places = (codes - last | 1 << step | last >> 8 - step).ravel()
        first = np.append(True, places[1:] != places[:-1])
        return places, first, np.cumsum(first) - 1

    def costs(self, gathered: np.ndarray, rest: np.ndarray) -> np.ndarray:
        """Log10 probability per sequence, from what the top level's places have gathered and left."""
        for up, share, estimate in zip(self.parents[:0:-1], self.shares[-2::-1], self.estimates[-2::-1]):
            gathered, rest = gathered[up] + rest[up] * share * estimate, rest[up] * (1 - share)
        one = gathered[self.parents[0]].reshape(8, -1)
        return np.log10(np.where(self.bits == 1, one, 1 - one)).sum(axis=0)


def whole_groups(codes: np.ndarray, rows: int = 100_000) -> Iterator[slice]:
    """Cuts codes in order into pieces of about ``rows`` that part no group of nearest context bytes."""
    start, low = 0, 8 * (DEPTH + 1 - SPLIT)
    while start < len(codes):
        last = codes[min(start + rows, len(codes)) - 1]
        stop = int(np.searchsorted(codes, (last >> low) + 1 << low))
        yield slice(start, stop)
        start = stop


def bucket_codes(parcels: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return [(unpacked(keys, size, "i8"), unpacked(counts, size, "i8"))
            for size, keys, counts in zip(parcels["size"].to_pylist(), parcels["keys"], parcels["counts"])]


def weigh_contexts(parcels: pa.Table) -> pa.Table:
    """Counts and log probabilities at depth ``SPLIT`` for the contexts of one bucket."""
    codes, counts = merged(*zip(*bucket_codes(parcels)))
    trees = [Subtree(codes[part], counts[part]) for part in whole_groups(codes)]
    columns = [np.concatenate(c) for c in zip(*((t.places >> 8, t.places & 255, t.zeros, t.ones, t.own, t.inner) for t in trees))]
    return pa.table([pa.array(np.full(len(columns[0]), parcels["bucket"][0].as_py())), *map(pa.array, columns)],
                    names=["bucket", "context", "node", "zeros", "ones", "own", "inner"])


def price_sequences(parcels: pa.Table, above: pa.Table) -> pa.Table:
    """Answers each block of one bucket: the log10 probability of every sequence that it asks for."""
    asked = bucket_codes(parcels)
    codes, counts = merged(*zip(*asked))
    places = above["context"].to_numpy() << 8 | above["node"].to_numpy()
    order = np.argsort(places)
    places, gathered, rest = places[order], above["sum"].to_numpy()[order], above["rest"].to_numpy()[order]
    values = np.empty(len(codes))
    for part in whole_groups(codes):
        tree = Subtree(codes[part], counts[part])
        at = np.searchsorted(places, tree.places)
        values[part] = tree.costs(gathered[at], rest[at])
    answers = [packed(values[np.searchsorted(codes, own)]) for own, _ in asked]
    return parcels.select(["block", "bucket", "size", "keys"]).append_column("counts", pa.array(answers, pa.binary()))


def count_words(parcels: pa.Table) -> pa.Table:
    """Answers each block of one bucket: how often its words occur in all training texts.

    The first row also has the bucket's ``tokens`` and ``distinct`` words in training.
    """
    total: Counter[bytes] = Counter()
    asked = [unpacked_words(keys, size) for keys, size in zip(parcels["keys"], parcels["size"].to_pylist())]
    for words, counts in zip(asked, parcels["counts"]):
        for word, count in zip(words, unpacked(counts, len(words), "i8").tolist()):
            total[word] += count
    answers = [packed(np.fromiter(map(total.__getitem__, words), np.int64, len(words))) for words in asked]
    none = [0] * (len(asked) - 1)
    return (parcels.select(["block", "bucket", "size", "keys"]).append_column("counts", pa.array(answers, pa.binary()))
            .append_column("tokens", pa.array([sum(total.values()), *none], pa.int64()))
            .append_column("distinct", pa.array([sum(n > 0 for n in total.values()), *none], pa.int64())))


def weighted_costs(asked: DataFrame) -> DataFrame:
    """Answers to rows of packed byte sequences: ``counts`` holds log10 probabilities of the last byte after the others.

    Contexts that share their nearest ``SPLIT`` bytes are weighed together in
    a task; how many there can be is bounded by the depth, not by the input.
    The few levels above them are grouped and joined.
    """
    own = log_kt(F.col("zeros"), F.col("ones"), F.log)
    levels = [checkpointed(asked.groupBy("bucket").applyInArrow(
        weigh_contexts, "bucket bigint, context bigint, node bigint, zeros double, ones double, own double, inner double"))]
    mixed = F.greatest("own", "inner") + F.log1p(F.exp(-F.abs(F.col("own") - F.col("inner")))) - float(np.log(2.0))
    for _ in range(SPLIT):
        levels.append(checkpointed(
            levels[-1].groupBy(F.shiftright("context", 8).alias("context"), "node")
            .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum(mixed).alias("inner"))
            .withColumn("own", own)))
    # From the root down: the probability gathered so far, and the weight left for longer contexts.
    share = 1 / (1 + F.exp(F.col("inner") - F.col("own")))
    estimate = (F.col("ones") + 0.5) / (F.col("zeros") + F.col("ones") + 1.0)
    down = levels[-1].select("context", "node", (share * estimate).alias("sum"), (1 - share).alias("rest"))
    for level in levels[-2::-1]:
        up = down.select(F.col("context").alias("shorter"), "node", "sum", "rest")
        down = (level.withColumn("shorter", F.shiftright("context", 8)).join(up, ["shorter", "node"])
                .select(*[c for c in ("bucket", "context", "node") if c in level.columns],
                        (F.col("sum") + F.col("rest") * share * estimate).alias("sum"),
                        (F.col("rest") * (1 - share)).alias("rest")))
    return asked.groupBy("bucket").cogroup(down.groupBy("bucket")).applyInArrow(price_sequences, PARCEL)


def _score_block(texts: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of one block's documents from the answers to what it asked."""
    known: dict[bytes, float] = {}
    codes, costs = [], []
    for bucket, size, keys, values in zip(answers["bucket"].to_pylist(), answers["size"].to_pylist(), answers["keys"], answers["counts"]):
        if bucket < 0:
            words = unpacked_words(keys, size)
            known.update(zip(words, np.log10(unpacked(values, len(words), "i8") + 1.0).tolist()))
        else:
            codes.append(unpacked(keys, size, "i8"))
            costs.append(unpacked(values, size, "f8"))
    codes, costs = np.concatenate(codes), np.concatenate(costs)
    order = np.argsort(codes)
    codes, costs = codes[order], costs[order]
    parts = []
    for piece in texts["texts"]:
        table = pa.ipc.open_stream(piece.as_buffer()).read_all()
        data = table["text"].to_pylist()
        found = [[*map(known.__getitem__, text.split()), known[b""]] for text in data]
        # A sequence leaves one byte free, which takes the number of its text: one sort serves the whole slice.
        own = np.repeat(np.arange(len(data)), [len(text) + 1 for text in data])
        asked = np.sort((sequences(data) << 8 | own).view(np.uint64))
        score = np.bincount((asked & 255).astype(np.int64), costs[np.searchsorted(codes, (asked >> 8).astype(np.int64))], len(data))
        parts.append(pa.table({
            "doc_id": table["doc_id"], "held_out": table["held_out"], "n_tokens": pa.array(map(len, found), pa.int64()),
            "n_known": pa.array([len(f) - f.count(0.0) for f in found], pa.int64()),
            "log_counts": pa.array(map(sum, found), pa.float64()), "score": pa.array(score),
            "n_bytes": pa.array([len(text) + 1 for text in data], pa.int64())}))
    return pa.concat_tables(parts)


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), learning from those not ``held_out``.

    A-Z are lower-cased. Returned per row: ``n_tokens`` (words and one end
    token), ``n_known`` (tokens met in training), ``train_tokens``,
    ``base_score`` (add-one word frequencies, log10), ``score`` (log10
    probability by context-tree weighting, end included) and
    ``bits_per_byte``. Null texts count as empty; a null ``held_out`` counts as
    true; repeated rows are scored, and learnt from, as often as they occur.
    Without training rows every byte value is equally likely. Other columns
    are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(held_out, F.lit(True)).alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = checkpointed(rows.coalesce(blocks).select(
        F.spark_partition_id().cast("bigint"), "doc_id", "held_out", F.col("text").cast("binary")).mapInArrow(
        deal_texts(max(LEAST_BUCKETS, blocks), block_bytes), PARCEL + ", texts binary"))
    asked = dealt.drop("texts")
    words = checkpointed(asked.where("bucket < 0").groupBy("bucket").applyInArrow(
        count_words, PARCEL + ", tokens bigint, distinct bigint"))
    kinds = words.agg(F.sum("tokens").alias("tokens"), F.sum("distinct").alias("distinct")).first()
    tokens, distinct = kinds["tokens"] or 0, kinds["distinct"] or 0
    answers = words.drop("tokens", "distinct").union(weighted_costs(asked.where("bucket >= 0")))
    texts = dealt.where("bucket IS NULL").select("block", "texts")
    scored = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _score_block, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
                      "score double, n_bytes bigint")
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        "score", (-F.col("score") / float(np.log10(2.0)) / F.col("n_bytes")).alias("bits_per_byte"))


def language_model_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document; one seventh of them is held out from training."""
    return score_texts(read_table(spark, base_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
