"""How the wording of each source differs from the other sources of its language.

Most words of a corpus come in few spellings, so texts are cut at white space
only, and each task counts its chunks. The counts of a chunk from all tasks
meet in one bucket, where every chunk that occurs anywhere is split into terms
once; its terms are joined back to the counts and meet again in buckets of
their own. Counts travel as packed column batches, one per task and bucket.

A term counts when enough documents of a language hold it. Up to that number
the documents themselves travel along, so a document that holds a term in
several spellings counts once; beyond it a mark is enough.

All probabilities are whole numbers of a thousand-millionth, so that results do
not depend on the order of additions.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

NO_TERM = r"[\x00-\x60\x7B-\x7F]+"  # of lower-cased text
SLICE_BYTES = 32 << 20
BUCKET_BYTES = 32 << 20
SOURCES_PER_TILE = 512
# Uses of a word in a language: whether enough documents hold it, their rows if not, and how often each source uses it.
COUNTS = pa.schema([("word", pa.string()), ("lang", pa.string()), ("common", pa.bool_()), ("rows", pa.list_(pa.int64())),
                    ("sources", pa.list_(pa.string())), ("uses", pa.list_(pa.int64()))])


def starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.diff(values, prepend=-1))


def listed(values: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values)


def slices(batches: Iterator[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces whose texts take about ``size`` bytes; a longer text is a piece of its own."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy())
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def count_chunks(batch: pa.RecordBatch, least_docs: int) -> pa.RecordBatch:
    """Counts of the chunks in ``row``, ``text``, ``lang`` and ``source``."""
    row, text, lang, source = batch.columns
    lists = pc.ascii_split_whitespace(text)
    chunks = lists.flatten().dictionary_encode()
    lang, source = lang.dictionary_encode(), source.dictionary_encode()
    width, docs = len(source.dictionary), len(batch)
    groups, group = np.unique(lang.indices.to_numpy().astype(np.int64) * width + source.indices.to_numpy(), return_inverse=True)
    key = chunks.indices.to_numpy().astype(np.int64)
    key *= len(groups) * docs
    key += np.repeat(group * docs + np.arange(docs), pc.list_value_length(lists).to_numpy())
    key.sort()
    pair = starts(key)  # a chunk in a document
    doc, key = key[pair] % docs, key[pair] // docs
    use = starts(key)  # a chunk in a source
    uses, key = np.diff(np.append(pair, len(chunks))[np.append(use, len(pair))]), key[use]
    origin = groups[key % len(groups)]
    key = key // len(groups) * len(lang.dictionary) + origin // width
    word = starts(key)
    held = np.diff(np.append(use, len(pair))[np.append(word, len(use))])
    few, per_word = held < least_docs, np.diff(word, append=len(use))
    return pa.RecordBatch.from_arrays(
        [chunks.dictionary.take(pa.array(key[word] // len(lang.dictionary))),
         lang.dictionary.take(pa.array(key[word] % len(lang.dictionary))), pa.array(~few),
         listed(row.take(pa.array(doc[np.repeat(few, held)])), held * few),
         listed(source.dictionary.take(pa.array(origin % width)), per_word), listed(pa.array(uses), per_word)], schema=COUNTS)


def merge(counts: pa.RecordBatch, least_docs: int) -> pa.RecordBatch:
    """One row per word and language, with the documents and uses of all its rows."""
    words, langs = counts["word"].dictionary_encode(), counts["lang"].dictionary_encode()
    key, group = np.unique(words.indices.to_numpy().astype(np.int64) * len(langs.dictionary) + langs.indices.to_numpy(),
                           return_inverse=True)

    def spread(column: str) -> tuple[pa.Array, np.ndarray]:
        """The values of all lists, and for each the place of its word."""
        return counts[column].flatten(), np.repeat(group, pc.list_value_length(counts[column]).to_numpy())

    rows, holder = spread("rows")
    ids, row = np.unique(rows.to_numpy(), return_inverse=True)
    pairs = np.unique(holder * max(1, len(ids)) + row)
    holder, row = pairs // max(1, len(ids)), pairs % max(1, len(ids))
    held = np.bincount(holder, minlength=len(key))
    few = (held < least_docs) & (np.bincount(group[counts["common"].to_numpy(zero_copy_only=False)], minlength=len(key)) == 0)
    names, user = spread("sources")
    names = names.dictionary_encode()
    user = user * max(1, len(names.dictionary)) + names.indices.to_numpy()
    order = np.argsort(user, kind="stable")
    use = starts(user[order])
    uses = np.add.reduceat(counts["uses"].flatten().to_numpy()[order], use) if len(use) else use
    user = user[order][use]
    per_word = np.bincount(user // max(1, len(names.dictionary)), minlength=len(key))
    return pa.RecordBatch.from_arrays(
        [words.dictionary.take(pa.array(key // max(1, len(langs.dictionary)))),
         langs.dictionary.take(pa.array(key % max(1, len(langs.dictionary)))), pa.array(~few),
         listed(pa.array(ids[row[few[holder]]]), held * few),
         listed(names.dictionary.take(pa.array(user % max(1, len(names.dictionary)))), per_word),
         listed(pa.array(uses), per_word)], schema=COUNTS)


def split_terms(counts: pa.RecordBatch) -> pa.RecordBatch:
    """The rows of chunks as rows of their terms; each different chunk is split once."""
    chunks = counts["word"].dictionary_encode()
    lists = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(chunks.dictionary), NO_TERM, " ")).take(chunks.indices)
    terms = lists.flatten()
    joined = counts.take(pa.array(np.repeat(np.arange(len(counts)), pc.list_value_length(lists).to_numpy())))
    return joined.set_column(0, "word", terms).filter(pc.not_equal(terms, ""))


def packed(counts: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    """``counts`` as one row per bucket of words."""
    bucket = np.fromiter(map(zlib.crc32, counts["word"].cast(pa.binary()).to_pylist()), np.int64, len(counts)) % buckets
    order = np.argsort(bucket, kind="stable")
    first = starts(bucket[order])
    counts = counts.take(pa.array(order))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[order][first], pa.int32()),
         pa.array([counts.slice(a, b - a).serialize().to_pybytes() for a, b in zip(first, np.append(first[1:], len(order)))],
                  pa.binary())], names=["bucket", "counts"])


def merged(counts: DataFrame, buckets: int, least_docs: int, then: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """``then`` of the merged counts of each bucket; a task handles one bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [pa.ipc.read_record_batch(part.as_buffer(), COUNTS) for batch in batches for part in batch["counts"]]
        if parts:
            yield then(merge(pa.concat_batches(parts), least_docs))

    return counts.repartitionById(buckets, "bucket").mapInArrow(run, schema)


def term_counts(docs: DataFrame, buckets: int, least_docs: int) -> DataFrame:
    """``lang``, ``term``, ``sources`` that use it and their ``uses``, for terms in at least ``least_docs`` documents."""
    pieces = "bucket int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, 1):
            yield packed(count_chunks(piece, least_docs), buckets)

    def frequent(counts: pa.RecordBatch) -> pa.RecordBatch:
        kept = counts.filter(counts["common"])
        return pa.RecordBatch.from_arrays([kept[c] for c in ("lang", "word", "sources", "uses")],
                                          names=["lang", "term", "sources", "uses"])

    chunks = docs.select(F.monotonically_increasing_id().alias("row"), "text", "lang", "source").mapInArrow(count, pieces)
    terms = merged(chunks, buckets, least_docs, lambda c: packed(merge(split_terms(c), least_docs), buckets), pieces)
    return merged(terms, buckets, least_docs, frequent, "lang string, term string, sources array<string>, uses array<bigint>")


def share(count, total, terms):
    """Smoothed probability in thousand-millionths; ``terms`` is the number of kept terms."""
    wide = "decimal(28,0)"
    return (1 + F.call_function("div", (count + 2).cast(wide) * F.lit(10 ** 9).cast("decimal(10,0)"),
                                (total + 2 * terms).cast(wide))).cast("bigint")


def divergence(p, q):
    return F.call_function("div", (p - q) * (p - q), p + q)


def audit_sources(docs: DataFrame, least_docs: int = 10, most_terms: int = 10) -> DataFrame:
    """How far the wording of each source lies from the other sources of its language, and its most telling terms.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty text or
    an empty name. Every row counts as a document, also when it is repeated.
    Other columns are ignored, and an empty table gives no rows.

    A row of part ``pair`` compares ``source`` with another one, ``item``; one
    of part ``term`` names a term that the source uses more than its language
    as a whole. ``value`` is the triangular divergence of the two smoothed
    probabilities, in thousand-millionths, for pairs summed over all terms that
    ``least_docs`` documents of the language hold. ``rank`` counts from the
    greatest value; of terms, the first ``most_terms`` are returned.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    sizes = checkpointed(docs.groupBy("lang", "source").agg(F.sum(F.octet_length("text")).alias("bytes")))
    size = sizes.agg(F.sum("bytes")).first()[0] or 0
    buckets = max(-(-size // BUCKET_BYTES), docs.sparkSession.sparkContext.defaultParallelism)
    used = checkpointed(term_counts(docs, buckets, least_docs))
    uses = used.select("lang", "term", F.aggregate("uses", F.lit(0).cast("bigint"), lambda a, n: a + n).alias("lang_n"),
                       F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("uses").alias("n"))))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = used.groupBy("lang").agg(F.count("*").alias("terms")).join(
        totals.groupBy("lang").agg(F.sum("total").alias("lang_total")), "lang")
    groups = checkpointed(
        sizes.select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1))
    telling = (uses.join(groups, ["lang", "source"])
               .withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
               .withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))).where("p > q")
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                       divergence(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (source_distances(used, groups).withColumn("rank", F.row_number().over(order))
            .union(telling.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)))


def source_distances(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed divergence of every two sources of a language.

    The probabilities of a term in all sources of its language form a vector;
    tasks compare its parts with each other and add up the results, a tile of
    ``SOURCES_PER_TILE`` sources against all at a time.
    """
    profiles = groups.where("terms > 0").groupBy("lang", "terms").agg(
        F.array_sort(F.collect_list(F.struct("source", "total"))).alias("all"))
    tiles = F.explode(F.sequence(F.lit(0), F.floor((F.size("all") - 1) / SOURCES_PER_TILE).cast("int")))
    places = F.transform("sources", lambda s: F.array_position("all.source", s).cast("int") - 1)
    vectors = used.join(profiles, "lang").select("lang", tiles.alias("tile"), "terms", F.col("all.total").alias("totals"),
                                                 places.alias("places"), "uses")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for lang, tile in {*zip(batch["lang"].to_pylist(), batch["tile"].to_pylist())}:
                own = batch.filter(pc.and_(pc.equal(batch["lang"], lang), pc.equal(batch["tile"], tile)))
                totals = own["totals"][0].values.to_numpy()
                lines = max(1, (1 << 20) // len(totals))
                for at in range(0, len(own), lines):
                    total = distances(own.slice(at, lines), totals, tile * SOURCES_PER_TILE)
                    sums[lang, tile] = sums[lang, tile] + total if (lang, tile) in sums else total
        for (lang, tile), total in sums.items():
            for i, line in enumerate(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(line)), pa.array(np.full(len(line), tile * SOURCES_PER_TILE + i, np.int32)),
                     pa.array(np.arange(len(line), dtype=np.int32)), pa.array(line)], names=["lang", "place", "other", "value"])

    summed = vectors.mapInArrow(compare, "lang string, place int, other int, value bigint").groupBy(
        "lang", "place", "other").agg(F.sum("value").alias("value"))
    one = groups.select("lang", "source", "place")
    other = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("other"))
    return (one.join(other, "lang").where("place <> other").join(summed, ["lang", "place", "other"], "left")
            .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))


def distances(terms: pa.RecordBatch, totals: np.ndarray, start: int) -> np.ndarray:
    """Divergences of the sources from ``start`` on and all sources, summed over ``terms`` of one language."""
    count = np.zeros((len(terms), len(totals)), np.int64)
    lengths = pc.list_value_length(terms["places"]).to_numpy()
    count[np.repeat(np.arange(len(terms)), lengths), terms["places"].flatten().to_numpy()] = terms["uses"].flatten().to_numpy()
    # 10 ** 9 * (count + 2) / size, in two steps that stay within 64 bits
    size = totals + 2 * terms["terms"][0].as_py()
    whole, rest = np.divmod((count + 2) * 10 ** 4, size)
    whole, rest = whole * 10 ** 5, rest * 10 ** 5
    p = 1 + whole + rest // size
    return np.stack([((own - p) ** 2 // (own + p)).sum(axis=0)
                     for own in (p[:, i, None] for i in range(start, min(start + SOURCES_PER_TILE, len(totals))))])


def source_audit_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that tell a source apart."""
    return audit_sources(read_table(spark, base_dir, "documents"))
