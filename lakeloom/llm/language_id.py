"""Language identification with a Bloom filter whose slots are sets of languages.

Four bytes in a row are an n-gram. A language claims the n-grams that are about
as usual in it as in any other language. All claims go into one filter: a slot
is a bit mask with one bit per language, and the masks in the slots of an
n-gram, combined, name all languages that claim it. A text belongs to the
language that claims most of its n-grams, less those that its bits would claim
by chance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

# Everything in ASCII that is not a lower-case letter parts words.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
LETTER = re.compile(r"[^\W\d_]")
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
BLOCK = 1 << 20


class Model(NamedTuple):
    """Languages, the most frequent first, and the filter: ``slots`` has a row of 64-bit masks per slot."""

    languages: list[str]
    slots: np.ndarray


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The n-grams of a text as numbers, at most ``BLOCK`` at a time; words stand between single blanks."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(LETTERS).split()
    line = np.frombuffer(b" %b " % b" ".join(words) if words else b"", np.uint8)
    for at in range(0, len(line) - 3, BLOCK):
        yield np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(line[at:at + BLOCK + 3], 4)).view("<u4").ravel()


def places(grams: np.ndarray, slots: int) -> np.ndarray:
    """The slots of each n-gram, one row per hash function; ``slots`` is a power of two."""
    return (grams.astype(np.uint64) * MULTIPLIERS[:, None]) >> np.uint64(65 - int(slots).bit_length())


def build(claims: dict[str, np.ndarray]) -> Model:
    """The filter for the n-grams that each language claims."""
    size = 1 << max(10, (8 * sum(map(len, claims.values()))).bit_length())
    slots = np.zeros((size, -(-len(claims) // 64)), np.uint64)
    for i, grams in enumerate(claims.values()):
        slots[places(grams, size).ravel(), i // 64] |= np.uint64(1 << i % 64)
    return Model([*claims], slots)


def by_chance(model: Model) -> np.ndarray:
    """How likely each language seems to claim an n-gram that it does not."""
    filled = [(model.slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(model.languages))]
    return np.array(filled) ** len(MULTIPLIERS)


def claimed(model: Model, chance: np.ndarray, text: str | None) -> np.ndarray:
    """Share of the text's n-grams that each language claims, without false positives."""
    hits, total = np.zeros(len(model.languages)), 0
    for grams in ngrams(text):
        masks = np.bitwise_and.reduce(model.slots[places(grams, len(model.slots))], axis=0)
        total += len(grams)
        for i in range(len(hits)):
            hits[i] += np.count_nonzero(masks[:, i // 64] & np.uint64(1 << i % 64))
    return np.clip((hits / max(total, 1) - chance) / (1 - chance), 0, 1)


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in LETTER.finditer(text or ""))


def train(docs: DataFrame, least_share: float = 1e-5, likeness: float = 0.5) -> Model:
    """Learn the languages in ``lang`` from ``text``; rows without one of them are ignored.

    A language claims an n-gram that makes up ``least_share`` of its n-grams,
    and ``likeness`` of the share that the n-gram has in any other language. So
    no language claims more than ``1 / least_share`` n-grams, which bounds the
    filter and what reaches the driver at any size of ``docs``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                texts.setdefault(lang, []).append(text)
            for lang, own in texts.items():
                for grams in ngrams("\n".join(own)):
                    found, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.astype(np.int64)), pa.array(n)],
                                                     names=["lang", "gram", "n"])

    counts = checkpointed(docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL").mapInArrow(
        count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counts.join(totals, "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= least_share)
    best = F.max("share").over(Window.partitionBy("gram"))
    rows = usual.withColumn("best", best).where(F.col("share") >= likeness * F.col("best")).groupBy("lang").agg(
        F.sum("n").alias("n"), F.collect_list("gram").alias("grams")).orderBy(F.desc("n"), "lang").collect()
    return build({r.lang: np.array(r.grams, np.uint32) for r in rows})


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs`` (``doc_id``, ``text``).

    The score is the language's part in the claims of all languages. Texts that
    are null or hold no letter get ``und`` and 0, as do all texts when nothing
    was learned. A text that no language claims gets the most frequent one,
    with score 0; of equal languages, the more frequent wins. Rows may repeat;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, by_chance(model)))

    def judge(text: str | None) -> tuple[str, float]:
        model, chance = shared.value
        if not model.languages or not has_letter(text):
            return "und", 0.0
        shares = claimed(model, chance, text)
        best = int(shares.argmax())
        return model.languages[best], float(shares[best] / max(shares.sum(), 1e-9))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = zip(*map(judge, batch["text"].to_pylist())) if len(batch) else ((), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def language_id_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; one third of the documents is held out from training."""
    docs, held_out = read_table(spark, base_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    return identify(docs, train(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
