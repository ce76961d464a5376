"""Toxicity scores from weak supervision.

Many simple voters look at a document: lexicon voters fire when it holds one,
two or four different words of a word family, pattern voters on its shape.
Families that tell labelled toxic documents from clean ones become voters. A
generative label model then estimates by expectation maximisation how often
each voter fires on toxic and on clean documents and how strongly voters repeat
each other; its posterior labels train a linear classifier, which scores every
document from its text alone.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.session import checkpointed
from lakeloom.sources.tables import read_table

# Everything in ASCII that is not a lower-case letter parts words.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))
FAMILY_LENGTHS = (3, 4, 5, 6, 7)
LEVELS = (1, 2, 4)
PATTERNS = ("<shouts>", "<repeats>", "<signs>")
CACHED_WORDS = 400_000


def families(word: bytes) -> list[str]:
    """The word itself, marked with a full stop, and its beginnings of 3 to 7 letters."""
    text = word.decode("utf-8", "replace")
    return [text + ".", *(text[:n] for n in FAMILY_LENGTHS if n < len(text))]


def words(text: str) -> list[bytes]:
    return text.lower().encode("utf-8", "surrogatepass").translate(LETTERS).split()


def patterns(text: str, found: list[bytes], distinct: int) -> list[str]:
    """Names of the shape voters that fire on a text."""
    shape = text[:1] and (sum(map(text.count, "!?*#%&$")) > len(found), 4 * distinct < len(found), text.isupper())
    return [name for name, fires in zip(("<signs>", "<repeats>", "<shouts>"), shape or ()) if fires]


class Model(NamedTuple):
    """Voters by (family, level) with the weights of the linear classifier."""

    voters: dict[tuple[str, int], int]
    weights: np.ndarray
    bias: float


class Voting:
    """Finds the voters that fire on a text; remembers the families of words seen before."""

    def __init__(self, voters: Iterable[tuple[str, int]]):
        self.voters = dict(voters)
        self.known = {family for family, _ in self.voters}
        self.cache: dict[bytes, tuple[str, ...]] = {}

    def __call__(self, text: str | None) -> list[int]:
        found = words(text or "")
        distinct = set(found)
        cache, counts = self.cache, Counter()
        if len(cache) > CACHED_WORDS:
            cache.clear()
        for word in distinct:
            own = cache.get(word)
            if own is None:
                own = cache[word] = tuple(f for f in families(word) if f in self.known)
            if own:
                counts.update(own)
        counts.update(patterns(text or "", found, len(distinct)))
        return [self.voters[f, level] for f, n in counts.items() for level in LEVELS
                if n >= level and (f, level) in self.voters]


def choose_voters(rows: DataFrame, most: int, least_fires: int = 4) -> list[tuple[str, int]]:
    """The ``most`` voters that tell toxic from clean rows best, from ``text`` and ``toxic``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fires = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = words(text or "")
                own = Counter(f for w in set(found) for f in families(w))
                own.update(patterns(text or "", found, len(set(found))))
                fires[toxic].update((f, level) for f, n in own.items() for level in LEVELS if n >= level)
        keys = [*(fires[0].keys() | fires[1].keys())]
        for at in range(0, len(keys), 100_000):
            part = keys[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in part], pa.string()), pa.array([k[1] for k in part], pa.int32()),
                 pa.array([fires[1][k] for k in part], pa.int64()), pa.array([fires[0][k] for k in part], pa.int64())],
                names=["family", "level", "on_toxic", "on_clean"])

    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return []
    counts = rows.select("text", "toxic").mapInArrow(
        count, "family string, level int, on_toxic bigint, on_clean bigint").groupBy("family", "level").agg(
        F.sum("on_toxic").alias("a"), F.sum("on_clean").alias("b"))
    # Difference of the two rates over its standard error: high for voters both telling and frequent.
    p, q = F.col("a") / totals[1], F.col("b") / totals[0]
    mean = (F.col("a") + F.col("b")) / (totals[0] + totals[1])
    z = (p - q) / F.sqrt(mean * (1 - mean) * (1 / totals[0] + 1 / totals[1]) + 1e-9)
    best = counts.where(F.col("a") >= least_fires).withColumn("z", z).where("z > 4").orderBy(
        F.desc("z"), "family", "level").limit(most)
    return [(r.family, r.level) for r in best.collect()]


def posterior_labels(votes: np.ndarray, toxic: np.ndarray, rounds: int = 12, trust: float = 0.98) -> tuple[np.ndarray, np.ndarray]:
    """Posterior probability of being toxic per row of 0/1 ``votes``, and each voter's independence.

    The given label ``toxic`` is one voter more, right with probability
    ``trust``. A voter's evidence counts in proportion to its independence: one
    over the sum of its correlations with all voters among rows of the same
    class. A voter that does not fire abstains.
    """
    given = np.log(trust / (1 - trust)) * (2 * toxic - 1)
    belief = toxic.astype(float) * 0.9 + 0.05
    fires = votes.astype(np.float32)
    independence = np.ones(votes.shape[1])
    for _ in range(rounds):
        share = belief.mean()
        rates = [(w @ fires + 0.5 * r) / (w.sum() + 1) for w, r in ((belief, 0.5), (1 - belief, 0.05))]
        on, off = (np.clip(r, 1e-4, 1 - 1e-4) for r in rates)
        rest = fires - np.outer(belief, on) - np.outer(1 - belief, off)
        scale = np.sqrt((rest ** 2).sum(axis=0)) + 1e-6
        related = np.abs(rest.T @ rest) / np.outer(scale, scale)
        independence = 1 / np.where(related > 0.1, related, 0).sum(axis=0).clip(1)
        evidence = fires @ (independence * np.log(on / off))
        belief = 1 / (1 + np.exp(-np.clip(given + evidence + np.log(share / (1 - share)), -30, 30)))
    return belief, independence


def train_linear(fires: np.ndarray, target: np.ndarray, rounds: int = 15, penalty: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on soft labels, by Newton steps."""
    x = np.hstack([fires, np.ones((len(fires), 1))]).astype(np.float32)
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights.astype(np.float32), -30, 30)))
        slope = x.T @ (guess - target).astype(np.float32) + ridge * weights
        bend = (x * np.maximum(guess * (1 - guess), 1e-4)[:, None].astype(np.float32)).T @ x + np.diag(ridge)
        step = np.linalg.solve(bend, slope)
        weights = weights - step * min(1.0, 5 / (np.abs(step).max() + 1e-9))
    return weights[:-1], float(weights[-1])


def train(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000, most_voters: int = 400) -> Model:
    """Fit a model on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic``) covers.

    At most ``most_rows`` labelled documents are used, chosen by a hash of
    their id; that bounds what reaches the driver to a few megabytes of votes.
    Labels that are null or have no document are ignored. Without labels of
    both kinds, or without any telling voter, the model gives every document
    the share of toxic labels.
    """
    chosen = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(
        F.col("doc_id").alias("__id"), (F.col("toxic") > 0).cast("int").alias("toxic")).orderBy(
        F.xxhash64("__id"), "toxic").limit(most_rows)
    rows = checkpointed(docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("__id"))
                        .select("text", "toxic"))
    voters = {voter: i for i, voter in enumerate(choose_voters(rows, most_voters))}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voting = Voting(voters)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([voting(t) for t in batch.column(0).to_pylist()], pa.list_(pa.int32())), batch.column(1)],
                names=["fired", "toxic"])

    votes = rows.mapInArrow(vote, "fired array<int>, toxic int").collect()
    toxic = np.array([r.toxic for r in votes], float)
    fires = np.zeros((len(votes), len(voters)), np.uint8)
    for i, row in enumerate(votes):
        fires[i, row.fired] = 1
    share = (toxic.sum() + 0.5) / (len(toxic) + 2)
    if not voters:
        return Model({}, np.zeros(0), float(np.log(share / (1 - share))))
    weights, bias = train_linear(fires, posterior_labels(fires, toxic)[0])
    return Model(voters, weights, bias)


@functools.lru_cache(maxsize=2)
def _voting(voters: tuple) -> Voting:
    return Voting(voters)


def _scores(model: Model, texts: Iterable[str | None]) -> np.ndarray:
    voting = _voting(tuple(model.voters.items()))
    total = np.array([model.bias + model.weights[voting(text)].sum() for text in texts], float)
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row; null texts count as empty, rows may repeat."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(_scores(shared.value, batch.column(1).to_pylist()))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows that score ``threshold`` or more; nothing is shuffled."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(shared.value, batch.column(at).to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)


def toxicity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; one fifth of the labels is held out from training."""
    docs, held_out = read_table(spark, base_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, read_table(spark, base_dir, "labels").where(~held_out))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
