import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import language_model
from lakeloom.llm.language_model import DEPTH, score_texts
from lakeloom.session import checkpointed


def weighted_score(train, text):
    """Context-tree weighting written down recursively over plain dictionaries."""
    counts, below = defaultdict(lambda: [0, 0]), defaultdict(set)

    def steps(data):
        data = bytes(DEPTH) + data + b"\0"
        for i in range(DEPTH, len(data)):
            for k in range(8):
                yield data[i - DEPTH:i], (1 << k) | data[i] >> (8 - k), data[i] >> (7 - k) & 1

    for t in train:
        for context, node, bit in steps(t):
            for d in range(DEPTH + 1):
                counts[context[DEPTH - d:], node][bit] += 1
                if d:
                    below[context[DEPTH - d + 1:], node].add(context[DEPTH - d:])

    def log_kt(key):
        a, b = counts.get(key, (0, 0))
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def inner(context, node):
        return sum(mixed(c, node) for c in below.get((context, node), ()))

    def mixed(context, node):
        if len(context) == DEPTH:
            return log_kt((context, node))
        a, b = log_kt((context, node)), inner(context, node)
        return max(a, b) + math.log1p(math.exp(-abs(a - b))) - math.log(2)

    def chance_of_one(context, node, d=0):
        key = (context[DEPTH - d:], node)
        a, b = counts.get(key, (0, 0))
        own = (b + .5) / (a + b + 1)
        if d == DEPTH:
            return own
        share = 1 / (1 + math.exp(inner(*key) - log_kt(key)))
        return share * own + (1 - share) * chance_of_one(context, node, d + 1)

    return sum(math.log10(p if bit else 1 - p) for context, node, bit in steps(text)
               for p in [chance_of_one(context, node)])


@pytest.mark.parametrize("block_bytes", [1 << 20, 25])
def test_scores_match_a_recursive_tree(spark, block_bytes, monkeypatch):
    texts = {1: "The cat. the hat", 2: "a cat, A HAT", 3: None, 4: "", 5: "the éat\nthe", 6: "the cat the cat zebra", 7: "a"}
    train = [(texts[i] or "").lower().encode() for i in (1, 2, 3, 5)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id int, text string, key string")
    rows = {r.doc_id: r for r in score_texts(docs, F.col("doc_id").isin(4, 6, 7), block_bytes).collect()}
    tokens = Counter(w for t in train for w in [*t.split(), None])
    total, distinct = sum(tokens.values()), len(tokens)
    for i, text in texts.items():
        data = (text or "").lower().encode()
        own = [*data.split(), None]
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(own), total)
        assert rows[i].n_known == sum(tokens[w] > 0 for w in own)
        assert rows[i].base_score == pytest.approx(sum(math.log10((tokens[w] + 1) / (total + distinct + 1)) for w in own))
        assert rows[i].score == pytest.approx(weighted_score(train, data), abs=1e-5)


def test_odd_inputs(spark):
    docs = spark.createDataFrame([(1, "ab"), (1, "ab"), (None, "c")], "doc_id int, text string")
    assert score_texts(docs, F.lit(False)).count() == 3
    alone = score_texts(docs, F.lit(None).cast("boolean")).collect()
    assert {round(r.bits_per_byte, 6) for r in alone} == {8.0} and {r.train_tokens for r in alone} == {0}
    assert score_texts(docs.limit(0), F.lit(False)).count() == 0
    assert language_model.word_key(b"x") < language_model.END


def test_a_byte_six_places_back_decides(spark):
    docs = spark.createDataFrame([(i, ("1same-x ", "2same-y ")[i % 2] * 5) for i in range(40)] + [(100, "1same-x"), (101, "1same-y")],
                                 "doc_id int, text string")
    score = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") >= 100).collect()}
    assert score[100] > score[101] + 1


def test_blocks_ask_by_bucket_not_by_sequence(spark, monkeypatch):
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdefghijklmnop", k=dice.randint(2, 9))) for _ in range(2000)]
    texts = [(i, " ".join(dice.choices(words, k=200))) for i in range(600)]
    size = sum(len(text) for _, text in texts)
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    stored = []
    monkeypatch.setattr(language_model, "checkpointed", lambda df: stored.append(checkpointed(df)) or stored[-1])
    in_blocks = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 7 == 2, size // 8).collect()}
    assert sum(df.count() for df in stored if "block" in df.columns) < size / 50
    for r in score_texts(docs, F.col("doc_id") % 7 == 2).collect():
        assert in_blocks[r.doc_id].score == pytest.approx(r.score, rel=1e-9)
        assert in_blocks[r.doc_id].base_score == pytest.approx(r.base_score)
