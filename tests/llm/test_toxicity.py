import random

import pytest

from lakeloom.llm.toxicity import drop_toxic, score, toxicity_query, train


def test_held_out_labels_are_predicted(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = toxicity_query(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where(
        "held_out AND toxic IS NOT NULL").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.85 * sum(r.toxic for r in rows) and hits >= 0.95 * sum(r.predicted for r in rows)


@pytest.fixture(scope="module")
def texts(spark):
    # made-up texts: "grumble..." words stand for insults
    rnd = random.Random(1)
    plain = lambda: [rnd.choice("river stone cloud meadow lantern harbor violin copper".split()) for _ in range(30)]
    rows = []
    for i in range(300):
        words = plain()
        if i % 5 == 0:
            words[3:5] = [f"grumble{rnd.choice('abcdef')}", "snarl"]
        rows.append((i, " ".join(words), int(i % 5 == 0), "x"))
    return spark.createDataFrame(rows, "doc_id int, text string, toxic int, score string")


def test_word_families_are_learnt(spark, texts):
    model = train(texts, texts.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "the grumblez came to snarl at the river", 0), (2, "a river and a stone", 1), (3, None, 2),
                                 (3, None, 2), (None, "", 3), (4, "meadow " * 20000, 4)], "doc_id int, text string, score int")
    got = {(r.doc_id, r.score >= 0.5) for r in score(new, model).collect()}
    assert got == {(1, True), (2, False), (3, False), (None, False), (4, False)}
    kept = drop_toxic(new, model)
    assert kept.columns == new.columns and sorted(r[2] for r in kept.collect()) == [1, 2, 2, 3, 4]


def test_without_telling_labels(spark, texts):
    for labels in (texts.select("doc_id", "toxic").limit(0), texts.select("doc_id", "toxic").where("toxic = 0")):
        scores = {r.score for r in score(texts, train(texts, labels)).collect()}
        assert len(scores) == 1 and 0 < scores.pop() <= 0.5
    assert score(texts.limit(0), train(texts, texts.select("doc_id", "toxic"))).count() == 0
