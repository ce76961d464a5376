import random

import numpy as np
from pyspark.sql import functions as F

from lakeloom.llm.language_id import build, by_chance, claimed, identify, language_id_query, ngrams, train


def test_filter_answers_for_all_languages_at_once():
    rnd = random.Random(3)
    draw = lambda letters: " ".join("".join(rnd.choices(letters, k=rnd.randrange(2, 9))) for _ in range(300))
    texts = {f"l{i}": draw("abcdefghijklmnopqrstuvwxyzéß"[i % 20:i % 20 + 8]) for i in range(70)}
    claims = {lang: np.unique(np.concatenate([*ngrams(text)])) for lang, text in texts.items()}
    model = build(claims)
    assert model.slots.shape[1] == 2
    for text in [*texts.values()][::7]:
        grams = np.concatenate([*ngrams(text)])
        exact = np.array([np.isin(grams, own).mean() for own in claims.values()])
        assert np.abs(claimed(model, by_chance(model), text) - exact).max() < 0.03


def test_odd_texts(spark):
    rows = [(i, t, lang, "x") for i, (t, lang) in enumerate(
        [("the cat sat on the mat and then the rat", "en"), ("der hund und die katze und das haus", "de")] * 20)]
    rows += [(100, None, "en", "x"), (101, "", None, "x"), (102, "12 ² !?", "de", "x"), (103, "DER HUND", None, "x"),
             (103, "DER HUND", None, "x"), (104, "漢", None, "x"), (105, "the mat " * 400_000, None, "x"), (None, "the", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, lang_pred string")
    model = train(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify(docs, model).collect()}
    assert [got[i][0] for i in (0, 1, 100, 101, 102, 103, 105, None)] == ["en", "de", "und", "und", "und", "de", "en", "en"]
    assert got[104][0] in ("en", "de") and all(0 <= s <= 1 for _, s in got.values())
    assert identify(docs, model).count() == len(rows) and identify(docs.limit(0), model).isEmpty()
    assert {r.lang_pred for r in identify(docs, train(docs.limit(0))).collect()} == {"und"}


def test_held_out_documents(spark, sf_dir):
    known = spark.read.parquet(f"{sf_dir}/documents.parquet").where("lang IS NOT NULL AND text rlike '[a-z]'").select("doc_id", "lang")
    right = language_id_query(spark, sf_dir).where("held_out").join(known, "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
