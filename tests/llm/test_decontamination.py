import random
import re

import numpy as np

from lakeloom.llm.decontamination import FMIndex, drop_contaminated, mark_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def search_by_hand(text, items, window):
    words = words_of(text)
    covered, found = set(), set()
    for item_id, item in items:
        own = words_of(item)
        for i in range(max(1, len(own) - window + 1) if own else 0):
            phrase = own[i:i + window]
            for at in range(len(words) - len(phrase) + 1):
                if words[at:at + len(phrase)] == phrase:
                    covered |= set(range(at, at + len(phrase)))
                    found.add(str(item_id))
    return len(words), covered, sorted(found)


def test_index_finds_every_place():
    rng = np.random.default_rng(5)
    text = rng.integers(0, 4, 3000)
    index = FMIndex(text, 3)
    for phrase in ([1], [2, 3], [1, 1, 2], [3, 3, 3, 3, 1]):
        low, high = index.search(np.array([[0] * (6 - len(phrase)) + phrase]))
        places = sorted(index.locate(np.arange(low[0], high[0])).tolist())
        assert places == [i for i in range(3000) if text[i:i + len(phrase)].tolist() == phrase]


def test_spans_match_a_plain_search(spark):
    rnd = random.Random(4)
    some = lambda n: " ".join(rnd.choice(["Ab", "cd,", "é", "f-g", "h9", "zz\n"]) for _ in range(n))
    items = [(i, some(rnd.choice([1, 3, 5, 9]))) for i in range(12)] + [(12, None), (13, " ?!"), (1, "cd cd cd cd")]
    docs = [(i, some(rnd.choice([0, 2, 40, 200])), "x") for i in range(60)] + [(60, None, "y"), (60, "Ab " * 5000, "y")]
    docs = spark.createDataFrame(docs, "doc_id int, text string, n_words string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    for options in ({}, {"block_chars": 20, "shard_words": 100}):  # one block, and several passes over small shards
        for row in mark_passages(docs, bench, window=5, **options).collect():
            n, covered, found = search_by_hand(row.text, items, 5)
            got = {k for s in row.passages.hits for k in range(s.start, s.end)}
            assert (row.passages.n_words, got, row.passages["items"]) == (n, covered, found)


def test_contaminated_rows_go_and_clean_ones_stay(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    docs = spark.createDataFrame([(1, passage + " own" * 247), (2, passage + " own" * 248), (3, None), (3, None)],
                                 "doc_id int, text string")
    bench = spark.createDataFrame([(1, passage.upper())], "item_id int, text string")
    assert sorted(r.doc_id for r in drop_contaminated(docs, bench).collect()) == [2, 3, 3]
    assert drop_contaminated(docs, bench.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), bench).count() == 0
