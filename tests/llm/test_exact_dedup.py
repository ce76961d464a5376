import hashlib
from collections import Counter

from lakeloom.llm.exact_dedup import exact_duplicates


def test_groups_match_a_dictionary(spark):
    base = "é" * 40 + "x" * 900
    texts = ["", None, "a", "a", "a ", base, base, base + "y", base[:-1], base + "y", "b" * 64, "b" * 64, "b" * 65,
             "b" * 20, "A", base * 30, base * 30, base * 30 + "z"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, size string")
    rows = {r.doc_id: r for r in exact_duplicates(docs, first=4, growth=3).collect()}
    sizes = Counter(t or "" for t in texts)
    for i, t in enumerate(texts):
        r = rows[i]
        largest = max(k for k, other in enumerate(texts) if (other or "") == (t or ""))
        assert (r.keep_id, r.group_size, r.kept) == (largest, sizes[t or ""], i == largest)
        assert r.text_sha256 == hashlib.sha256((t or "").encode()).hexdigest()


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "t"), (1, "t"), (1, "u"), (None, "t"), (None, "v"), (None, "v")],
                                 "doc_id int, text string")
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs).collect())
    assert got == {(1, 1, 3, True): 2, (1, 1, 1, True): 1, (None, 1, 3, False): 1, (None, None, 2, True): 2}
    assert exact_duplicates(docs.limit(0)).count() == 0
