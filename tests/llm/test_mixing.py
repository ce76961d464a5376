import re

from lakeloom.llm.mixing import mix_sources, source_mix_query, source_targets


def targets_by_hand(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    budget, full = 1.5 * sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in full]
        rest = budget - sum(2 * sizes[s] for s in full)
        level = rest / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not above:
            return {s: 2 * sizes[s] if s in full else weight[s] * level for s in order}
        full |= above


def test_targets_match_repeated_sharing(spark):
    for sizes in ({"a": 10, "B": 500, "c": 3, None: 40, "é": 7, "d": 0}, {"only": 9}, {"x": 0, "y": 0}):
        rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size bigint")
        got = {r.source: r.target for r in source_targets(rows).collect()}
        expected = targets_by_hand(sizes)
        assert got.keys() == expected.keys()
        assert all(abs(got[s] - expected[s]) < 1e-6 for s in expected)


def test_query_counts_words_and_stays_near_targets(spark, sf_dir):
    rows = source_mix_query(spark, sf_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    taken, target = {}, {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or ""))
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
    assert abs(sum(taken.values()) / sum(target.values()) - 1) < 0.1
    assert {tuple(r) for r in rows} == {tuple(r) for r in source_mix_query(spark, sf_dir).collect()}


def test_mix_repeats_rows_and_keeps_columns(spark):
    docs = spark.createDataFrame(
        [(1, "a b", "s", 1), (1, "a b", "s", 1), (2, None, None, 2), (3, "", "t", 3), (None, "x y z", None, 4)],
        "doc_id int, text string, source string, rate int")
    mixed = mix_sources(docs, share=2.0)
    assert mixed.columns == docs.columns
    rows = [tuple(r) for r in mixed.collect()]
    assert rows.count((1, "a b", "s", 1)) == 4 and rows.count((None, "x y z", None, 4)) == 2
    assert mix_sources(docs.limit(0)).count() == 0
