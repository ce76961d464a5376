import collections

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeloom.plans import documents

SCHEMA = documents.STAFF_SCHEMA


def _docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_collection_load_is_idempotent(spark, scratch):
    # staff documents made up for the test
    emp = [("Prof ", "Dept", 0.5)]
    docs = _docs(spark, [(1, "A B C", emp), (1, "A B C", emp), (2, "X Y Z", None), (2, "X Y Z", []),
                         (3, "Q", [("P", None, None), ("R", None, None)]),
                         (3, "Q", [("R", None, None), ("P", None, None)])])
    coll, conflicts = documents.insert_documents(docs, f"{scratch}/c")
    assert coll.count() == 5  # repeats collapse; null vs [] and element order stay distinct
    assert conflicts.count() == 0
    coll2, conflicts2 = documents.insert_documents(docs, f"{scratch}/c")
    assert coll2.count() == 5
    assert conflicts2.count() == 5
    assert coll2.select("_id").distinct().count() == 5


def test_text_search_ignores_case_and_blanks(spark):
    # names made up for the test
    docs = _docs(spark, [(1, "Иванов  Пётр Сергеевич", None), (2, "ПЕТРОВ Иван", None), (3, "Sidorov-Ivanovich", None)])
    got = {r.Id for r in documents.text_search(docs, ["иванов"]).collect()}
    assert got == {1}
    got = {r.Id for r in documents.text_search(docs, ["ИВАН", "петров"]).collect()}
    assert got == {2}
    got = {r.Id for r in documents.text_search(docs, ["иван"], prefix=True).collect()}
    assert got == {1, 2}
    assert {r.Id for r in documents.text_search(docs, ["ivanovich"]).collect()} == {3}


def test_course_lookup_nests_sorted_and_empty(spark):
    docs = _docs(spark, [(1, "A", None), (2, "B", None)])
    courses = spark.createDataFrame([(1, "A", "Zeta"), (1, "A", "Alpha"), (1, "A", "Alpha"), (None, "N", "Orphan")],
                                    "Id bigint, FullName string, Course string")
    rows = {r.Id: r.related_courses for r in documents.course_lookup(docs, courses).collect()}
    assert [c.Course for c in rows[1]] == ["Alpha", "Alpha", "Zeta"]
    assert rows[2] == []


def test_position_counts_brute_force(spark, odd_dir):
    docs = documents.read_staff(spark, odd_dir)
    got = [(r.Position, r.n) for r in documents.position_counts(docs).collect()]
    seen, counts = set(), collections.Counter()
    for d in pq.read_table(f"{odd_dir}/staff_records.parquet").to_pylist():
        key = repr(d)
        if key in seen:
            continue
        seen.add(key)
        for e in d["Employments"] or []:
            counts[e["Position"]] += 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:10]
    assert got == expected


def test_duplicate_names_and_by_name(spark, odd_dir):
    docs = documents.read_staff(spark, odd_dir)
    dupes = documents.duplicate_names(docs).collect()
    for r in dupes:
        assert documents.by_name(docs, r.FullName).select("Id").distinct().count() == r.n_ids
    assert documents.by_name(docs, "no such name").count() == 0


def test_busiest_slots_distinguishes_dashes(spark):
    t = spark.createDataFrame([("09:30–11:05",), ("09:30-11:05",), ("09:30–11:05",), (None,)],
                              "TimeIntervalString string")
    rows = documents.busiest_slots(t).collect()
    assert [(r.rank, r.TimeIntervalString, r.n) for r in rows] == [(1, "09:30–11:05", 2), (2, "09:30-11:05", 1)]


def test_flag_counts_keep_null_group(spark):
    t = spark.createDataFrame([(None, True), (True, False), (None, True)], "AllDay boolean, HasEducators boolean")
    rows = {(r.AllDay, r.HasEducators): r.n for r in documents.timetable_flag_counts(t).collect()}
    assert rows == {(None, True): 2, (True, False): 1}


def test_staff_json_array_source(spark, scratch):
    # documents made up for the test
    path = f"{scratch}/staff.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write('[\n {"Id": 1, "FullName": "A B", "Employments": [{"Position": "P", "Department": "D", "Rate": 1.0}]},\n'
                ' {"Id": 2, "FullName": "C D", "Employments": []}\n]\n')
    docs = documents.read_staff_json(spark, path)
    assert sorted(r.Id for r in docs.collect()) == [1, 2]
    assert docs.filter(F.size("Employments") == 0).count() == 1


def test_search_folds_case_fully(spark):
    # names made up for the test
    tokens = spark.createDataFrame([("Anna Straße",), ("ANNA STRASSE",)], "n string").select(
        documents.name_tokens(F.col("n")).alias("t")).collect()
    assert [r.t for r in tokens] == [["anna", "strasse"]] * 2
