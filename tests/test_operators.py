import pytest
from pyspark.sql import functions as F

from lakeloom.operators.nested import expand_struct
from lakeloom.operators.relational import profile_text_columns, top_n, value_counts
from lakeloom.operators.sql import sql_over_frames, sql_with_params
from lakeloom.plans import social


def test_sql_over_named_frames(spark):
    df = spark.createDataFrame([("out",), ("err",), ("out",)], "stream string")
    rows = sql_over_frames(spark, "SELECT stream, count(*) AS n FROM {logs} GROUP BY stream", logs=df).collect()
    assert {r.stream: r.n for r in rows} == {"out": 2, "err": 1}


def test_sql_params_are_bound(spark):
    # names made up for the test
    df = spark.createDataFrame([("o'neil",), ("x",)], "name string")
    df.createOrReplaceTempView("people_test")
    rows = sql_with_params(spark, "SELECT name FROM IDENTIFIER(:t) WHERE name = :v",
                           {"t": "people_test", "v": "o'neil"}).collect()
    assert [r.name for r in rows] == ["o'neil"]


def test_expand_struct(spark):
    df = spark.createDataFrame([(1, (2, 3))], "a int, s struct<x:int, y:int>")
    assert expand_struct(df, "s").columns == ["a", "x", "y"]
    clash = spark.createDataFrame([(1, (2,))], "x int, s struct<x:int>")
    with pytest.raises(ValueError):
        expand_struct(clash, "s")


def test_text_profile(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "c string")
    r = profile_text_columns(df, ["c"]).first()
    assert (r.column, r["count"], r.distinct, r.top, r.top_freq) == ("c", 3, 2, "a", 2)
    empty = spark.createDataFrame([(None,), (None,)], "c string")
    r = profile_text_columns(empty, ["c"]).first()
    assert (r["count"], r.distinct, r.top, r.top_freq) == (0, 0, None, None)


def test_top_n_and_value_counts(spark):
    df = spark.createDataFrame([("x",), ("y",), ("x",), ("z",)], "k string")
    counts = value_counts(df, "k")
    rows = top_n(counts, 2, [F.desc("n"), F.asc("k")]).orderBy("rank").collect()
    assert [(r.rank, r.k, r.n) for r in rows] == [(1, "x", 2), (2, "y", 1)]


def test_wall_json_files_keep_their_path(spark, scratch):
    # a wall file made up for the test
    doc = ('{"count": 1, "groups": [{"id": 1, "name": "G", "screen_name": "g", "type": "group"}], '
           '"items": [{"id": 5, "date": 1700000000, "text": "hi", "likes": {"count": 2}}]}')
    for name in ("g-2023-01-01-00-00-00-000001", "g-2023-01-02-00-00-00-000001"):
        import os
        os.makedirs(f"{scratch}/{name}/walls")
        with open(f"{scratch}/{name}/walls/wall_owner_id_1.json", "w") as f:
            f.write(doc)
    walls = social.read_walls_json(spark, f"{scratch}/*/walls/*.json")
    assert walls.count() == 2
    assert all(r.file_key.endswith("wall_owner_id_1.json") for r in walls.collect())
    assert social.posts(walls).count() == 1
