import collections
import datetime
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeloom.operators.nested import explode_pairs, flatten_structs
from lakeloom.plans import social


# Wall files in these tests are made up for the test.
def _walls(spark, rows):
    return spark.createDataFrame(rows, social.WALL_SCHEMA)


def _item(i, date=1_700_000_000, text="t", c=1, l=2, r=3):
    return (i, -1, 5, date, "post", text, (c,), (l,), (r,), None)


def test_pairs_are_products_per_file(spark):
    g = [(1, "Alpha Club", "a", "group"), (2, "Beta", "b", "page")]
    walls = _walls(spark, [("f1", 1, g, [_item(1), _item(2), _item(3)]),
                           ("f2", 1, [], [_item(4)] * 3),
                           ("f3", 1, None, [_item(5)]),
                           ("f4", 1, g, None)])
    pairs = social.group_post_pairs(walls)
    assert pairs.count() == 6
    assert pairs.columns[:3] == ["file_key", "groups_id", "groups_name"]
    assert "items_comments_count" in pairs.columns and "items_views_count" in pairs.columns
    assert pairs.filter("items_views_count IS NOT NULL").count() == 0


def test_flatten_one_level_per_step(spark):
    df = spark.createDataFrame([((1, (2,)), 3)], "a struct<x:int, y:struct<z:int>>, b int")
    one = flatten_structs(df)
    assert one.columns == ["b", "a_x", "a_y"]
    assert dict(one.dtypes)["a_y"].startswith("struct")
    assert flatten_structs(df, depth=2).columns == ["b", "a_x", "a_y_z"]
    assert flatten_structs(df, prefix="p_").columns == ["b", "p_x", "p_y"]


def test_flatten_rejects_duplicates(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<x:int>, a_x int")
    with pytest.raises(ValueError):
        flatten_structs(df)


def test_posts_per_group_equals_pair_counts(spark, odd_dir):
    walls = social.read_walls(spark, odd_dir)
    pairs = social.group_post_pairs(walls).groupBy("groups_name", "groups_type").count()
    got = {(r.groups_name, r.groups_type): r.n for r in social.posts_per_group(walls).collect()}
    assert got == {(r.groups_name, r.groups_type): r["count"] for r in pairs.collect()}


def test_posts_keep_changed_counters(spark):
    g = [(1, "G", "g", "group")]
    walls = _walls(spark, [("f1", 1, g, [_item(1, c=1), _item(1, c=1)]),
                           ("f2", 1, g + g, [_item(1, c=2)]),
                           ("f3", 1, [], [_item(9)])])
    rows = social.posts(walls).collect()
    assert sorted(r.comments for r in rows) == [1, 2]


def _count(item, key):
    return item[key]["count"] if item[key] is not None else None


def _likes_order(t):
    date, text, comments, likes, reposts = t
    return (-(likes if likes is not None else -1), date or datetime.datetime.max,
            (text is None, text or ""), -(comments or -1), -(reposts or -1))


def _model_posts(table_dir):
    out = set()
    for w in pq.read_table(f"{table_dir}/wall_snapshots.parquet").to_pylist():
        if not w["groups"] or not w["items"]:
            continue
        for i in w["items"]:
            date = None if i["date"] is None else datetime.datetime(1970, 1, 1) + datetime.timedelta(seconds=i["date"])
            out.add((date, i["text"], _count(i, "comments"), _count(i, "likes"), _count(i, "reposts")))
    return out


def test_posts_and_reports_brute_force(spark, odd_dir):
    p = social.posts(social.read_walls(spark, odd_dir))
    rows = p.collect()
    model = _model_posts(odd_dir)
    assert {tuple(r) for r in rows} == model and len(rows) == len(model)

    words = collections.Counter(w for (_, t, *_r) in model if t is not None for w in t.split(" ") if len(w) > 3)
    got = {r.word: r.n for r in social.post_word_freq(p, 2, 1000).collect()}
    assert got == {w: n for w, n in words.items() if 2 <= n <= 1000}

    pairs = [(l, r) for (_, _, c, l, r) in model if l is not None and r is not None]
    n = len(pairs)
    mx, my = sum(a for a, _ in pairs) / n, sum(b for _, b in pairs) / n
    cov = sum((a - mx) * (b - my) for a, b in pairs)
    corr = cov / math.sqrt(sum((a - mx) ** 2 for a, _ in pairs) * sum((b - my) ** 2 for _, b in pairs))
    assert social.engagement_correlation(p).first().corr_likes_reposts == pytest.approx(corr)

    top = social.top_posts(p).filter("metric = 'likes'").orderBy("rank").collect()
    expected = sorted(model, key=_likes_order)[:5]
    assert [tuple(r)[2:] for r in top] == [tuple(e) for e in expected]


def test_correlation_null_for_tiny_input(spark):
    p = spark.createDataFrame([(None, "x", 1, 2, 3)], "date timestamp, text string, comments bigint, likes bigint, reposts bigint")
    r = social.engagement_correlation(p).first()
    assert r.corr_likes_reposts is None and r.n_rows == 1


def test_posts_by_group_text_filters_pairs(spark):
    g = [(1, "Night Owls", "n", "group"), (2, "Early Birds", "e", "group"), (3, None, "x", "group")]
    walls = _walls(spark, [("f1", 1, g, [_item(7), _item(8), _item(7)])])
    rows = social.posts_by_group_text(walls, 7, "Owls").collect()
    assert len(rows) == 2 and {r.groups_name for r in rows} == {"Night Owls"}


def test_explode_pairs_keeps_duplicates(spark):
    df = spark.createDataFrame([("k", [1, 1], ["a", "b"])], "k string, l array<int>, r array<string>")
    assert explode_pairs(df, "l", "r", keep=("k",)).count() == 4


def test_weekday_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([(1_700_000_000,), (0,), (-86_400,)], "s long").select(
        F.timestamp_seconds("s").alias("t"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        got = [r[0] for r in df.select(social.utc_weekday(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [3, 5, 4]  # Tuesday 2023-11-14, Thursday 1970-01-01, Wednesday 1969-12-31


def test_correlation_without_variance_is_null(spark):
    rows = spark.createDataFrame([(1, 2, 3), (1, 5, 4)], "likes int, reposts int, comments int")
    got = social.engagement_correlation(rows).first()
    assert (got.corr_likes_reposts, got.corr_likes_comments, got.n_rows) == (None, None, 2)
