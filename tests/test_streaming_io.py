import collections
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeloom.plans import social, warehouse
from lakeloom.sources import csv
from lakeloom.streaming import log_ingest, wall_posts


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def _split_into_files(table_path, out_dir, parts):
    t = pq.read_table(table_path)
    os.makedirs(out_dir, exist_ok=True)
    size = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * size, size), name)
        names.append(name)
    return names


def test_log_stream_resumes_without_loss_or_doubles(spark, odd_dir, scratch):
    staged = _split_into_files(f"{odd_dir}/hub_log_lines.parquet", f"{scratch}/staged", 5)
    src = f"{scratch}/src"
    os.makedirs(src)
    for name in staged[:2]:
        os.rename(name, os.path.join(src, os.path.basename(name)))
    table, ckpt = f"{scratch}/facts", f"{scratch}/ckpt"
    log_ingest.ingest_all(spark, src, table, ckpt, max_files_per_trigger=1)
    for name in staged[2:]:  # more files arrive after a stop
        os.rename(name, os.path.join(src, os.path.basename(name)))
    got = log_ingest.ingest_all(spark, src, table, ckpt, max_files_per_trigger=2)
    expected = warehouse.facts_from_tables(spark, odd_dir)
    assert _bag(got) == _bag(expected)
    # a restart with nothing new changes nothing
    again = log_ingest.ingest_all(spark, src, table, ckpt)
    assert _bag(again) == _bag(expected)


def test_wall_posts_stream_matches_batch(spark, odd_dir, scratch):
    staged = _split_into_files(f"{odd_dir}/wall_snapshots.parquet", f"{scratch}/staged", 4)
    src = f"{scratch}/src"
    os.makedirs(src)
    table, ckpt = f"{scratch}/posts", f"{scratch}/ckpt"
    for step in (staged[:1], staged[1:3], staged[3:]):
        for name in step:
            os.rename(name, os.path.join(src, os.path.basename(name)))
        got = wall_posts.maintain_posts(spark, src, table, ckpt, max_files_per_trigger=1)
    expected = social.posts(social.read_walls(spark, odd_dir))
    assert _bag(got) == _bag(expected)
    assert got.count() == got.distinct().count()


def test_csv_keeps_blanks_quotes_and_nulls(spark, scratch):
    # values made up for the test
    rows = [("a;b", ' x "q" ', "l1\nl2", "", None)]
    df = spark.createDataFrame(rows, warehouse.RAW_LOG_SCHEMA)
    csv.write_csv(df, f"{scratch}/c")
    assert [tuple(r) for r in csv.read_csv(spark, f"{scratch}/c", warehouse.RAW_LOG_SCHEMA).collect()] == rows


def test_checked_load_writes_only_when_clean(spark, scratch):
    # fact rows made up for the test, one breaking three constraints
    cols = "timestamp timestamp_ntz, hub string, img string, host string, event_code int, " \
           "event_type string, log string, login string"
    bad = spark.createDataFrame([(None, "h" * 21, None, None, 1, "t", "l", "x" * 33)], cols)
    rep = {r.constraint: r.violations for r in warehouse.checked_load(bad, f"{scratch}/bad").collect()}
    assert rep == {"timestamp_not_null": 1, "hub_length": 1, "event_type_length": 0, "log_length": 0,
                   "login_not_null": 0, "login_length": 1}
    assert not os.path.exists(f"{scratch}/bad")
    good = spark.createDataFrame([(None, None, None, None, 1, "t", "l", "u")], cols).withColumn(
        "timestamp", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    warehouse.checked_load(good, f"{scratch}/good")
    assert spark.read.parquet(f"{scratch}/good").count() == 1
