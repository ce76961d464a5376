"""Jobs that must keep working when stores, tables and streams grow, or when a task runs twice."""

import pathlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lakeloom.operators.relational import profile_text_columns
from lakeloom.plans import documents, lake, markets, warehouse, wide
from lakeloom.streaming import log_ingest


def test_store_is_listed_folder_by_folder(spark, tmp_path, monkeypatch):
    keys = [f"deep/{i}/{j}/{i}{j}.json" for i in range(4) for j in range(3)] + ["top.txt", "deep/.hidden", "other/x y/é"]
    for key in keys:
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_bytes(key.encode())
    (tmp_path / "empty").mkdir()
    root, listings = f"file://{tmp_path}", []
    real = lake.checkpointed
    monkeypatch.setattr(lake, "checkpointed", lambda df: listings.append(df.rdd.getNumPartitions()) or real(df))
    got = {r.key: r.size for r in lake.list_store(spark, root).collect()}
    assert got == {key: len(key.encode()) for key in keys}
    assert listings[0] == 1 and max(listings) >= 12  # one deep folder, many tasks
    listings.clear()
    assert lake.store_manifest(spark, root, "other/x").count() == 1 and len(listings) == 3
    assert lake.list_store(spark, f"{root}/nowhere").isEmpty()


def test_two_attempts_at_one_object_leave_one(tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "k").write_bytes(b"abc")
    copy = lambda: lake._copy_batches(f"file://{tmp_path}/a", f"file://{tmp_path}/b", ".unfinished/")(iter([pd.DataFrame({"key": ["k"]})]))
    (tmp_path / "b" / ".unfinished").mkdir(parents=True)
    assert [r for frame in (*copy(), *copy()) for r in frame.status] == ["copied"] * 2
    assert (tmp_path / "b" / "k").read_bytes() == b"abc" and not [*(tmp_path / "b" / ".unfinished").iterdir()]


def test_sync_leaves_no_unfinished_copies(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "k").write_bytes(b"abc")
    missing = spark.createDataFrame([("k",), ("gone",)], "key string")
    assert lake.sync_missing(missing, f"file://{tmp_path}/a", f"file://{tmp_path}/b").count() == 2
    assert [p.name for p in (tmp_path / "b").iterdir()] == ["k"]


def test_violations_are_kept_after_both_outcomes(spark, sf_dir, tmp_path):
    facts = warehouse.facts_from_tables(spark, sf_dir).limit(20).withColumn("log", F.lit("x"))
    for name, login in (("good", "u1"), ("bad", "u" * 40)):
        path = f"{tmp_path}/{name}"
        shown = warehouse.checked_load(facts.withColumn("login", F.lit(login)).withColumn("hub", F.lit("h")), path)
        kept = spark.read.parquet(path + "_violations")
        assert sorted(kept.collect()) == sorted(shown.collect()) and kept.count() == 6
        assert pathlib.Path(path).exists() == (kept.where("violations > 0").isEmpty())


def test_a_day_without_a_declared_column_is_refused(spark, sf_dir, tmp_path):
    quotes = markets.quotes(spark, sf_dir).limit(5)
    quotes.write.parquet(f"{tmp_path}/1")
    quotes.drop("bid").write.parquet(f"{tmp_path}/2")
    for days in ([f"{tmp_path}/1", f"{tmp_path}/2"], [f"{tmp_path}/2", f"{tmp_path}/1"]):
        with pytest.raises(markets.SchemaMismatch, match="bid"):
            markets.load_quotes(spark, days)


def test_search_ignores_case_of_every_letter(spark):
    letters = [c for c in map(chr, range(0x20, 0x2FFFF)) if c.casefold() != c and not 0xD800 <= ord(c) < 0xE000]
    rows = spark.createDataFrame([(c, c.casefold()) for c in letters], "name string, folded string")
    assert rows.where(documents._fold(F.col("name")) != F.col("folded")).collect() == []
    docs = spark.createDataFrame([(1, "Maſt Ivan", None), (2, "Mas Tivan", None)], documents.STAFF_SCHEMA)
    assert [r.Id for r in documents.text_search(docs, ["MAST"]).collect()] == [1]


def test_long_texts_are_not_shuffled_for_a_profile(spark):
    rows = [("a" * 5000, "x")] * 3 + [("b" * 5000, None)] * 3 + [(f"{i}", None) for i in range(9)] + [(None, None)]
    got = {r.column: tuple(r)[1:] for r in profile_text_columns(spark.createDataFrame(rows, "t string, u string"), ["t", "u"]).collect()}
    assert got == {"t": (15, 11, "b" * 5000, 3), "u": (3, 1, "x", 3)}


def test_problem_hours_resume_and_count_late_lines(spark, sf_dir, tmp_path):
    lines = spark.read.parquet(f"{sf_dir}/hub_log_lines.parquet").limit(600).cache()
    everything = {tuple(r) for r in log_ingest.hour_counts(lines).collect()}
    work = [f"{tmp_path}/{part}" for part in ("in", "hours", "checkpoint")]
    for part in range(3):  # every hour is spread over all three deliveries
        lines.where(F.pmod(F.xxhash64("log", "time"), F.lit(3)) == part).write.mode("append").parquet(work[0])
        got = log_ingest.problem_hours(spark, *work, max_files_per_trigger=1)
    assert {tuple(r) for r in got.collect()} == everything
    assert {tuple(r) for r in log_ingest.problem_hours(spark, *work).collect()} == everything


def test_geo_history_from_files(spark, tmp_path):
    # rows made up for the test
    (tmp_path / "geo.csv").write_text('k,,1,"a, ""b""",,,,,,2024-01-01 00:00:00\nk,"",,,,,,,,2024-01-03 00:00:00\n'
                                      'k," Omsk",,,,,,,,2024-01-02 00:00:00\nk,,1,"a, ""b""",,,,,,2024-01-01 00:00:00\n')
    got = wide.row_history(wide.read_geo_csv(spark, str(tmp_path))).orderBy("valid_from").collect()
    assert [(r.valid_from.day, r.valid_to and r.valid_to.day, r.city, r.provcode, r.provname, r.ip) for r in got] == [
        (1, 2, None, "1", 'a, "b"', None), (2, 3, " Omsk", "1", 'a, "b"', None), (3, None, "", "1", 'a, "b"', None)]
