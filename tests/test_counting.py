import collections
import csv

import pyarrow.parquet as pq
import pytest

from lakeloom.plans import counting


def _lines(table_dir, name):
    return pq.read_table(f"{table_dir}/{name}.parquet").column("value").to_pylist()


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_word_count_matches_python_split(spark, sf_dir, odd_dir, which):
    d = sf_dir if which == "sf" else odd_dir
    got = {r.word: r.n for r in counting.word_count_query(spark, d).collect()}
    expected = collections.Counter(w for line in _lines(d, "text_lines") for w in line.lower().split())
    assert got == dict(expected)


def test_word_count_cased_ascii_blanks(spark, odd_dir):
    import re

    got = {r.word: r.n for r in counting.word_count_cased_query(spark, odd_dir).collect()}
    expected = collections.Counter(w for line in _lines(odd_dir, "text_lines")
                                   for w in re.split(r"[ \t\n\r\f]+", line) if w)
    assert got == dict(expected)


def test_word_count_small_case(spark):
    df = spark.createDataFrame([("A a  a,",), (" b　B\t",)], "value string")
    got = {r.word: r.n for r in counting.word_count(df).collect()}
    assert got == {"a": 2, "a,": 1, "b": 2}


@pytest.mark.parametrize("header", [True, False])
def test_rating_histogram_matches_csv_module(spark, odd_dir, header):
    from pyspark.sql import Observation

    obs = Observation("bad")
    got = {r.rating: r.n for r in counting.rating_histogram(
        counting.read_table(spark, odd_dir, "review_lines"), header=header, observation=obs).collect()}
    expected, bad = collections.Counter(), 0
    for line in _lines(odd_dir, "review_lines"):
        if header and line == counting.REVIEW_HEADER:
            continue
        row = next(csv.reader([line]), [])
        if len(row) >= 2:
            expected[row[1]] += 1
        else:
            bad += 1
    assert got == dict(expected)
    assert obs.get["n_bad"] == bad


def test_rating_header_and_quotes(spark):
    # review lines made up for the test
    df = spark.createDataFrame([("Review,Rating",), ('"good, clean",5',), ("bad,1",), ("",), ("x, 5",)], "value string")
    assert {r.rating: r.n for r in counting.rating_histogram(df).collect()} == {"5": 1, "1": 1, " 5": 1}
    assert counting.rating_histogram(df, header=False).filter("rating = 'Rating'").count() == 1


def test_number_parsing(spark):
    values = ["1", " 2.5 ", "-.5", "1e3", "1,234.5", "?", "", "nan", "Infinity", "1e400", "1d", "N/A", None, "+3."]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(counting.parse_number(df.v)).collect()]
    assert got == [1.0, 2.5, -0.5, 1000.0, None, None, None, None, None, None, None, None, None, 3.0]


def test_top_coins_ties_by_coin_descending(spark):
    # coin rows made up for the test
    df = spark.createDataFrame([("aaa", "10"), ("bbb", "10"), ("ccc", "?")], "coin string, volume_24h string")
    rows = counting.top_coins(df).collect()
    assert [r.coin for r in rows] == ["bbb", "aaa"]
    assert counting.coin_bad_records(df).first().n_bad == 1


def test_text_inputs_listed_twice_count_twice(spark, sf_dir):
    p = f"{sf_dir}/text_lines.parquet"
    once = {r.path: r.n_lines for r in counting.lines_per_path(counting.read_text_inputs(spark, [p])).collect()}
    twice = {r.path: r.n_lines for r in counting.lines_per_path(counting.read_text_inputs(spark, [p, p])).collect()}
    assert twice == {k: 2 * v for k, v in once.items()}


def test_text_files_source(spark, scratch):
    for name, body in (("a.txt", "x y\nz\n"), ("b.txt", "w\n")):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(body)
    lines = counting.read_text_inputs(spark, [f"{scratch}/*.txt"], fmt="text")
    got = {r.path.rsplit("/", 1)[1]: r.n_lines for r in counting.lines_per_path(lines).collect()}
    assert got == {"a.txt": 2, "b.txt": 1}
