"""Property checks: random text against plain-Python models, and results that
must not depend on how the input is partitioned."""

import collections
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakeloom.plans import counting, social, warehouse

BLANKS = [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x85", "\xa0", " ", "　", "  "]
WORDS = st.sampled_from(["a", "A", "b,", "Ёж", "ёж", "x-y", "[", "]", ":", "'s", "jupyter-u1", "claim-u2", "/", "-"])
TEXT = st.lists(st.one_of(WORDS, st.sampled_from(BLANKS)), max_size=12).map("".join)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_word_counts_sum_to_python_tokens(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.word: r.n for r in counting.word_count(df).collect()}
    expected = collections.Counter(w for v in lines for w in v.lower().split())
    assert got == dict(expected)
    assert sum(got.values()) == sum(len(v.split()) for v in lines)
    cased = {r.word: r.n for r in counting.word_count(df, lower=False, ws_chars=counting.ASCII_WS_CHARS).collect()}
    assert cased == dict(collections.Counter(w for v in lines for w in re.split(r"[ \t\n\r\f]+", v) if w))


NAMES = st.text("abcXYZ019", min_size=1, max_size=6)


@SETTINGS
@given(st.lists(st.tuples(NAMES, NAMES, st.integers(1, 9999), TEXT.map(str.strip)), min_size=1, max_size=6))
def test_header_fields_come_back(spark, parts):
    # log lines assembled at random for the test
    df = spark.createDataFrame([(f"[I 2024-01-05 10:00:00.123 {service} {kind}:{code}] {text}", None)
                                for service, kind, code, text in parts], "log string, kubernetes string")
    got = [(r.service, r.event_type, r.event_code, r.message) for r in warehouse.parse_log_lines(df).collect()]
    assert got == [(service, kind, str(code), text) for service, kind, code, text in parts]


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    raw = warehouse.read_raw_logs(spark, odd_dir)
    one = warehouse.event_frequency(warehouse.activity_facts(raw.coalesce(1))).collect()
    many = warehouse.event_frequency(warehouse.activity_facts(raw.repartition(13))).collect()
    assert one == many
    walls = social.read_walls(spark, odd_dir)
    a = social.top_posts(social.posts(walls.coalesce(1))).collect()
    b = social.top_posts(social.posts(walls.repartition(7))).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


PIECES = st.sampled_from([";", '"', '""', "\n", "\r\n", " ", "\t", "a", "Ж", "\\", "N", ",", "'", ""])
CELL = st.one_of(st.none(), st.lists(PIECES, max_size=6).map("".join))


@SETTINGS
@given(st.lists(st.tuples(CELL, CELL, CELL, CELL, CELL), min_size=1, max_size=5))
def test_csv_round_trip_is_lossless(spark, rows):
    # cell values assembled at random for the test
    import tempfile

    from lakeloom.sources import csv

    df = spark.createDataFrame(rows, warehouse.RAW_LOG_SCHEMA)
    path = tempfile.mkdtemp(prefix="csv-prop-") + "/t"
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path, warehouse.RAW_LOG_SCHEMA).collect()
    assert collections.Counter(map(tuple, back)) == collections.Counter(map(tuple, rows))


DAYS = st.lists(st.tuples(st.sampled_from(["S", "T"]), st.integers(0, 40),
                          st.floats(1, 100, allow_nan=False).map(lambda x: round(x, 2))),
                min_size=1, max_size=25, unique_by=lambda t: (t[0], t[1]))


@SETTINGS
@given(DAYS)
def test_trailing_windows_match_python(spark, series):
    import datetime
    import statistics

    from lakeloom.operators.windows import rolling_stats
    from lakeloom.plans.markets import LONG_HORIZONS

    horizons = {"1d": 1, "2d": 2, "1w": 7, **LONG_HORIZONS}
    base = datetime.date(2024, 1, 1)
    df = spark.createDataFrame([(s, base + datetime.timedelta(days=d), p) for s, d, p in series],
                               "base_symbol string, date date, base_price double")
    got = {(r.base_symbol, r.date): r.asDict() for r in rolling_stats(df, "base_symbol", "date", "base_price",
                                                                       horizons).collect()}
    for s, d, _ in series:
        row = got[(s, base + datetime.timedelta(days=d))]
        for name, n in horizons.items():
            frame = [p for s2, d2, p in series if s2 == s and d - (n + 1) <= d2 <= d - 1]
            mean = statistics.fmean(frame) if frame else None
            std = statistics.stdev(frame) if len(frame) > 1 else None
            assert (row[f"mean_{name}"] is None) == (mean is None)
            if mean is not None:
                assert abs(row[f"mean_{name}"] - mean) < 1e-9
            assert (row[f"std_{name}"] is None) == (std is None)
            if std is not None:
                assert abs(row[f"std_{name}"] - std) < 1e-7
                assert abs(row[f"cv_{name}"] - std / mean) < 1e-7
