import re
import collections
import datetime
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeloom.functions import options as opt
from lakeloom.operators import ml
from lakeloom.operators.relational import profile_columns
from lakeloom.operators.windows import rolling_stats
from lakeloom.plans import markets


def test_rolling_frames_exclude_current_day(spark):
    days = [3, 4, 7, 8, 9]
    df = spark.createDataFrame([("S", datetime.date(2024, 1, d), float(d)) for d in days],
                               "base_symbol string, date date, base_price double")
    rows = {r["date"].day: r for r in rolling_stats(df, "base_symbol", "date", "base_price",
                                                     {"1d": 1}).collect()}
    assert [rows[d]["mean_1d"] for d in days] == [None, 3.0, None, 7.0, 7.5]
    assert [d for d in days if rows[d]["std_1d"] is not None] == [9]
    assert rows[9]["std_1d"] == pytest.approx(0.70710678)
    assert rows[9]["cv_1d"] == pytest.approx(0.70710678 / 7.5)


def test_rolling_uses_one_window_node(spark):
    df = spark.createDataFrame([("S", datetime.date(2024, 1, 1), 1.0)], "base_symbol string, date date, base_price double")
    plan = rolling_stats(df, "base_symbol", "date", "base_price")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window [") == 1


def test_out_of_money_flags(spark):
    df = spark.createDataFrame(
        [("call", 9.0, 10.0), ("call", 10.0, 10.0), ("put", 11.0, 10.0), ("put", 10.0, 10.0),
         ("other", 9.0, 10.0), ("call", None, 10.0)],
        "type string, base_price float, strike float")
    got = [r[0] for r in df.select(opt.out_of_money(F.col("type"), F.col("base_price"), F.col("strike"))).collect()]
    assert got == [1, 0, 1, 0, None, None]


def test_call_flag_and_moneyness(spark):
    df = spark.createDataFrame([("call", 0.0, 5.0), ("put", 2.0, 5.0), (None, 2.0, 5.0)],
                               "type string, base_price float, strike float")
    rows = df.select(opt.call_flag(F.col("type")).alias("c"),
                     opt.moneyness(F.col("strike"), F.col("base_price")).alias("m")).collect()
    assert [(r.c, r.m) for r in rows] == [(1, None), (0, 2.5), (None, 2.5)]


def test_spread_ratio_skips_zero_bids(spark):
    q = spark.createDataFrame([("A", 0.0, 1.0), ("B", 1.0, 1.5), ("C", None, 2.0)],
                              "base_symbol string, bid float, ask float")
    rows = markets.spread_ratio_top(q).collect()
    assert [(r.rank, r.base_symbol) for r in rows] == [(1, "B")]
    assert rows[0].ratio == pytest.approx(50.0)


def test_typed_load_rejects_wrong_stored_type(spark, scratch):
    cols = {f.name: pa.array([None], type=pa.string()) for f in markets.QUOTE_SCHEMA}
    cols["base_price"] = pa.array([1.0], type=pa.float64())  # double where float is declared
    path = os.path.join(scratch, "day=1")
    os.makedirs(path)
    pq.write_table(pa.table(cols), os.path.join(path, "part.parquet"))
    with pytest.raises(markets.SchemaMismatch):
        markets.load_quotes(spark, path)


def test_typed_load_registers_view(spark, sf_dir):
    markets.load_quotes(spark, f"{sf_dir}/option_quotes.parquet", view_name="quotes_view_test")
    assert spark.sql("SELECT count(*) FROM quotes_view_test").first()[0] == \
        spark.read.parquet(f"{sf_dir}/option_quotes.parquet").count()


def test_hash_split_is_stable_and_near_share(spark):
    df = spark.range(20000).select((F.col("id") % 7000).alias("k"), (F.col("id") % 3).alias("v"))
    a = ml.hash_split(df.repartition(3), 2024).groupBy("k", "v", "split").count()
    b = ml.hash_split(df.repartition(11), 2024).groupBy("k", "v", "split").count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    share = ml.hash_split(df, 2024).filter("split = 'test'").count() / 20000
    assert abs(share - 0.2) < 0.01
    assert ml.hash_split(df, 2024).count() == 20000


def test_regression_metrics_example(spark):
    pairs = spark.createDataFrame([(10.0, 12.0), (30.0, 24.0)], "label double, prediction double")
    r = ml.regression_metrics(pairs).first()
    assert r.n == 2 and r.wmape == pytest.approx(20.0) and r.rmse == pytest.approx(math.sqrt((4 + 36) / 2))
    zero = spark.createDataFrame([(1.0, 0.0), (-1.0, 0.0)], "label double, prediction double")
    assert ml.regression_metrics(zero).first().wmape is None


def test_one_hot_indicator_columns(spark):
    p = spark.createDataFrame(
        [("A", "Tech", "USA"), ("A", "Tech", "Canada"), ("B", None, "USA"), ("C", "Real Estate", None)],
        "Ticker string, Sector string, Country string")
    rows = {r.Ticker: r.asDict() for r in markets.sector_country_indicators(p).collect()}
    assert rows["A"]["country_usa"] == 1 and rows["A"]["country_canada"] == 1
    assert rows["B"]["sector_null"] == 1 and rows["C"]["sector_real_estate"] == 1
    assert rows["C"]["country_null"] == 1 and rows["B"]["sector_tech"] == 0


def test_volatility_features_bounds(spark, sf_dir):
    q = markets.quotes(spark, sf_dir)
    got = markets.quote_volatility_features(q)
    feats = markets.option_row_features(markets.top_symbol_quotes(q))
    lo, hi = feats.agg(F.min("date"), F.max("date")).first()
    expected = feats.filter((F.col("date") > F.lit(lo + datetime.timedelta(days=14))) & (F.col("date") <= F.lit(hi)))
    assert got.count() == expected.count()
    assert got.agg(F.min("date")).first()[0] > lo + datetime.timedelta(days=14)


def test_feature_table_has_no_nulls(spark, sf_dir):
    t = markets.option_feature_table(markets.quotes(spark, sf_dir), markets.profiles(spark, sf_dir))
    assert t.count() > 0
    assert t.na.drop().count() == t.count()


def test_quote_profile_matches_exact_stats(spark, sf_dir):
    import pandas as pd

    q = markets.quotes(spark, sf_dir)
    pdf = pd.read_parquet(f"{sf_dir}/option_quotes.parquet")
    for r in profile_columns(q, ["base_price", "bid", "t1_open_interest"]).collect():
        s = pdf[r.column].dropna().astype("float64").sort_values().reset_index(drop=True)
        assert r["count"] == len(s)
        assert r["mean"] == pytest.approx(s.mean()) and r["stddev"] == pytest.approx(s.std())
        assert (r["min"], r["max"]) == (s.min(), s.max())
        for q_, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            exact_rank = math.ceil(q_ * len(s))
            ranks = [i + 1 for i, v in enumerate(s) if v == r[name]]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * len(s)


def test_contract_volume_appends(spark, sf_dir, scratch):
    q = markets.quotes(spark, sf_dir)
    first = markets.append_contract_volume(q, f"{scratch}/cv").count()
    markets.append_contract_volume(q, f"{scratch}/cv")
    assert spark.read.parquet(f"{scratch}/cv").count() == 2 * first


def test_sorted_table_keeps_rows(spark, sf_dir, scratch):
    q = markets.quotes(spark, sf_dir)
    stored = markets.sorted_quote_table(q, f"{scratch}/sorted")
    assert stored.exceptAll(q).count() == 0 and q.exceptAll(stored).count() == 0
    # each file holds one contiguous key range
    ranges = (stored.withColumn("f", F.input_file_name()).groupBy("f")
              .agg(F.min("base_symbol").alias("lo"), F.max("base_symbol").alias("hi"))
              .orderBy("lo").collect())
    for a, b in zip(ranges, ranges[1:]):
        assert a.hi <= b.lo


@pytest.mark.parametrize("query", ["option_price_forest_cv", "option_price_linear_cv"])
def test_models_beat_mean_predictor(spark, sf_dir, query):
    r = getattr(markets, query + "_query")(spark, sf_dir).first()
    table = markets.option_feature_table(markets.quotes(spark, sf_dir), markets.profiles(spark, sf_dir))
    split = ml.hash_split(table, markets.SEED)
    mean = split.filter("split = 'train'").agg(F.avg("bid_ask_mean")).first()[0]
    base = ml.regression_metrics(split.filter("split = 'test'").select(
        F.col("bid_ask_mean").alias("label"), F.lit(mean).alias("prediction"))).first()
    assert r.n_test == base.n
    assert r.rmse < base.rmse
    if query == "option_price_forest_cv":
        assert r.num_trees in (5, 10) and r.max_depth in (1, 2)


def test_split_depends_on_content_only(spark, sf_dir, scratch):
    q = markets.quotes(spark, sf_dir).limit(3000)
    q.repartition(1).write.parquet(f"{scratch}/one")
    spark.read.parquet(f"{scratch}/one").repartition(3).write.parquet(f"{scratch}/three")
    one, three = (collections.Counter(map(tuple, markets.quote_train_test_split(markets.load_quotes(
        spark, f"{scratch}/{name}")).collect())) for name in ("one", "three"))
    assert one == three and sum(one.values()) == 3000


def test_folds_differ_by_one_row_at_most(spark):
    for rows, parts in ((4, 4), (4, 1), (101, 7), (5, 9)):
        df = spark.range(rows).repartition(parts).persist()
        sizes = [r["count"] for r in ml.deal_folds(df, 4).groupBy("fold").count().collect()]
        assert len(sizes) == 4 and sum(sizes) == rows and max(sizes) - min(sizes) <= 1


def test_every_quote_file_is_checked(spark, sf_dir, scratch):
    q = markets.quotes(spark, sf_dir).limit(5)
    q.write.parquet(f"{scratch}/days/1")
    q.withColumn("last", F.col("last").cast("double")).write.parquet(f"{scratch}/days/2")
    q.write.parquet(f"{scratch}/days/3")
    assert markets.load_quotes(spark, [f"{scratch}/days/1", f"{scratch}/days/3"]).count() == 10
    with pytest.raises(markets.SchemaMismatch):
        markets.load_quotes(spark, [f"{scratch}/days/1", f"{scratch}/days/2"])
