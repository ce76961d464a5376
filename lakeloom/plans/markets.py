"""Option quote analytics: typed load, indicators, daily series, features, models.

Input tables: ``option_quotes`` (one row per contract and trading day; dates
are ``MM/dd/yyyy`` text) and ``ticker_profiles`` (sector, industry, country and
market capitalisation per ticker).

Aggregates use Spark's partial (map-side) aggregation, so a symbol holding a
large share of the quotes costs one partial row per task, not a hot reducer.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.window import Window

from lakeloom.functions import options as opt
from lakeloom.operators import ml
from lakeloom.operators.relational import profile_columns, top_n
from lakeloom.operators.windows import rolling_stats
from lakeloom.session import checkpointed, shared_dir
from lakeloom.sinks.tables import write_clustered
from lakeloom.sources.csv import read_delimited
from lakeloom.sources.tables import read_table, table_path

# Declared schema of the daily quote files, in stored column order.
QUOTE_SCHEMA = T.StructType([
    T.StructField("base_symbol", T.StringType()),
    T.StructField("base_price", T.FloatType()),
    T.StructField("flags", T.StringType()),
    T.StructField("option_symbol", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("expiration", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("strike", T.FloatType()),
    T.StructField("last", T.FloatType()),
    T.StructField("bid", T.FloatType()),
    T.StructField("ask", T.FloatType()),
    T.StructField("volume", T.FloatType()),
    T.StructField("open_interest", T.IntegerType()),
    T.StructField("t1_open_interest", T.IntegerType()),
    T.StructField("iv_mean", T.FloatType()),
    T.StructField("iv_bid", T.FloatType()),
    T.StructField("iv_ask", T.FloatType()),
    T.StructField("delta", T.FloatType()),
    T.StructField("gamma", T.FloatType()),
    T.StructField("theta", T.FloatType()),
    T.StructField("vega", T.FloatType()),
    T.StructField("aka", T.StringType()),
])
NUMERIC_QUOTE_COLUMNS = (
    "base_price", "strike", "last", "bid", "ask", "volume", "open_interest",
    "t1_open_interest", "iv_mean", "iv_bid", "iv_ask", "delta", "gamma", "theta", "vega",
)
FEATURE_COLUMNS = (
    "base_symbol", "base_price", "option_symbol", "type", "is_call_option", "date",
    "expiration_date", "day", "month", "year", "days_diff", "weeks_diff",
    "bid_ask_mean", "strike", "strike_over_base", "out_of_money", "volume",
)
MODEL_SYMBOLS = 10
REPORT_SYMBOLS = 20
WARMUP_DAYS = 14
SEED = 2024


class SchemaMismatch(ValueError):
    """A stored column cannot be read under its declared type."""


# --------------------------------------------------------------------------- loading

def _schema_problems(found: dict[str, T.DataType]) -> list[str]:
    return [f"{f.name}: stored {found.get(f.name)}, declared {f.dataType.simpleString()}"
            for f in QUOTE_SCHEMA if found.get(f.name) != f.dataType]


def _file_problems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each Parquet file in ``file``, how its own footer departs from the declared schema."""
    from pyarrow import fs, parquet

    for batch in batches:
        problems = []
        for uri in batch["file"].to_pylist():
            store, path = fs.FileSystem.from_uri(uri)
            types = {f.name: f.type.value_type if pa.types.is_dictionary(f.type) else f.type
                     for f in parquet.read_schema(path, filesystem=store)}
            declared = {name: from_arrow_type(types[name]) for name in QUOTE_SCHEMA.names if name in types}
            problems.append("; ".join(_schema_problems(declared)))
        yield pa.RecordBatch.from_arrays([batch["file"], pa.array(problems, pa.string())], names=["file", "problems"])


def load_quotes(spark: SparkSession, path: str | Sequence[str], view_name: str | None = None,
                every_file: bool = True) -> DataFrame:
    """Read quote files (a folder, a glob or a list of day folders) under the declared schema.

    The stored schema is checked first: a missing column or one stored with
    another type (for example ``double`` where ``float`` is declared) raises
    :class:`SchemaMismatch` instead of being cast silently or read as nulls.
    Every file's own footer is read, in tasks; with ``every_file`` off, one
    file's stands for all, which saves that pass on folders loaded before.
    Columns come in declared order.
    With ``view_name`` the rows are published as a temporary view.
    """
    stored = spark.read.parquet(*([path] if isinstance(path, str) else path))
    problems = _schema_problems({f.name: f.dataType for f in stored.schema})
    if not problems and every_file:
        files = [(f,) for f in stored.inputFiles()]
        tasks = min(len(files), 4 * spark.sparkContext.defaultParallelism)
        wrong = spark.createDataFrame(files, "file string").repartition(max(1, tasks)).mapInArrow(
            _file_problems, "file string, problems string").where("problems <> ''").orderBy("file").first()
        problems = [f"{wrong.file}: {wrong.problems}"] if wrong else []
    if problems:
        raise SchemaMismatch("; ".join(problems))
    df = stored.select(*[F.col(f.name) for f in QUOTE_SCHEMA])
    if view_name:
        df.createOrReplaceTempView(view_name)
    return df


def quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_quotes(spark, table_path(base_dir, "option_quotes"), every_file=False)


def options_typed_load_query(spark: SparkSession, base_dir: str) -> DataFrame:
    load_quotes(spark, table_path(base_dir, "option_quotes"), view_name="option_quotes_typed")
    return spark.table("option_quotes_typed")


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticker_profiles")


# --------------------------------------------------------------------------- indicators

def options_kpis(q: DataFrame) -> DataFrame:
    return q.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.col("volume").cast("double")).alias("total_volume"),
        F.count_distinct("flags").alias("n_flags"),
        F.count_distinct("base_symbol").alias("n_symbols"),
    )


def options_kpis_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return options_kpis(quotes(spark, base_dir))


def date_span(q: DataFrame) -> DataFrame:
    d = opt.quote_date(F.col("date"))
    return q.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"))


def option_date_span_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_span(quotes(spark, base_dir))


def volume_by_type(q: DataFrame) -> DataFrame:
    return q.groupBy("type").agg(F.sum(F.col("volume").cast("double")).alias("total"))


def volume_by_type_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume_by_type(quotes(spark, base_dir))


def market_cap_by_group(p: DataFrame, keys=("Country", "Industry")) -> DataFrame:
    return (p.groupBy(*keys).agg(F.sum("MarketCap").alias("cap"))
            .orderBy(F.desc_nulls_last("cap"), *[F.asc_nulls_first(k) for k in keys]))


def market_cap_by_group_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return market_cap_by_group(profiles(spark, base_dir))


def market_cap_by_industry_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capitalisation by industry alone (the country sums added up)."""
    return market_cap_by_group(profiles(spark, base_dir), keys=("Industry",))


def spread_ratio_top(q: DataFrame, n: int = 10) -> DataFrame:
    """Symbols with the widest spread, ``(sum(ask) / sum(bid) - 1) * 100``."""
    sums = q.groupBy("base_symbol").agg(
        F.sum(F.col("ask").cast("double")).alias("asks"),
        F.sum(F.col("bid").cast("double")).alias("bids"))
    ratios = sums.filter(F.col("bids") > 0).select(
        "base_symbol", ((F.col("asks") / F.col("bids") - 1) * 100).alias("ratio"))
    ranked = top_n(ratios, n, [F.desc_nulls_last("ratio"), F.asc("base_symbol")])
    return ranked.select("rank", "base_symbol", "ratio")


def spread_ratio_top_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread_ratio_top(quotes(spark, base_dir))


def top_symbols(q: DataFrame, n: int = REPORT_SYMBOLS) -> DataFrame:
    """The ``n`` symbols with the most quote rows (ties by symbol)."""
    counts = (q.filter(F.col("base_symbol").isNotNull())
              .groupBy("base_symbol").agg(F.count(F.lit(1)).alias("n")))
    return top_n(counts, n, [F.desc("n"), F.asc("base_symbol")]).select("rank", "base_symbol", "n")


def top_symbols_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_symbols(quotes(spark, base_dir), REPORT_SYMBOLS)


def top_symbol_quotes(q: DataFrame, n: int = MODEL_SYMBOLS) -> DataFrame:
    """All quotes of the ``n`` most quoted symbols.

    The ``n`` symbols are fetched once and filter the quotes where they are read.
    """
    return q.filter(F.col("base_symbol").isin([r.base_symbol for r in top_symbols(q, n).collect()]))


def top_symbol_quotes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_symbol_quotes(quotes(spark, base_dir))


def industry_volume(q: DataFrame, p: DataFrame) -> DataFrame:
    """Traded volume per industry; every matching (quote, profile) pair counts.

    Volume is first reduced to one row per symbol, so the join moves one row
    per symbol instead of every quote.
    """
    per_symbol = q.groupBy("base_symbol").agg(F.sum(F.col("volume").cast("double")).alias("v"))
    joined = per_symbol.join(p.select("Ticker", "Industry"),
                             per_symbol["base_symbol"] == p["Ticker"], "inner")
    return (joined.groupBy("Industry").agg(F.sum("v").alias("total"))
            .orderBy(F.desc_nulls_last("total"), F.asc_nulls_first("Industry")))


def industry_volume_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return industry_volume(quotes(spark, base_dir), profiles(spark, base_dir))


def contract_volume(q: DataFrame) -> DataFrame:
    return q.groupBy("option_symbol").agg(
        F.count(F.lit(1)).alias("counts"),
        F.sum(F.col("volume").cast("double")).alias("volume"))


def append_contract_volume(q: DataFrame, table_dir: str) -> DataFrame:
    """Append quote count and volume per contract to the aggregate table.

    Each load is stored as its own ``load_id`` partition of the table, so the
    table keeps every append and the rows of this load are read back by
    partition pruning.
    """
    load_id = uuid.uuid4().hex
    agg = contract_volume(q).withColumn("load_id", F.lit(load_id))
    agg.write.mode("append").partitionBy("load_id").parquet(table_dir)
    spark = q.sparkSession
    return (spark.read.parquet(table_dir).filter(F.col("load_id") == load_id)
            .select("option_symbol", "counts", "volume"))


def contract_volume_table_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return append_contract_volume(quotes(spark, base_dir),
                                  shared_dir(spark, "tables", "contract_volume"))


def sorted_quote_table(q: DataFrame, path: str) -> DataFrame:
    """Store the quotes range-partitioned and sorted by (symbol, parsed date)."""
    return write_clustered(q, path, [F.col("base_symbol"), opt.quote_date(F.col("date"))])


def sorted_quote_table_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return sorted_quote_table(quotes(spark, base_dir), shared_dir(spark, "tables", "quotes_sorted"))


def quote_column_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile_columns(quotes(spark, base_dir), NUMERIC_QUOTE_COLUMNS)


# --------------------------------------------------------------------------- features

def option_row_features(q: DataFrame) -> DataFrame:
    cal = opt.row_features(F.col("date"), F.col("expiration"))
    return q.select(
        "base_symbol", "base_price", "option_symbol", "type",
        opt.call_flag(F.col("type")).alias("is_call_option"),
        *[cal[k].alias(k) for k in ("date", "expiration_date", "day", "month", "year",
                                    "days_diff", "weeks_diff")],
        opt.mid_price(F.col("bid"), F.col("ask")).alias("bid_ask_mean"),
        "strike",
        opt.moneyness(F.col("strike"), F.col("base_price")).alias("strike_over_base"),
        opt.out_of_money(F.col("type"), F.col("base_price"), F.col("strike")).alias("out_of_money"),
        "volume",
    )


def option_row_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return option_row_features(quotes(spark, base_dir))


def daily_base_price(q: DataFrame) -> DataFrame:
    """One price per symbol and day: the smallest of the day's quotes."""
    d = opt.quote_date(F.col("date"))
    return (q.select("base_symbol", d.alias("date"), F.col("base_price").cast("double").alias("p"))
            .filter(F.col("date").isNotNull())
            .groupBy("base_symbol", "date").agg(F.min("p").alias("base_price")))


def daily_base_price_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_base_price(quotes(spark, base_dir))


def symbol_rolling_stats(q: DataFrame) -> DataFrame:
    return rolling_stats(daily_base_price(q), "base_symbol", "date", "base_price")


def symbol_rolling_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return symbol_rolling_stats(quotes(spark, base_dir))


# Longer horizons of the volatility study: 3 days and 2 weeks.
LONG_HORIZONS = {"3d": 3, "2w": 14}


def symbol_rolling_stats_long_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trailing mean, deviation and variation of the daily price over 3-day and 2-week frames."""
    return rolling_stats(daily_base_price(quotes(spark, base_dir)), "base_symbol", "date",
                         "base_price", LONG_HORIZONS)


def quote_volatility_features(q: DataFrame, n: int = MODEL_SYMBOLS,
                              warmup_days: int = WARMUP_DAYS) -> DataFrame:
    """Row features of the top symbols with their trailing price statistics.

    The statistics have one row per (symbol, day) of at most ``n`` symbols, a
    bound set by ``n`` and the calendar rather than by the quote volume; they
    are checkpointed once, give the warm-up bounds (the quote dates of the
    chosen symbols are exactly their statistics' dates) and are broadcast
    into the left join, so the quotes are read once for the statistics and
    once for the output.
    """
    chosen = top_symbol_quotes(q, n)
    stats = checkpointed(symbol_rolling_stats(chosen).drop("base_price"))
    bounds = stats.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    feats = option_row_features(chosen)
    joined = feats.join(F.broadcast(stats), ["base_symbol", "date"], "left")
    columns = [*FEATURE_COLUMNS, *stats.columns[2:]]
    if bounds["lo"] is None:
        return joined.limit(0).select(*columns)
    lo = F.date_add(F.lit(bounds["lo"]), warmup_days)
    return joined.filter((F.col("date") > lo) & (F.col("date") <= F.lit(bounds["hi"]))).select(*columns)


def quote_volatility_features_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_volatility_features(quotes(spark, base_dir))


PROFILE_SCHEMA = "Ticker string, Sector string, Industry string, Country string, MarketCap double"


def read_profiles_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ticker profiles from a screener's comma-separated files with a header line."""
    return read_delimited(spark, path, PROFILE_SCHEMA)


def sector_volatility(q: DataFrame, p: DataFrame) -> DataFrame:
    """Per sector and month: the deviation of all its companies' day-to-day returns.

    A return compares a symbol's daily price with that of its previous day
    present and belongs to the later day; returns that are no finite numbers
    are left out. A symbol counts once for each different sector of its
    profiles (null is one), and not at all without a profile.
    """
    before = F.lag("base_price").over(Window.partitionBy("base_symbol").orderBy("date"))
    change = F.try_divide(F.col("base_price"), before) - 1
    returns = daily_base_price(q).select(
        "base_symbol", F.trunc("date", "month").alias("month"), change.alias("change")
    ).where(F.abs("change") < float("inf"))
    sectors = p.select(F.col("Ticker").alias("base_symbol"), "Sector").distinct()
    return returns.join(sectors, "base_symbol").groupBy("Sector", "month").agg(
        F.count_distinct("base_symbol").alias("n_symbols"), F.count("*").alias("n_returns"),
        F.stddev_samp("change").alias("volatility"))


def _indicator_name(prefix: str, value) -> str:
    text = "null" if value is None else re.sub(r"[^0-9A-Za-z]+", "_", str(value)).strip("_").lower()
    return f"{prefix}_{text or 'blank'}"


def one_hot(p: DataFrame, key: str, column: str, prefix: str, values: list | None = None) -> DataFrame:
    """One row per ``key`` with a 0/1 column per distinct value of ``column``.

    The distinct values (a bounded vocabulary: sectors, countries) are
    listed first - or passed in as ``values`` - so the pivot needs no extra
    pass and names are stable; a NULL value gets its own ``<prefix>_null``
    column.
    """
    if values is None:
        values = [r[0] for r in p.select(column).distinct().collect()]
    values = sorted(values, key=lambda v: (v is None, v))
    names, seen = [], set()
    for v in values:
        name = _indicator_name(prefix, v)
        while name in seen:
            name += "_"
        seen.add(name)
        names.append(name)
    flags = [F.max(F.when(F.col(column).eqNullSafe(F.lit(v)), 1).otherwise(0)).cast("int").alias(n)
             for v, n in zip(values, names)]
    return p.groupBy(key).agg(*flags) if flags else p.select(key).distinct()


def _vocabulary(p: DataFrame, *columns: str) -> dict[str, list]:
    """Distinct values of each column (NULL included when present), from one aggregate over the profiles."""
    row = p.agg(*[F.collect_set(c).alias(f"{c}_set") for c in columns],
                *[F.max(F.col(c).isNull().cast("int")).alias(f"{c}_null") for c in columns]).first()
    return {c: list(row[f"{c}_set"]) + ([None] if row[f"{c}_null"] else []) for c in columns}


def sector_country_indicators(p: DataFrame, vocab: dict[str, list] | None = None) -> DataFrame:
    if vocab is None:
        vocab = _vocabulary(p, "Sector", "Country")
    sectors = one_hot(p, "Ticker", "Sector", "sector", vocab["Sector"])
    countries = one_hot(p, "Ticker", "Country", "country", vocab["Country"])
    return sectors.join(countries, "Ticker", "inner")


def sector_country_indicators_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return sector_country_indicators(profiles(spark, base_dir))


def option_feature_table(q: DataFrame, p: DataFrame) -> DataFrame:
    """Model-ready rows: numeric features, volatility, indicators; no NULLs.

    Quotes of symbols without a profile drop out (inner join).
    """
    feats = quote_volatility_features(q).drop("option_symbol", "expiration_date", "type", "date")
    ind = sector_country_indicators(p)
    joined = feats.join(ind, feats["base_symbol"] == ind["Ticker"], "inner").drop("Ticker")
    return joined.na.drop()


def option_feature_table_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return option_feature_table(quotes(spark, base_dir), profiles(spark, base_dir))


# --------------------------------------------------------------------------- models

def quote_train_test_split(q: DataFrame, seed: int = SEED) -> DataFrame:
    """Feature rows labelled ``train``/``test`` (about 20% test) for a seed.

    The same rows give the same labels however they are stored.
    """
    rows = q.select("option_symbol", opt.quote_date(F.col("date")).alias("date"),
                    opt.mid_price(F.col("bid"), F.col("ask")).alias("bid_ask_mean"))
    return ml.hash_split(rows, seed)


def quote_train_test_split_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return quote_train_test_split(quotes(spark, base_dir))


def prediction_error_metrics(q: DataFrame) -> DataFrame:
    """Error of the last traded price as a predictor of the mid price."""
    pairs = q.select(
        opt.mid_price(F.col("bid"), F.col("ask")).alias("label"),
        F.col("last").cast("double").alias("prediction"),
    ).filter(F.col("label").isNotNull() & F.col("prediction").isNotNull())
    return ml.regression_metrics(pairs)


def prediction_error_metrics_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return prediction_error_metrics(quotes(spark, base_dir))


def model_scores(table: DataFrame, estimator, param_grid, model_dir: str,
                 seed: int = SEED, folds: int = 4) -> tuple[object, DataFrame]:
    """Cross-validate on the training part, refit the best, score the test part.

    The vectors are cached once for the many fits; the refitted model is saved
    under ``model_dir``. Returns the best model and one row with ``n_test``,
    ``rmse`` and ``wmape``. Spark reports an input with fewer training rows
    than folds.
    """
    split = ml.hash_split(table, seed)
    vectors, _ = ml.assemble(split, "bid_ask_mean", exclude=("base_symbol",), keep=("split",))
    # Features are built once; both parts and all fits read the persisted rows.
    vectors = vectors.persist(StorageLevel.MEMORY_AND_DISK)
    train = ml.deal_folds(vectors.filter(F.col("split") == "train").select("label", "features"), folds)
    test = vectors.filter(F.col("split") == "test").select("label", "features")
    cv_model = ml.cross_validate(train, estimator, param_grid, folds=folds, seed=seed)
    best = cv_model.bestModel
    best.write().overwrite().save(model_dir)
    metrics = ml.regression_metrics(best.transform(test)).withColumnRenamed("n", "n_test")
    row = metrics.first()
    vectors.unpersist()
    return best, table.sparkSession.createDataFrame([row], metrics.schema)


def option_price_forest_cv_query(spark: SparkSession, base_dir: str) -> DataFrame:
    table = option_feature_table(quotes(spark, base_dir), profiles(spark, base_dir))
    rf = RandomForestRegressor(labelCol="label", featuresCol="features", seed=SEED)
    param_grid = ml.grid(rf, numTrees=[5, 10], maxDepth=[1, 2])
    best, metrics = model_scores(table, rf, param_grid, shared_dir(spark, "models", "option_forest"))
    stage = best.stages[-1]
    return metrics.select(
        F.lit(stage.getNumTrees).cast("int").alias("num_trees"),
        F.lit(stage.getOrDefault("maxDepth")).cast("int").alias("max_depth"),
        "n_test", "rmse", "wmape")


def option_price_linear_cv_query(spark: SparkSession, base_dir: str) -> DataFrame:
    table = option_feature_table(quotes(spark, base_dir), profiles(spark, base_dir))
    lr = LinearRegression(labelCol="label", featuresCol="features")
    param_grid = ml.grid(lr, regParam=[0.0, 0.01, 0.1, 1.0])
    best, metrics = model_scores(table, lr, param_grid, shared_dir(spark, "models", "option_linear"))
    reg = float(best.stages[-1].getOrDefault("regParam"))
    return metrics.select(F.lit(reg).cast("double").alias("reg_param"), "n_test", "rmse", "wmape")


# --------------------------------------------------------------------------- SQL statements of the results
# Plain SQL over the input tables stating what several queries return; the
# tests run them on DuckDB and compare with the Spark results.

_QUOTE_DATES = ("SELECT *, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS d, "
                "CAST(try_strptime(expiration, '%m/%d/%Y') AS DATE) AS e FROM option_quotes")

OPTIONS_KPIS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n_rows, sum(CAST(volume AS DOUBLE)) AS total_volume,
       CAST(count(DISTINCT flags) AS BIGINT) AS n_flags,
       CAST(count(DISTINCT base_symbol) AS BIGINT) AS n_symbols
FROM option_quotes
"""

MARKET_CAP_BY_INDUSTRY_SQL = """
SELECT Industry, sum(MarketCap) AS cap FROM ticker_profiles GROUP BY Industry ORDER BY cap DESC NULLS LAST
"""

OPTION_DATE_SPAN_SQL = f"SELECT min(d) AS min_date, max(d) AS max_date FROM ({_QUOTE_DATES})"

VOLUME_BY_TYPE_SQL = "SELECT type, sum(CAST(volume AS DOUBLE)) AS total FROM option_quotes GROUP BY type"

MARKET_CAP_BY_GROUP_SQL = """
SELECT Country, Industry, sum(MarketCap) AS cap FROM ticker_profiles
GROUP BY Country, Industry ORDER BY cap DESC NULLS LAST
"""

SPREAD_RATIO_TOP_SQL = """
WITH s AS (SELECT base_symbol, sum(CAST(ask AS DOUBLE)) AS asks, sum(CAST(bid AS DOUBLE)) AS bids
           FROM option_quotes GROUP BY base_symbol),
     r AS (SELECT base_symbol, (asks / bids - 1) * 100 AS ratio FROM s WHERE bids > 0)
SELECT CAST(row_number() OVER (ORDER BY ratio DESC NULLS LAST, base_symbol) AS INTEGER) AS rank,
       base_symbol, ratio
FROM r QUALIFY rank <= 10
"""

_TOP_SYMBOLS = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, base_symbol) AS INTEGER) AS rank, base_symbol, n
FROM (SELECT base_symbol, CAST(count(*) AS BIGINT) AS n FROM option_quotes
      WHERE base_symbol IS NOT NULL GROUP BY base_symbol)
QUALIFY rank <= {n}
"""
TOP_SYMBOLS_SQL = _TOP_SYMBOLS.format(n=REPORT_SYMBOLS)

TOP_SYMBOL_QUOTES_SQL = f"""
SELECT * FROM option_quotes
WHERE base_symbol IN (SELECT base_symbol FROM ({_TOP_SYMBOLS.format(n=MODEL_SYMBOLS)}))
"""

INDUSTRY_VOLUME_SQL = """
SELECT p.Industry, sum(CAST(q.volume AS DOUBLE)) AS total
FROM option_quotes q JOIN ticker_profiles p ON q.base_symbol = p.Ticker
GROUP BY p.Industry ORDER BY total DESC
"""

CONTRACT_VOLUME_SQL = """
SELECT option_symbol, CAST(count(*) AS BIGINT) AS counts, sum(CAST(volume AS DOUBLE)) AS volume
FROM option_quotes GROUP BY option_symbol
"""

DAILY_BASE_PRICE_SQL = f"""
SELECT base_symbol, d AS date, min(CAST(base_price AS DOUBLE)) AS base_price
FROM ({_QUOTE_DATES}) WHERE d IS NOT NULL GROUP BY base_symbol, d
"""

SYMBOL_ROLLING_STATS_SQL = f"""
WITH daily AS ({DAILY_BASE_PRICE_SQL}),
     k AS (SELECT *, date_diff('day', DATE '1970-01-01', date) AS dn FROM daily)
SELECT base_symbol, date, base_price,
       avg(base_price) OVER w1 AS mean_1d, stddev_samp(base_price) OVER w1 AS std_1d,
       stddev_samp(base_price) OVER w1 / nullif(avg(base_price) OVER w1, 0) AS cv_1d,
       avg(base_price) OVER w2 AS mean_2d, stddev_samp(base_price) OVER w2 AS std_2d,
       stddev_samp(base_price) OVER w2 / nullif(avg(base_price) OVER w2, 0) AS cv_2d,
       avg(base_price) OVER w7 AS mean_1w, stddev_samp(base_price) OVER w7 AS std_1w,
       stddev_samp(base_price) OVER w7 / nullif(avg(base_price) OVER w7, 0) AS cv_1w
FROM k
WINDOW w1 AS (PARTITION BY base_symbol ORDER BY dn RANGE BETWEEN 2 PRECEDING AND 1 PRECEDING),
       w2 AS (PARTITION BY base_symbol ORDER BY dn RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w7 AS (PARTITION BY base_symbol ORDER BY dn RANGE BETWEEN 8 PRECEDING AND 1 PRECEDING)
"""

SYMBOL_ROLLING_STATS_LONG_SQL = f"""
WITH daily AS ({DAILY_BASE_PRICE_SQL}),
     k AS (SELECT *, date_diff('day', DATE '1970-01-01', date) AS dn FROM daily)
SELECT base_symbol, date, base_price,
       avg(base_price) OVER w3 AS mean_3d, stddev_samp(base_price) OVER w3 AS std_3d,
       stddev_samp(base_price) OVER w3 / nullif(avg(base_price) OVER w3, 0) AS cv_3d,
       avg(base_price) OVER w14 AS mean_2w, stddev_samp(base_price) OVER w14 AS std_2w,
       stddev_samp(base_price) OVER w14 / nullif(avg(base_price) OVER w14, 0) AS cv_2w
FROM k
WINDOW w3 AS (PARTITION BY base_symbol ORDER BY dn RANGE BETWEEN 4 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY base_symbol ORDER BY dn RANGE BETWEEN 15 PRECEDING AND 1 PRECEDING)
"""

OPTION_ROW_FEATURES_SQL = f"""
SELECT base_symbol, base_price, option_symbol, type,
       CAST(CASE WHEN type IS NULL THEN NULL WHEN type = 'call' THEN 1 ELSE 0 END AS INTEGER) AS is_call_option,
       d AS date, e AS expiration_date,
       CAST(day(d) AS INTEGER) AS day, CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year,
       CAST(date_diff('day', d, e) AS INTEGER) AS days_diff, date_diff('day', d, e) / 7.0 AS weeks_diff,
       (CAST(bid AS DOUBLE) + CAST(ask AS DOUBLE)) / 2 AS bid_ask_mean, strike,
       CASE WHEN base_price = 0 THEN NULL ELSE CAST(strike AS DOUBLE) / CAST(base_price AS DOUBLE) END
           AS strike_over_base,
       CAST(CASE WHEN type = 'call' THEN CAST(base_price < strike AS INTEGER)
                 WHEN type = 'put' THEN CAST(base_price > strike AS INTEGER) END AS INTEGER) AS out_of_money,
       volume
FROM ({_QUOTE_DATES})
"""

PREDICTION_ERROR_METRICS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n, sqrt(avg((l - p) * (l - p))) AS rmse,
       CASE WHEN sum(l) = 0 THEN NULL ELSE sum(abs(l - p)) / sum(l) * 100 END AS wmape
FROM (SELECT (CAST(bid AS DOUBLE) + CAST(ask AS DOUBLE)) / 2 AS l, CAST(last AS DOUBLE) AS p
      FROM option_quotes)
WHERE l IS NOT NULL AND p IS NOT NULL
"""

_TOP_QUOTES = f"SELECT * FROM option_quotes WHERE base_symbol IN (SELECT base_symbol FROM ({_TOP_SYMBOLS.format(n=MODEL_SYMBOLS)}))"

QUOTE_VOLATILITY_FEATURES_SQL = f"""
WITH feats AS ({OPTION_ROW_FEATURES_SQL.replace("FROM option_quotes", "FROM (" + _TOP_QUOTES + ")")}),
     stats AS ({SYMBOL_ROLLING_STATS_SQL.replace("FROM option_quotes", "FROM (" + _TOP_QUOTES + ")")}),
     bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM feats)
SELECT f.*, s.mean_1d, s.std_1d, s.cv_1d, s.mean_2d, s.std_2d, s.cv_2d, s.mean_1w, s.std_1w, s.cv_1w
FROM feats f LEFT JOIN stats s ON f.base_symbol = s.base_symbol AND f.date = s.date, bounds b
WHERE f.date > b.lo + INTERVAL 14 DAY AND f.date <= b.hi
"""

# The typed load and the clustered copy return the stored rows unchanged.
QUOTE_ROWS_SQL = f"SELECT {', '.join(f.name for f in QUOTE_SCHEMA)} FROM option_quotes"
