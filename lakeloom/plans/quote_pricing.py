"""Estimating the mid price of new option quotes with a stored model.

The model sees a contract and its underlying price, never what was bid, asked
or last paid, so quotes without a bid or ask are priced like any other.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.plans import markets
from lakeloom.session import shared_dir

NEW_DAYS = 30
INPUTS = ("base", "strike_price", "call", "days", "intrinsic", "time_value")


def with_inputs(features: DataFrame) -> DataFrame:
    """Add the model's numbers to option row features; none is null or NaN.

    ``intrinsic`` is what exercising at once would bring, ``time_value`` grows
    with the price and the root of the days left. A contract of unknown type
    lies between call and put; an unknown expiry counts as 30 days.
    """
    number = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(0.0))
    gain = F.col("base") - F.col("strike_price")
    return (features.withColumns({
        "base": number("base_price"), "strike_price": number("strike"),
        "call": F.coalesce(F.col("is_call_option").cast("double"), F.lit(0.5)),
        "days": F.greatest(F.coalesce("days_diff", F.lit(30)), F.lit(0)).cast("double")})
        .withColumn("intrinsic", F.col("call") * F.greatest(gain, F.lit(0.0))
                    + (1 - F.col("call")) * F.greatest(-gain, F.lit(0.0)))
        .withColumn("time_value", F.col("base") * F.sqrt("days")))


def train_price_model(features: DataFrame, model_dir: str) -> None:
    """Fit boosted trees to the rows of ``features`` that have a mid price and store them at ``model_dir``."""
    label = F.col("bid_ask_mean")
    rows = with_inputs(features.where(label.isNotNull() & ~F.isnan(label))).select(*INPUTS, "bid_ask_mean")
    trees = GBTRegressor(featuresCol="inputs", labelCol="bid_ask_mean", maxIter=30, maxDepth=5, seed=markets.SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(INPUTS), outputCol="inputs"), trees]).fit(rows)
    model.write().overwrite().save(model_dir)


def price_quotes(features: DataFrame, model_dir: str) -> DataFrame:
    """``option_symbol``, ``date``, ``label`` (mid price, may be null) and ``prediction`` of every row."""
    return PipelineModel.load(model_dir).transform(with_inputs(features)).select(
        "option_symbol", "date", F.col("bid_ask_mean").alias("label"), "prediction")


def new_quote_prices(q: DataFrame, model_dir: str, days: int = NEW_DAYS) -> DataFrame:
    """Price the quotes of the last ``days`` days with a model trained on all earlier ones."""
    features = markets.option_row_features(q).where("date IS NOT NULL")
    first_new = F.date_sub(F.lit(features.agg(F.max("date")).first()[0]).cast("date"), days - 1)
    train_price_model(features.where(F.col("date") < first_new), model_dir)
    return price_quotes(features.where(F.col("date") >= first_new), model_dir)


def new_quote_prices_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_quote_prices(markets.quotes(spark, base_dir), shared_dir(spark, "models", "quote_prices"))
