"""Model training helpers: reproducible splits, metrics by aggregation, tuning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hash_split(df: DataFrame, seed: int, test_fraction: float = 0.2, split_col: str = "split") -> DataFrame:
    """Label every row ``train`` or ``test`` from a hash of its content and the seed.

    Unlike ``randomSplit``, the assignment does not depend on partitioning,
    files or row order. Identical rows still get separate draws: they are
    counted before the shuffle and told apart by their copy number.
    """
    counted = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    numbered = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    h = F.xxhash64(*df.columns, F.col("_copy"), F.lit(seed))
    # 53-bit uniform fraction in [0, 1)
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return numbered.select(*df.columns, F.when(u < test_fraction, "test").otherwise("train").alias(split_col))


def deal_folds(df: DataFrame, folds: int, fold_col: str = "fold") -> DataFrame:
    """Number the rows of a persisted frame 0 to ``folds - 1`` in turn, so that fold sizes differ by one at most.

    Only one count per partition reaches the driver.
    """
    counts = {r.p: r["count"] for r in df.groupBy(F.spark_partition_id().alias("p")).count().collect()}
    starts, at = [], 0
    for p in range(max(counts, default=0) + 1):
        starts.append(at % folds)
        at += counts.get(p, 0)
    start = F.get(F.lit(starts), F.spark_partition_id())
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return df.withColumn(fold_col, ((start + place) % folds).cast("int"))


def regression_metrics(pairs: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """``n``, ``rmse`` and ``wmape`` in one aggregate; nothing is collected.

    WMAPE is ``sum(|label - prediction|) / sum(label) * 100`` with a signed
    denominator, NULL when that sum is 0.
    """
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.try_divide(F.sum(F.abs(err)), F.sum(F.col(label).cast("double"))) * 100).alias("wmape"),
    )


def assemble(df: DataFrame, label: str, exclude: Sequence[str] = (),
             keep: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """``label`` and a ``features`` vector of every numeric column except the
    label, ``exclude`` and ``keep`` (which are passed through unchanged)."""
    numeric = {"int", "bigint", "smallint", "tinyint", "float", "double", "boolean"}
    inputs = [n for n, t in df.dtypes
              if t in numeric and n != label and n not in exclude and n not in keep]
    casted = df.select(*[F.col(n).cast("double").alias(n) for n in inputs],
                       F.col(label).cast("double").alias("label"), *keep)
    vec = VectorAssembler(inputCols=inputs, outputCol="features")
    return vec.transform(casted).select("label", "features", *keep), inputs


def cross_validate(train: DataFrame, estimator, grid, folds: int = 4, seed: int = 2024):
    """Fit every grid setting on every fold (column ``fold``), choose by RMSE, refit on all of ``train``."""
    cv = CrossValidator(
        estimator=Pipeline(stages=[estimator]),
        estimatorParamMaps=grid,
        evaluator=RegressionEvaluator(metricName="rmse"),
        numFolds=folds,
        foldCol="fold",
        seed=seed,
        parallelism=4,
    )
    return cv.fit(train)


def grid(estimator, **values) -> list:
    b = ParamGridBuilder()
    for name, options in values.items():
        b = b.addGrid(getattr(estimator, name), list(options))
    return b.build()
