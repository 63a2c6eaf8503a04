"""Isotonic calibration of scores, fitted on the labeled reference.

Reference rows are first reduced to one row per distinct score (mean label, row
count as weight), which is exactly the pooled least-squares problem; MLlib's
isotonic regression then pools adjacent violators per partition and once more on
the driver over the pooled blocks. The fitted knots are model-sized; the model
predicts by binary search in the JVM, linear between knots and constant outside.
"""

from __future__ import annotations

import os

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.columns import is_null_or_nan
from scorewatch.sources.tables import path_exists


def fit_isotonic(reference: DataFrame, score: str = "prob", label: str = "label") -> IsotonicRegressionModel:
    pooled = (reference.filter(~is_null_or_nan(score) & F.col(label).isNotNull())
              .groupBy(F.col(score).alias("x"))
              .agg(F.avg(F.col(label).cast("double")).alias("y"), F.count(F.lit(1)).cast("double").alias("w")))
    return IsotonicRegression(featuresCol="x", labelCol="y", weightCol="w", isotonic=True).fit(pooled)


def kept_isotonic(reference: DataFrame, path: str) -> IsotonicRegressionModel:
    """The calibration stored at ``path``, fitted on ``reference`` only if nothing is there yet."""
    if not path_exists(reference.sparkSession, os.path.join(path, "data", "_SUCCESS")):
        fit_isotonic(reference).write().overwrite().save(path)
    return IsotonicRegressionModel.load(path)


def knots(model: IsotonicRegressionModel, spark) -> DataFrame:
    b = model.boundaries.toArray().tolist()
    p = model.predictions.toArray().tolist()
    return spark.createDataFrame(list(zip(b, p)), "boundary double, prediction double")


def apply_isotonic(df: DataFrame, model: IsotonicRegressionModel, score: str = "prob",
                   out: str = "calibrated") -> DataFrame:
    """Add ``out`` = g(score); null when the score is null or NaN."""
    tmp = "_iso_x"
    staged = df.withColumn(tmp, F.when(is_null_or_nan(score), F.lit(0.0)).otherwise(F.col(score).cast("double")))
    m = model.copy()
    m.setFeaturesCol(tmp).setPredictionCol("_iso_pred")
    res = m.transform(staged)
    return res.withColumn(out, F.when(is_null_or_nan(score), F.lit(None).cast("double"))
                          .otherwise(F.col("_iso_pred"))).drop(tmp, "_iso_pred")


def ece(df: DataFrame, group_cols: list[str], score: Column, label: str = "label", bins: int = 10
        ) -> DataFrame:
    """Expected calibration error over equal-width score bins (score 1 in the top bin)."""
    s = score
    b = F.least(F.floor(s * bins), F.lit(bins - 1))
    per = df.withColumn("_s", s).withColumn("_b", b).groupBy(*group_cols, "_b").agg(
        F.count(F.lit(1)).alias("_nb"), F.avg("_s").alias("_ms"),
        F.avg(F.col(label).cast("double")).alias("_my"))
    tot = per.groupBy(*group_cols).agg(F.sum("_nb").alias("_n"))
    j = per.join(F.broadcast(tot), group_cols) if group_cols else per.crossJoin(tot)
    return j.groupBy(*group_cols).agg(
        F.sum(F.col("_nb") / F.col("_n") * F.abs(F.col("_ms") - F.col("_my"))).alias("ece"),
        F.first("_n").alias("n"))
