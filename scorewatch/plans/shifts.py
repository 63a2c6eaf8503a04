"""Has the model become worse, and why? Monthly tests of the labeled and unlabeled log against the reference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.functions.columns import finite_or_null, is_finite, safe_div, utc_month
from scorewatch.operators.auc import auc_with_error
from scorewatch.operators.separability import separability
from scorewatch.plans.common import materialize
from scorewatch.plans.model import serving_model
from scorewatch.plans.performance import backtest_by_month, calibrated_months
from scorewatch.sources.log import labels, log_rows, reference_rows
from scorewatch.spec import DECISION_THRESHOLD, FEATURES

#: 97.5 % point of the normal distribution, and 95 % point of chi-squared with one degree of freedom.
NORMAL_975 = 1.96
CHI2_95 = 3.841
SCORE_BINS = 10
REFERENCE_MODEL = "lr-v1"


def performance_drop_test(spark: SparkSession, root: str) -> DataFrame:
    """Each month's realized AUC with its 95 % interval, tested against the reference and the label-free estimate."""
    rows = materialize(calibrated_months(spark, root))
    labeled = rows.where("label is not null").select(F.col("month").cast("string").alias("group"), "prob", "label")
    reference = reference_rows(spark, root, ["prob", "label"]).select(F.lit("reference").alias("group"), "prob", "label")
    tested = materialize(auc_with_error(labeled.union(reference), ["group"]))
    base = tested.where("group = 'reference'").select(F.col("auc").alias("reference_auc"), F.col("std_error").alias("reference_error"))
    months = tested.where("group != 'reference'").select(F.col("group").cast("date").alias("month"), "std_error")
    auc, error = F.col("realized_auc"), F.col("std_error")

    def clipped(bound):
        return F.when(bound.isNotNull(), F.least(F.greatest(bound, F.lit(0.0)), F.lit(1.0)))

    # The reference is one row.
    out = backtest_by_month(rows).join(months, "month", "left").join(F.broadcast(base), F.lit(True), "left").withColumns(
        {"lower": clipped(auc - NORMAL_975 * error), "upper": clipped(auc + NORMAL_975 * error)})
    spread = F.sqrt(F.pow(error, 2) + F.pow("reference_error", 2))
    return out.select("month", "n_labeled", "realized_auc", "std_error", "lower", "upper", "estimated_auc",
                      F.col("estimated_auc").between(F.col("lower"), F.col("upper")).alias("estimate_within"),
                      "reference_auc", (F.col("reference_auc") - auc > NORMAL_975 * spread).alias("dropped"))


def complete_months(spark: SparkSession, root: str) -> DataFrame:
    """Log rows with all features, by month of scoring."""
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & is_finite(f)
    return log_rows(spark, root, ["scored_at", *FEATURES]).where(complete).withColumn("month", utc_month("scored_at"))


def concept_drift(spark: SparkSession, root: str, version: str = REFERENCE_MODEL) -> DataFrame:
    """Whether applicants with the same score default more often than in the reference, by month.

    Rows are compared within tenths of the score (Mantel-Haenszel odds ratio and test), so a different mix of
    scores alone changes nothing. ``version`` names the model that scored the reference."""
    model = serving_model(spark, root, version)
    log = complete_months(spark, root).join(labels(spark, root), "pred_id").select("month", model.score().alias("s"), "label")
    reference = reference_rows(spark, root, ["prob", "label"]).select(F.col("prob").alias("s"), "label")

    def binned(rows: DataFrame, keys: list[str], ones: str, zeros: str) -> DataFrame:
        place = F.least(F.floor(SCORE_BINS * F.col("s")), F.lit(SCORE_BINS - 1)).alias("bin")
        return rows.where(finite_or_null("s").isNotNull()).groupBy(*keys, place).agg(
            F.count_if(F.col("label") == 1).cast("double").alias(ones), F.count_if(F.col("label") == 0).cast("double").alias(zeros))

    # Ten rows of reference counts.
    bins = binned(log, ["month"], "a", "b").join(F.broadcast(binned(reference, [], "c", "d")), "bin")
    a, b, c, d = map(F.col, "abcd")
    n = a + b + c + d
    excess = F.sum(a - (a + b) * (a + c) / n)
    variance = F.sum(F.try_divide((a + b) * (c + d) * (a + c) * (b + d), n * n * (n - 1)))
    out = bins.groupBy("month").agg(F.sum(a + b).cast("long").alias("n_labeled"), F.try_divide(F.sum(a * d / n), F.sum(b * c / n)).alias("odds_ratio"),
                                    F.try_divide(excess * excess, variance).alias("statistic"))
    return out.withColumn("changed", F.col("statistic") > CHI2_95)


def missed_default_estimate(spark: SparkSession, root: str) -> DataFrame:
    """How many defaults the decision threshold misses each month, estimated before labels arrive and realized after."""
    rows = calibrated_months(spark, root).where(is_finite("prob"))
    flagged, q = F.col("prob") >= DECISION_THRESHOLD, F.col("q")
    known, default = F.col("label").isNotNull(), F.col("label") == 1
    sums = rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(q).alias("expected_defaults"),
        F.sum(F.when(flagged, 0.0).otherwise(q)).alias("expected_missed"), F.sum(F.when(flagged, q).otherwise(0.0)).alias("caught"),
        F.count_if(flagged).alias("flagged"), F.count_if(known).alias("n_labeled"), F.count_if(known & flagged).alias("known_flagged"),
        F.count_if(default).alias("defaults"), F.count_if(default & flagged).alias("hits"))
    return sums.select("month", "n_rows", "expected_defaults", "expected_missed", safe_div("caught", "flagged").alias("estimated_precision"),
                       safe_div("caught", "expected_defaults").alias("estimated_recall"), "n_labeled",
                       safe_div("hits", "known_flagged").alias("realized_precision"), safe_div("hits", "defaults").alias("realized_recall"))


def domain_classifier_drift(spark: SparkSession, root: str) -> DataFrame:
    """How well a classifier tells each month's applicants from the reference, by all features together.

    It finds changed dependences that leave each feature and the linear correlations as they were."""
    features = list(FEATURES)
    months = log_rows(spark, root, ["scored_at", *features]).withColumn("month", utc_month("scored_at")).withColumnRenamed("pred_id", "row_id")
    reference = reference_rows(spark, root, ["ref_id", *features]).withColumnRenamed("ref_id", "row_id")
    return separability(reference, months, "month", "row_id", features)


def score_shift_by_feature(spark: SparkSession, root: str, version: str = REFERENCE_MODEL) -> DataFrame:
    """What each feature adds to a month's change in mean log-odds against the reference.

    ``version`` names the model that scored the reference. A month's contributions add up to the whole change."""
    model = serving_model(spark, root, version)
    features = list(model.features)
    means = [F.avg(F.col(f).cast("double")).alias(f) for f in features]
    months = complete_months(spark, root).groupBy("month").agg(*means).unpivot(["month"], features, "feature", "month_mean")
    base = reference_rows(spark, root, features).agg(*means).unpivot([], features, "feature", "reference_mean")
    weights = spark.createDataFrame(list(zip(features, [c / s for c, s in zip(model.coefficients, model.scales)])), "feature string, weight double")
    out = months.join(F.broadcast(base), "feature").join(F.broadcast(weights), "feature").withColumn(
        "contribution", F.col("weight") * (F.col("month_mean") - F.col("reference_mean")))
    order = Window.partitionBy("month").orderBy(F.desc(F.abs("contribution")))
    return out.select("month", "feature", "reference_mean", "month_mean", "contribution", F.dense_rank().over(order).alias("contribution_rank"))
