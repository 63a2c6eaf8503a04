"""The log scored again with registered models: audits, backtests, retraining.

Every job works on complete rows: score and features present and finite. Models come
from the registry, a handful of rows, and score as Column expressions.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.functions.columns import is_finite, normalized_version, round_half_up, utc_day, utc_month
from scorewatch.operators.auc import hard_auc
from scorewatch.operators.model import fit_logistic, model_from_row
from scorewatch.plans.common import materialize
from scorewatch.plans.model import complete_labeled_rows, new_version, publish_model, serving_model
from scorewatch.session import work_dir
from scorewatch.sources.log import labels, log_rows, reference_rows
from scorewatch.sources.tables import read_table
from scorewatch.spec import AUC_GATE, FEATURES, HIGH_RISK

#: Scores are logged with this many decimals.
LOGGED_DECIMALS = 4


def all_finite(columns: list[str]):
    ok = F.lit(True)
    for c in columns:
        ok = ok & is_finite(c)
    return ok


def score_replay_audit(spark: SparkSession, root: str, tolerance: float = 0.0001, out_dir: str | None = None
                       ) -> DataFrame:
    """Per day and model version: logged scores that the named model does not reproduce.

    Rows with missing values or an unregistered version count in ``n_rows`` only. The
    mismatched predictions are written to ``out_dir``."""
    replayed = F.lit(None).cast("double")
    version = F.col("model_version")
    for row in read_table(spark, root, "models").collect():
        replayed = F.when(version == row["model_version"].strip().lower(), model_from_row(row).score()).otherwise(replayed)
    log = log_rows(spark, root, ["scored_at", "model_version", *FEATURES, "prob"]).withColumn(
        "model_version", normalized_version("model_version"))
    rows = materialize(log.select(
        "pred_id", utc_day("scored_at").alias("day"), "model_version", "prob",
        F.when(all_finite([*FEATURES, "prob"]), replayed).alias("replayed")))
    difference = F.abs(F.col("replayed") - F.col("prob"))
    out_dir = out_dir or work_dir(spark, "score_replay_audit")
    rows.filter(difference > tolerance).write.mode("overwrite").parquet(os.path.join(out_dir, "mismatched"))
    return rows.groupBy("day", "model_version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("replayed").alias("n_checked"),
        F.count_if(difference > tolerance).alias("n_mismatched"), F.max(difference).alias("max_difference"))


def model_version_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Realized AUC and log loss per month of every registered model on the same labeled rows."""
    rows = log_rows(spark, root, ["scored_at", *FEATURES]).filter(all_finite(list(FEATURES))).join(
        labels(spark, root), "pred_id")
    # Each row is repeated once per registered model: a handful.
    scores = [F.struct(F.lit(r["model_version"]).alias("model_version"), F.lit(r["status"]).alias("status"),
                       model_from_row(r).score().alias("prob")) for r in read_table(spark, root, "models").collect()]
    scored = materialize(rows.select(utc_month("scored_at").alias("month"), "label", F.inline(F.array(*scores))))
    p = F.least(F.greatest(F.col("prob"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col("label").cast("double")
    means = scored.groupBy("month", "model_version", "status").agg(
        F.count(F.lit(1)).alias("n_labeled"), F.avg("prob").alias("mean_prob"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"))
    auc = hard_auc(scored, ["month", "model_version"]).select("month", "model_version", "auc")
    # Months x models rows.
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(round_half_up("auc", 4).desc_nulls_last()))
    return means.join(auc, ["month", "model_version"]).select(
        "month", "model_version", "status", "n_labeled", "mean_prob", "auc", "log_loss",
        F.when(F.col("auc").isNotNull(), rank).cast("int").alias("auc_rank"))


def high_risk_shift(spark: SparkSession, root: str, reference_version: str = "lr-v1") -> DataFrame:
    """Split each month's change in the share of HIGH scores into applicants and model.

    The month's applicants scored by the model behind the reference show what other
    applicants alone would change; the rest is the effect of the model then serving."""
    model = serving_model(spark, root, reference_version)
    if model is None:
        raise ValueError(f"model version {reference_version!r} is not registered")

    def high(score):
        return (round_half_up(score, LOGGED_DECIMALS) >= HIGH_RISK).cast("double")

    rows = log_rows(spark, root, ["scored_at", *FEATURES, "prob"]).filter(all_finite([*FEATURES, "prob"])).select(
        "pred_id", utc_month("scored_at").alias("month"), high(F.col("prob")).alias("high"),
        high(model.score()).alias("same_model"))
    months = rows.join(labels(spark, root), "pred_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("high").alias("high_share"),
        F.avg("same_model").alias("same_model_share"), F.avg("label").alias("default_rate"))
    reference = reference_rows(spark, root, ["prob", "label"]).agg(
        F.avg(high(F.col("prob"))).alias("ref_high_share"), F.avg("label").alias("ref_default_rate"))
    return months.crossJoin(F.broadcast(reference)).select(
        "month", "n_rows", "ref_high_share", "high_share", "same_model_share",
        (F.col("same_model_share") - F.col("ref_high_share")).alias("applicant_effect"),
        (F.col("high_share") - F.col("same_model_share")).alias("model_effect"),
        "ref_default_rate", "default_rate")


def retrain_after_drift(spark: SparkSession, root: str, train_start: str = "2026-04-01 00:00:00+00:00",
                        test_start: str = "2026-07-01 00:00:00+00:00", out_dir: str | None = None) -> DataFrame:
    """Fit the default model on recent labeled rows; promote it if it wins on later ones.

    A promoted model is stored under a new version with its metadata and its scored
    training rows as the new reference; otherwise nothing is written. Without both
    classes in the training rows there is no new model and its AUC is null."""
    features = list(FEATURES)
    columns = ["pred_id", "scored_at", *features, "label"]
    train = materialize(complete_labeled_rows(spark, root, train_start, test_start).select(columns))
    test = materialize(complete_labeled_rows(spark, root, test_start, None).select(columns))
    counts = [df.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate")).first() for df in (train, test)]
    (n_train, train_rate), (n_test, test_rate) = counts

    def test_auc(model):
        row = hard_auc(test.select(F.lit(1).alias("all"), "label", model.score().alias("prob")), ["all"]).first()
        return row["auc"] if row else None

    serving = serving_model(spark, root)
    serving_auc = test_auc(serving) if serving else None
    new_auc = None
    if n_train and 0 < train_rate < 1:
        model, fitted = fit_logistic(train, features)
        new_auc = test_auc(model)
    promoted = None not in (new_auc, serving_auc) and new_auc >= AUC_GATE and new_auc > serving_auc
    if promoted:
        publish_model(spark, model, fitted, train.withColumn("prob", model.score()), new_auc, train_rate,
                      out_dir or work_dir(spark, "credit_model"), new_version())
    return spark.createDataFrame(
        [(serving.version if serving else None, n_train, n_test, train_rate, test_rate, new_auc, serving_auc, promoted)],
        "serving_version string, n_train long, n_test long, train_default_rate double, test_default_rate double, "
        "new_auc double, serving_auc double, promoted boolean")
