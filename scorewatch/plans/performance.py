"""Label-free performance estimation (CBPE), realized AUC per chunk, and backtests.

The estimator is fitted on the reference: an isotonic calibration of label on score
and alert limits from the realized AUC of reference chunks. Per current chunk (or
week, or month) the calibrated scores serve as soft labels in the grouped AUC.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import is_null_or_nan, utc_month, utc_week_start
from scorewatch.operators.auc import hard_auc, soft_auc
from scorewatch.operators.calibration import apply_isotonic, ece, fit_isotonic, knots
from scorewatch.operators.chunks import assign_chunks, limits, outside
from scorewatch.operators.ordered import positions
from scorewatch.plans.common import materialize
from scorewatch.session import as_table, work_dir
from scorewatch.sources.log import labels as label_table, log_rows, reference_rows
from scorewatch.spec import CHUNK_SIZE

CUR_ORDER = ["scored_at", "pred_id"]
REF_ORDER = ["observed_at", "ref_id"]


def reference_chunks(spark: SparkSession, root: str, columns: list[str], size: int = CHUNK_SIZE,
                     last: str = "keep") -> DataFrame:
    ref = reference_rows(spark, root, ["ref_id", "observed_at", *columns]).withColumn(
        "side", F.lit("reference"))
    return assign_chunks(ref, "side", REF_ORDER, size, last)


def current_chunks(spark: SparkSession, root: str, columns: list[str], size: int = CHUNK_SIZE,
                   last: str = "keep", require_prob: bool = False, period=None) -> DataFrame:
    cur = log_rows(spark, root, ["scored_at", *[c for c in columns if c != "scored_at"]], period)
    if require_prob:
        cur = cur.filter(~is_null_or_nan("prob"))
    return assign_chunks(cur.withColumn("side", F.lit("current")), "side", CUR_ORDER, size, last)


def chunk_by_size(spark: SparkSession, root: str, size: int = CHUNK_SIZE, last: str = "keep") -> DataFrame:
    ref = reference_chunks(spark, root, [], size, last).select(
        "side", F.col("ref_id").alias("row_id"), "position", "chunk_index")
    cur = current_chunks(spark, root, [], size, last).select(
        "side", F.col("pred_id").alias("row_id"), "position", "chunk_index")
    return ref.unionByName(cur)


def reference_chunk_metrics(spark: SparkSession, root: str, size: int = CHUNK_SIZE) -> DataFrame:
    """Realized AUC and mean score per reference chunk."""
    rc = materialize(reference_chunks(spark, root, ["prob", "label"], size))
    auc = hard_auc(rc, ["chunk_index"], n_buckets=1).select("chunk_index", F.col("auc").alias("roc_auc"))
    mean = rc.groupBy("chunk_index").agg(F.avg("prob").alias("mean_prob"))
    return auc.join(mean, "chunk_index")


def chunk_thresholds(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Alert limits of chunk metrics from reference chunks, stored with the reference profile."""
    m = reference_chunk_metrics(spark, root).unpivot(["chunk_index"], ["roc_auc", "mean_prob"], "metric", "value")
    t = materialize(limits(m, ["metric"], "value"))
    out_dir = out_dir or work_dir(spark, "reference_profile")
    t.write.mode("overwrite").parquet(os.path.join(out_dir, "chunk_thresholds"))
    return t.select("metric", "n_chunks", "mean", "std", "lower", "upper")


class FittedEstimator:
    """The fitted CBPE estimator: calibration model and AUC limits."""

    def __init__(self, model, thresholds: DataFrame):
        self.model = model
        self.thresholds = thresholds

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(os.path.join(path, "calibration"))
        knots(self.model, self.thresholds.sparkSession).write.mode("overwrite").parquet(
            os.path.join(path, "knots"))
        self.thresholds.write.mode("overwrite").parquet(os.path.join(path, "auc_thresholds"))


def fit_estimator(spark: SparkSession, root: str, size: int = CHUNK_SIZE) -> FittedEstimator:
    model = fit_isotonic(reference_rows(spark, root, ["prob", "label"]))
    m = reference_chunk_metrics(spark, root, size)
    thr = materialize(limits(m, [], "roc_auc"))
    return FittedEstimator(model, thr)


def calibrate_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    model = fit_isotonic(reference_rows(spark, root, ["prob", "label"]))
    out_dir = out_dir or work_dir(spark, "calibration")
    model.write().overwrite().save(os.path.join(out_dir, "model"))
    knots(model, spark).write.mode("overwrite").parquet(os.path.join(out_dir, "knots"))
    cur = log_rows(spark, root, ["prob"])
    return apply_isotonic(cur, model).select("pred_id", "prob", "calibrated")


def chunk_estimates(spark: SparkSession, root: str, model, calibration: str = "always",
                    size: int = CHUNK_SIZE, period=None) -> DataFrame:
    cur = current_chunks(spark, root, ["prob"], size, require_prob=True, period=period)
    if calibration == "always":
        cur = apply_isotonic(cur, model, out="q")
    elif calibration == "never":
        cur = cur.withColumn("q", F.col("prob"))
    else:
        raise ValueError("calibration must be 'always' or 'never'")
    cur = as_table(cur.select("chunk_index", "scored_at", "pred_id", "prob", "q"))
    est = soft_auc(cur, ["chunk_index"], n_buckets=1).select("chunk_index", F.col("auc").alias("estimated_auc"))
    span = cur.groupBy("chunk_index").agg(F.min("scored_at").alias("chunk_start"),
                                          F.max("scored_at").alias("chunk_end"),
                                          F.count(F.lit(1)).alias("n_rows"))
    return span.join(est, "chunk_index"), cur


def estimated_auc(spark: SparkSession, root: str, calibration: str = "always") -> DataFrame:
    model = fit_isotonic(reference_rows(spark, root, ["prob", "label"])) if calibration == "always" else None
    est, _ = chunk_estimates(spark, root, model, calibration)
    return est.select("chunk_index", "chunk_start", "chunk_end", "n_rows", "estimated_auc")


def performance_estimate_rows(spark: SparkSession, root: str, start=None, end=None,
                              estimator: FittedEstimator | None = None) -> DataFrame:
    estimator = estimator or fit_estimator(spark, root)
    est, _ = chunk_estimates(spark, root, estimator.model, "always", period=(start, end))
    thr = estimator.thresholds.select(F.col("lower").alias("lower_threshold"),
                                      F.col("upper").alias("upper_threshold"))
    out = est.crossJoin(F.broadcast(thr))
    return out.select("chunk_index", "chunk_start", "chunk_end", "n_rows", "estimated_auc",
                      "lower_threshold", "upper_threshold",
                      outside(F.col("estimated_auc"), F.col("lower_threshold"), F.col("upper_threshold"))
                      .alias("alert"))


def summarize_estimate(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count(F.lit(1)).alias("chunks"),
        F.round(F.avg("estimated_auc"), 4).alias("estimated_auc_mean"),
        F.round(F.min("estimated_auc"), 4).alias("estimated_auc_min"),
        F.round(F.first("lower_threshold", ignorenulls=True), 4).alias("alert_threshold"),
        F.coalesce(F.bool_or(F.coalesce(F.col("alert"), F.lit(False))), F.lit(False)).alias("alert_detected"))


def performance_estimate(spark: SparkSession, root: str, start=None, end=None, out_dir: str | None = None
                         ) -> DataFrame:
    """Per current chunk: CBPE estimate, limits and alert; stores the fitted estimator
    and publishes the summary JSON."""
    out_dir = out_dir or work_dir(spark, "performance_estimate")
    estimator = fit_estimator(spark, root)
    estimator.save(os.path.join(out_dir, "estimator"))
    rows = materialize(performance_estimate_rows(spark, root, start, end, estimator))
    rows.write.mode("overwrite").parquet(os.path.join(out_dir, "chunks"))
    summarize_estimate(rows).coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "summary"))
    return rows


def performance_summary(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "performance_summary")
    rows = performance_estimate(spark, root, out_dir=out_dir)
    schema = ("chunks long, estimated_auc_mean double, estimated_auc_min double, alert_threshold double, "
              "alert_detected boolean")
    return spark.read.schema(schema).json(os.path.join(out_dir, "summary"))


def _chunk_labels(spark: SparkSession, root: str, cur: DataFrame) -> DataFrame:
    return cur.join(label_table(spark, root), "pred_id", "left")


def estimate_backtest(spark: SparkSession, root: str) -> DataFrame:
    model = fit_isotonic(reference_rows(spark, root, ["prob", "label"]))
    est, cur = chunk_estimates(spark, root, model, "always")
    lab = _chunk_labels(spark, root, cur)
    realized = hard_auc(lab.filter(F.col("label").isNotNull()), ["chunk_index"], n_buckets=1).select(
        "chunk_index", F.col("auc").alias("realized_auc"))
    n_lab = lab.groupBy("chunk_index").agg(F.count("label").alias("n_labeled"))
    out = est.join(n_lab, "chunk_index").join(realized, "chunk_index", "left")
    return out.select("chunk_index", "n_rows", "n_labeled", "estimated_auc", "realized_auc",
                      F.abs(F.col("estimated_auc") - F.col("realized_auc")).alias("abs_error"))


def chunk_realized_auc(spark: SparkSession, root: str) -> DataFrame:
    rc = reference_chunks(spark, root, ["prob", "label"])
    cur = current_chunks(spark, root, ["prob"], require_prob=True)
    cur = cur.join(label_table(spark, root), "pred_id", "left")
    both = (rc.select("side", "chunk_index", "prob", "label")
            .unionByName(cur.select("side", "chunk_index", "prob", "label")))
    both = materialize(both)
    auc = hard_auc(both.filter(F.col("label").isNotNull()), ["side", "chunk_index"], n_buckets=1)
    counts = both.groupBy("side", "chunk_index").agg(F.count(F.lit(1)).alias("n_rows"),
                                                     F.count("label").alias("n_labeled"))
    return counts.join(auc.select("side", "chunk_index", "auc"), ["side", "chunk_index"], "left")


def calibrated_months(spark: SparkSession, root: str) -> DataFrame:
    """Each scored log row's month, score, calibrated score ``q`` and label (null if it has none yet)."""
    model = fit_isotonic(reference_rows(spark, root, ["prob", "label"]))
    cur = log_rows(spark, root, ["scored_at", "prob"]).filter(~is_null_or_nan("prob")) \
        .withColumn("month", utc_month("scored_at"))
    return apply_isotonic(cur, model, out="q").join(label_table(spark, root), "pred_id", "left").drop("scored_at")


def backtest_by_month(cur: DataFrame) -> DataFrame:
    """Realized and estimated AUC per month of the rows of :func:`calibrated_months`."""
    est = soft_auc(cur, ["month"]).select("month", F.col("auc").alias("estimated_auc"))
    real = hard_auc(cur.filter(F.col("label").isNotNull()), ["month"]).select(
        "month", F.col("auc").alias("realized_auc"))
    counts = cur.groupBy("month").agg(F.count(F.lit(1)).alias("n_rows"), F.count("label").alias("n_labeled"))
    out = counts.join(real, "month", "left").join(est, "month", "left")
    return out.select("month", "n_rows", "n_labeled", "realized_auc", "estimated_auc",
                      F.abs(F.col("estimated_auc") - F.col("realized_auc")).alias("abs_error"))


def monthly_backtest(spark: SparkSession, root: str) -> DataFrame:
    return backtest_by_month(materialize(calibrated_months(spark, root)))


def weekly_estimated_auc(spark: SparkSession, root: str) -> DataFrame:
    model = fit_isotonic(reference_rows(spark, root, ["prob", "label"]))
    cur = log_rows(spark, root, ["scored_at", "prob"]).filter(~is_null_or_nan("prob")) \
        .withColumn("week_start", utc_week_start("scored_at"))
    cur = apply_isotonic(cur, model, out="q")
    est = soft_auc(cur, ["week_start"])
    n = cur.groupBy("week_start").agg(F.count(F.lit(1)).alias("n_rows"))
    return n.join(est.select("week_start", F.col("auc").alias("estimated_auc")), "week_start")


def calibration_report(spark: SparkSession, root: str) -> DataFrame:
    from scorewatch.plans.classification import labeled_sides
    model = fit_isotonic(reference_rows(spark, root, ["prob", "label"]))
    sides = apply_isotonic(labeled_sides(spark, root), model, out="q")
    sides = materialize(sides.select("side", "prob", "q", "label"))
    raw = ece(sides, ["side"], F.col("prob")).select("side", "n", F.col("ece").alias("ece_raw"))
    cal = ece(sides, ["side"], F.col("q")).select("side", F.col("ece").alias("ece_calibrated"))
    return raw.join(cal, "side").select("side", "n", "ece_raw", "ece_calibrated")


def calibration_choice(spark: SparkSession, root: str, held_out_share: float = 0.2, out_dir: str | None = None
                       ) -> DataFrame:
    """Calibrate only if that lowers the calibration error on the latest reference rows.

    The curve that is judged never sees the held-out labels; the one then used for the
    log's estimated AUC is fitted on the whole reference. Both outcomes are stored."""
    ref = materialize(positions(reference_rows(spark, root, [*REF_ORDER, "prob", "label"]), [], REF_ORDER))
    total = ref.count()
    n_held_out = int(held_out_share * total + 0.5)
    fitted_on, held_out = (ref.filter(F.col("position") < total - n_held_out),
                           ref.filter(F.col("position") >= total - n_held_out))
    judged = apply_isotonic(held_out, fit_isotonic(fitted_on), out="q")
    ece_raw, ece_calibrated = (ece(judged, [], F.col(c)).first()["ece"] for c in ("prob", "q"))
    calibrated = None not in (ece_raw, ece_calibrated) and ece_calibrated < ece_raw
    log = log_rows(spark, root, ["prob"]).filter(~is_null_or_nan("prob"))
    out_dir = out_dir or work_dir(spark, "calibration_choice")
    if calibrated:
        model = fit_isotonic(ref)
        model.write().overwrite().save(os.path.join(out_dir, "model"))
        knots(model, spark).write.mode("overwrite").parquet(os.path.join(out_dir, "knots"))
        log = apply_isotonic(log, model, out="q")
    else:
        log = log.withColumn("q", F.col("prob"))
    auc = soft_auc(log, []).first()
    choice = spark.createDataFrame(
        [(total - n_held_out, n_held_out, ece_raw, ece_calibrated, calibrated, auc["auc"] if auc else None)],
        "n_fit long, n_held_out long, ece_raw double, ece_calibrated double, calibrated boolean, estimated_auc double")
    choice.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "choice"))
    return choice
