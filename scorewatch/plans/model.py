"""Training, registry lookup, scoring and row-level transforms of the credit model."""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.functions.columns import (clip, hard_prediction, is_missing, is_null_or_nan,
                                          normalized_version, risk_band, round_half_up)
from scorewatch.operators.auc import hard_auc
from scorewatch.operators.model import LinearModel, class_weights, fit_logistic, model_from_row
from scorewatch.operators.ordered import positions
from scorewatch.plans.common import materialize
from scorewatch.session import work_dir
from scorewatch.sources.log import labels as label_table, log_rows, monitor_frame as sides_frame, reference_rows
from scorewatch.sources.tables import read_table
from scorewatch.spec import AUC_GATE, FEATURES, MONEY_BOUNDS

NUMERIC_FEATURES = list(FEATURES)


def resolve_model_row(spark: SparkSession, root: str, version: str | None = None):
    """The registry row to score with: a named version (trimmed, case ignored) or the
    active model trained last. The registry is a handful of rows."""
    models = read_table(spark, root, "models")
    if version is not None:
        rows = models.filter(normalized_version("model_version") == version.strip().lower()).collect()
    else:
        rows = (models.filter(F.col("status") == "active").orderBy(F.col("trained_at").desc()).limit(1)
                .collect())
    return rows[0] if rows else None


def serving_model(spark: SparkSession, root: str, version: str | None = None) -> LinearModel | None:
    row = resolve_model_row(spark, root, version)
    return model_from_row(row) if row is not None else None


def model_registry_lookup(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    models = read_table(spark, root, "models")
    if version is not None:
        chosen = models.filter(normalized_version("model_version") == version.strip().lower())
    else:
        # The registry holds a handful of versions: this window spans a few rows.
        w = Window.orderBy(F.col("trained_at").desc())
        chosen = models.filter(F.col("status") == "active").withColumn("_r", F.row_number().over(w)).filter(
            F.col("_r") == 1).drop("_r")
    ex = chosen.select("model_version", "means", "scales", "coefficients", "intercept",
                       F.posexplode("features").alias("_i", "feature"))
    i = F.col("_i") + 1
    return ex.select("model_version", "feature", i.cast("int").alias("position"),
                     F.element_at("means", i).alias("mean"), F.element_at("scales", i).alias("scale"),
                     F.element_at("coefficients", i).alias("coefficient"), "intercept")


def stratified_assignment(df: DataFrame, id_col: str, label: str, seed: int, test_share: float = 0.2
                          ) -> DataFrame:
    """Exactly round(test_share * n_c) rows of each class go to 'test', chosen by a
    seeded hash of the id, so the split ignores partitioning and row order."""
    keyed = df.select(id_col, label, F.xxhash64(F.lit(int(seed)), F.col(id_col)).alias("_h"))
    ranked = positions(keyed, [label], ["_h", id_col])
    totals = keyed.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    k = F.floor(F.col("_nc") * F.lit(float(test_share)) + F.lit(0.5))
    out = ranked.join(F.broadcast(totals), label)
    return out.select(id_col, label, F.when(F.col("position") < k, "test").otherwise("train").alias("split"))


def stratified_split(spark: SparkSession, root: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    ref = reference_rows(spark, root, ["ref_id", "label"])
    return stratified_assignment(ref, "ref_id", "label", seed, test_share)


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    from scorewatch.operators.model import standardization
    means, stds = standardization(reference_rows(spark, root, NUMERIC_FEATURES), NUMERIC_FEATURES)
    cur = log_rows(spark, root, NUMERIC_FEATURES)
    cols = []
    for f, m, s in zip(NUMERIC_FEATURES, means, stds):
        ok = ~is_missing(f) & F.lit(s is not None and s > 0)
        z = (F.col(f).cast("double") - F.lit(m)) / F.lit(s if s else 1.0)
        cols.append(F.when(ok, z).alias(f"z_{f}"))
    return cur.select("pred_id", *cols)


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    ref = reference_rows(spark, root, ["ref_id", "label"])
    # Two classes: the weight table has two rows.
    return ref.join(F.broadcast(class_weights(ref)), "label").select("ref_id", "label", "weight")


def train_logistic(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    ref = reference_rows(spark, root, [*NUMERIC_FEATURES, "label"])
    model, fitted = fit_logistic(ref, NUMERIC_FEATURES)
    out_dir = out_dir or work_dir(spark, "train_logistic")
    fitted.write().overwrite().save(os.path.join(out_dir, "model"))
    rows = [(f, i + 1, c, model.intercept) for i, (f, c) in enumerate(zip(model.features, model.coefficients))]
    return spark.createDataFrame(rows, "feature string, position int, coefficient double, intercept double")


def new_version() -> str:
    """A model version that no earlier training run has used."""
    return f"lr-{datetime.now(timezone.utc):%Y%m%d}-{uuid.uuid4().hex[:8]}"


def publish_model(spark: SparkSession, model: LinearModel, fitted, scored: DataFrame, auc: float,
                  default_rate: float, out_dir: str, version: str) -> None:
    """Store a trained model, its metadata and its scored training rows under ``version``."""
    fitted.write().overwrite().save(os.path.join(out_dir, version, "model"))
    meta = spark.createDataFrame(
        [(version, model.features, round(auc, 4), round(default_rate, 3), model.means, model.scales,
          model.coefficients, model.intercept)],
        "model_version string, features array<string>, roc_auc double, default_rate double, "
        "means array<double>, scales array<double>, coefficients array<double>, intercept double")
    meta.coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, version, "metadata"))
    ids = [c for c in ("ref_id", "pred_id") if c in scored.columns]
    (scored.select(*ids, *model.features, "prob", "label")
     .write.mode("overwrite").parquet(os.path.join(out_dir, version, "reference")))


def credit_model_training(spark: SparkSession, root: str, seed: int = 42, out_dir: str | None = None,
                          model_version: str | None = None) -> DataFrame:
    """Split 80/20 by class, fit on the 80%, evaluate on the 20%, and publish the model,
    its metadata and the scored training rows as a new reference, unless the test
    AUC is under the gate."""
    ref = reference_rows(spark, root, ["ref_id", *NUMERIC_FEATURES, "label"])
    split = stratified_assignment(ref, "ref_id", "label", seed)
    data = materialize(ref.join(split.drop("label"), "ref_id"))
    train = data.filter(F.col("split") == "train")
    model, fitted = fit_logistic(train, NUMERIC_FEATURES)
    test = data.filter(F.col("split") == "test").withColumn("prob", model.score())
    test_auc = hard_auc(test.withColumn("_all", F.lit(1)), ["_all"]).first()["auc"]
    default_rate = data.agg(F.avg(F.col("label").cast("double"))).first()[0]
    if test_auc is not None and test_auc >= AUC_GATE:
        publish_model(spark, model, fitted, train.withColumn("prob", model.score()), test_auc, default_rate,
                      out_dir or work_dir(spark, "credit_model"), model_version or new_version())
    rows = [(f, i + 1, m, s, c, model.intercept, round(test_auc, 4) if test_auc is not None else None,
             round(default_rate, 3))
            for i, (f, m, s, c) in enumerate(zip(model.features, model.means, model.scales, model.coefficients))]
    return spark.createDataFrame(rows, "feature string, position int, mean double, scale double, "
                                       "coefficient double, intercept double, test_auc double, default_rate double")


def model_metadata(spark: SparkSession, root: str) -> DataFrame:
    row = resolve_model_row(spark, root)
    ref = reference_rows(spark, root, ["prob", "label"]).withColumn("_all", F.lit(1))
    auc = hard_auc(ref, ["_all"]).select("_all", "auc")
    rate = ref.groupBy("_all").agg(F.avg(F.col("label").cast("double")).alias("_rate"))
    info = spark.createDataFrame([(1, row["model_version"], list(row["features"]))],
                                 "_all int, model_version string, features array<string>")
    out = info.join(auc, "_all").join(rate, "_all")
    r = F.round(F.col("auc"), 4)
    return out.select("model_version", "features", r.alias("roc_auc"),
                      F.round(F.col("_rate"), 3).alias("default_rate"), (r >= AUC_GATE).alias("healthy"))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    model = serving_model(spark, root)
    cur = log_rows(spark, root, model.features)
    contrib = cur.select(*[F.abs(c).alias(f) for c, f in zip(model.contributions(), model.features)])
    a = contrib.agg(*[F.avg(f).alias(f) for f in model.features])
    long = a.unpivot([], model.features, "feature", "importance")
    # One row per model feature: the ranking window covers six rows.
    w = Window.orderBy(F.col("importance").desc())
    return long.select("feature", "importance", F.dense_rank().over(w).cast("int").alias("rank"))


def top_feature_drift(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    from scorewatch.plans.drift import drift_table
    imp = materialize(feature_importance(spark, root))
    chosen = imp.filter(F.col("rank") <= k)
    names = [r["feature"] for r in chosen.select("feature").collect()]
    table = drift_table(spark, root, names)
    return chosen.select("feature", F.col("rank").alias("importance_rank")).join(table, "feature").select(
        "feature", "importance_rank", "method", "score", "threshold", "drifted")


def risk_band_rows(spark: SparkSession, root: str, high: float = 0.70, medium: float = 0.40) -> DataFrame:
    cur = log_rows(spark, root, ["prob"])
    return cur.select("pred_id", "prob", round_half_up("prob", 4).alias("prob_4dp"),
                      risk_band("prob", high, medium).alias("risk_level"))


def threshold_prediction(spark: SparkSession, root: str, t: float = 0.40) -> DataFrame:
    cur = log_rows(spark, root, ["prob"])
    return cur.select("pred_id", "prob", hard_prediction("prob", t).alias("prediction"))


def clip_features(spark: SparkSession, root: str, bounds: dict | None = None) -> DataFrame:
    bounds = bounds or MONEY_BOUNDS
    cur = log_rows(spark, root, list(bounds))
    return cur.select("pred_id", *[clip(f, lo, hi).alias(f) for f, (lo, hi) in bounds.items()])


def rule_label(spark: SparkSession, root: str, u: float = 0.0) -> DataFrame:
    ref = reference_rows(spark, root, ["ref_id", "pay_delay", "bill_amt", "limit_bal", "label"])
    ratio = F.try_divide(F.col("bill_amt").cast("double"), F.col("limit_bal").cast("double") + 1)
    score = (0.5 * (F.col("pay_delay") > 2).cast("double") + 0.3 * (ratio > 0.7).cast("double")
             + F.lit(0.2 * float(u)))
    bad = is_missing("pay_delay") | is_missing("bill_amt") | is_missing("limit_bal") | ratio.isNull()
    return ref.select("ref_id", F.when(bad, F.lit(None).cast("int")).otherwise((score > 0.45).cast("int"))
                      .alias("rule_label"), "label")


def monitor_frame(spark: SparkSession, root: str) -> DataFrame:
    return sides_frame(spark, root)


def complete_labeled_rows(spark: SparkSession, root: str, start: str | None, end: str | None) -> DataFrame:
    """Labeled log rows scored from ``start`` to before ``end`` (null: open) with a score and
    all features present and inside the declared ranges."""
    specs = read_table(spark, root, "feature_specs").collect()
    cur = log_rows(spark, root, ["scored_at", *FEATURES, "prob"], (start, end))
    ok = ~is_missing("prob")
    for s in specs:
        v = F.col(s["feature"]).cast("double")
        lower_bad = (v < s["lower"]) if s["lower_closed"] else (v <= s["lower"])
        upper = s["upper"]
        upper_bad = F.lit(False) if upper is None or upper != upper else (
            (v > upper) if s["upper_closed"] else (v >= upper))
        ok = ok & ~is_missing(s["feature"]) & ~lower_bad & ~upper_bad
    return cur.filter(ok).join(label_table(spark, root), "pred_id", "inner").select(
        "pred_id", "scored_at", *FEATURES, "prob", F.col("label").cast("int"))


def build_reference(spark: SparkSession, root: str, start: str = "2026-01-01", end: str = "2026-04-01",
                    out_dir: str | None = None) -> DataFrame:
    """A new labeled reference from a window of the log. Replaces the previous reference table."""
    out_dir = out_dir or work_dir(spark, "reference")
    complete_labeled_rows(spark, root, start, end).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


REFERENCE_EXPORT_SCHEMA = ("ref_id bigint, age int, limit_bal double, pay_delay int, bill_amt double, "
                           "pay_amt double, education int, prob double, label int")


def reference_export(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "reference_export")
    ref = reference_rows(spark, root, ["ref_id", *FEATURES, "prob", "label"])
    ref.write.mode("overwrite").option("header", True).csv(out_dir)
    return spark.read.schema(REFERENCE_EXPORT_SCHEMA).option("header", True).csv(out_dir)
