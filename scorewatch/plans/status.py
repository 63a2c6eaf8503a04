"""Composite jobs: alert records, the dashboard status row and the full monitoring suite."""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import day_start
from scorewatch.plans.common import materialize
from scorewatch.session import work_dir
from scorewatch.spec import FEATURES
from scorewatch.streaming.common import path_exists

ALERT_KEYS = ["kind", "subject", "period_start"]


def alert_rows(spark: SparkSession, root: str) -> DataFrame:
    from scorewatch.plans.drift import daily_drift
    from scorewatch.plans.performance import performance_estimate
    drift = daily_drift(spark, root).filter(F.col("drifted")).select(
        F.lit("drift").alias("kind"), F.col("feature").alias("subject"),
        day_start("day").alias("period_start"), F.col("score").alias("value"), "threshold")
    perf = performance_estimate(spark, root).filter(F.col("alert")).select(
        F.lit("performance").alias("kind"), F.lit("roc_auc").alias("subject"),
        F.col("chunk_start").alias("period_start"), F.col("estimated_auc").alias("value"),
        F.when(F.col("estimated_auc") < F.col("lower_threshold"), F.col("lower_threshold"))
        .otherwise(F.col("upper_threshold")).alias("threshold"))
    both = drift.unionByName(perf)
    payload = F.to_json(F.struct("kind", "subject", "period_start", "value", "threshold"),
                        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"})
    return both.withColumn("payload", payload)


def alert_events(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Append new alerts to an alert table, skipping ones already recorded."""
    table_dir = table_dir or work_dir(spark, "alerts")
    rows = materialize(alert_rows(spark, root))
    if path_exists(spark, table_dir):
        new = rows.join(spark.read.parquet(table_dir).select(*ALERT_KEYS), ALERT_KEYS, "left_anti")
    else:
        new = rows
    new.write.mode("append").parquet(table_dir)
    return rows


def monitor_status(spark: SparkSession, root: str) -> DataFrame:
    from scorewatch.plans.drift import drift_table, summarize_drift
    from scorewatch.plans.performance import performance_estimate_rows
    table = materialize(drift_table(spark, root))
    drift = summarize_drift(table)
    status = table.filter(F.col("drifted").isNotNull()).agg(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct("feature", F.when(F.col("drifted"), "drift").otherwise("ok"))))).alias("feature_status"))
    perf = performance_estimate_rows(spark, root).agg(
        F.round(F.avg("estimated_auc"), 4).alias("estimated_auc_mean"),
        F.round(F.min("estimated_auc"), 4).alias("estimated_auc_min"),
        F.coalesce(F.bool_or(F.coalesce(F.col("alert"), F.lit(False))), F.lit(False)).alias("performance_alert"))
    return drift.crossJoin(status).crossJoin(perf).select(
        "dataset_drift_detected", F.col("number_of_drifted_columns").alias("drifted_features"),
        F.col("n_tested").cast("long").alias("total_features"), "estimated_auc_mean", "estimated_auc_min",
        "performance_alert", "feature_status")


def extended_monitoring(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the full suite and publish each section; return one row per section with
    its row count and number of alerting rows."""
    from scorewatch.plans.classification import class_report, classification_metrics, confusion_matrix
    from scorewatch.plans.drift import column_drift, prediction_drift
    from scorewatch.plans.quality import missing_values
    from scorewatch.plans.univariate import both_chunks, chunk_js, chunk_ks, reconstruction_drift
    out_dir = out_dir or work_dir(spark, "extended_monitoring")
    chunks = both_chunks(spark, root, list(FEATURES))
    sections = [
        ("confusion_matrix", confusion_matrix, None),
        ("classification_metrics", classification_metrics, None),
        ("class_report", class_report, None),
        ("target_drift", prediction_drift, "drifted"),
        ("column_drift", column_drift, "drifted"),
        ("missing_values", missing_values, None),
        ("univariate_chunk_ks", partial(chunk_ks, chunks=chunks), "alert"),
        ("univariate_chunk_js", partial(chunk_js, chunks=chunks), "alert"),
        ("reconstruction_drift", partial(reconstruction_drift, chunks=chunks), "alert"),
    ]
    out = []
    for name, job, flag in sections:
        path = os.path.join(out_dir, name)
        job(spark, root).write.mode("overwrite").parquet(path)
        res = spark.read.parquet(path)
        alerts = res.agg(F.count_if(F.coalesce(F.col(flag), F.lit(False)))).first()[0] if flag else 0
        out.append((name, res.count(), int(alerts), path))
    return spark.createDataFrame(out, "section string, n_rows long, n_alerts long, path string")
