"""Streams over the prediction log: clean ingest and incrementally kept aggregates.

Re-delivered lines repeat a ``pred_id`` with a later ``logged_at``. A prediction counts once, in its
own period and with the values of the line logged first, however late it or its copies arrive.

``prediction_log_ingest`` merges each micro-batch into a clean log table partitioned by scoring date.
The aggregates write only what a batch adds: partial counts and moments of its new lines, which readers
add up. A line that turns out to be older than the one counted before takes that one's place: the
partial rows of the former line carry the sign -1.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.functions.columns import (finite_or_null, is_missing, is_null_or_nan, utc_day, utc_hour,
                                          utc_week_start)
from scorewatch.operators.calibration import apply_isotonic, kept_isotonic
from scorewatch.plans.common import long_values, materialize
from scorewatch.plans.performance import weekly_estimated_auc
from scorewatch.plans.quality import decile_edges
from scorewatch.session import checkpoint, ensure_checkpoint_dir, work_dir
from scorewatch.sources.log import clean_log_table, dedup_log, first_per_key, reference_rows
from scorewatch.spec import FEATURES
from scorewatch.streaming.common import frozen, other_batches, path_exists, run_available, table_stream, write_batch


def replace_partitions(rows: DataFrame, table: str, partition: str, order: str) -> None:
    """Write ``rows`` over the partitions that they belong to; other partitions stay.

    Contiguous ranges go to each task, so a task writes few folders."""
    (rows.repartitionByRange(partition, order).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(table))


def merge_lines(spark: SparkSession, batch: DataFrame, table: str) -> list:
    """Merge raw log lines into the clean log at ``table``; return the scoring dates they touch.

    Copies of a line share their scoring time, so only the partitions of these dates are read."""
    clean = clean_log_table(batch)
    dates = [r[0] for r in clean.select("scored_date").distinct().collect()]
    if not dates:
        return dates
    if path_exists(spark, table):
        old = spark.read.parquet(table).where(F.col("scored_date").isin(dates))
        clean = first_per_key(old.unionByName(clean.select(*old.columns)), "pred_id", [F.col("logged_at").asc()])
    replace_partitions(checkpoint(clean), table, "scored_date", "pred_id")
    return dates


def prediction_log_ingest(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Load raw log lines as a stream into a clean table partitioned by scoring date.

    Each micro-batch is reduced to one row per pred_id (first logged line), merged with
    the rows already stored for the same dates, and those date partitions are
    rewritten; rerunning or replaying files therefore adds no duplicates."""
    table_dir = table_dir or work_dir(spark, "prediction_log")
    table = os.path.join(table_dir, "table")
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_lines(spark, batch, table)

    run_available(table_stream(spark, root, "predictions").writeStream.foreachBatch(handle),
                  os.path.join(table_dir, "_checkpoint"))
    return spark.read.parquet(table).select(
        "pred_id", "scored_at", "logged_at", "scored_date", "lateness_seconds", "applicant_id", "partner_id",
        "model_version", *FEATURES, "prob")


def signed_lines(spark: SparkSession, batch: DataFrame, counted: str, batch_id: int) -> DataFrame:
    """What a batch changes in the set of counted lines: new lines with ``sign`` 1, and lines that an
    older copy replaces with ``sign`` -1. The new lines join the table ``counted``.

    Copies of a line share their scoring time, so only the partitions of the batch's dates are read."""
    lines = dedup_log(batch.select("pred_id", "logged_at", "scored_at", *FEATURES, "prob")).withColumn(
        "scored_date", utc_day("scored_at"))
    added = lines.withColumn("sign", F.lit(1))
    if path_exists(spark, counted):
        lines = checkpoint(lines)
        dates = [r[0] for r in lines.select("scored_date").distinct().collect()]
        before = other_batches(spark, counted, lines, batch_id).where(F.col("scored_date").isin(dates))
        before = dedup_log(before.join(lines.select("pred_id"), "pred_id", "left_semi"))
        known = before.select("pred_id", F.col("logged_at").alias("known_at"))
        lines = lines.join(known, "pred_id", "left").where("known_at is null or logged_at < known_at").drop("known_at")
        replaced = before.join(lines.select("pred_id"), "pred_id", "left_semi")
        added = lines.withColumn("sign", F.lit(1)).unionByName(replaced.withColumn("sign", F.lit(-1)))
    added = checkpoint(added)
    write_batch(added.where("sign = 1").drop("sign").repartition("scored_date"), counted, batch_id, ["scored_date"])
    return added


def keep_aggregates(spark: SparkSession, root: str, out_dir: str, aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The partial rows that ``aggregate`` gave for the lines of each micro-batch.

    ``aggregate`` groups by ``sign``, among others."""
    counted, parts = os.path.join(out_dir, "counted"), os.path.join(out_dir, "parts")
    ensure_checkpoint_dir(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(aggregate(signed_lines(spark, batch, counted, batch_id)), parts, batch_id)

    run_available(table_stream(spark, root, "predictions").writeStream.foreachBatch(handle),
                  os.path.join(out_dir, "_checkpoint"))
    return spark.read.parquet(parts).drop("batch_id")


def merged_moments(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Mean and sample deviation per key from partial rows of ``sign``, ``n``, ``mean`` and ``squares``, the sum of
    squared distances from that mean."""
    n = F.col("sign") * F.col("n")
    whole = Window.partitionBy(*keys)
    mean = F.try_divide(F.sum(n * F.coalesce("mean", F.lit(0.0))).over(whole), F.sum(n).over(whole))
    squares = F.col("sign") * F.col("squares") + n * F.pow(F.col("mean") - F.col("all_mean"), 2)
    total = F.sum(n)
    return parts.withColumn("all_mean", mean).groupBy(*keys).agg(
        F.sum(F.col("sign") * F.col("n_rows")).alias("n_rows"), F.sum(F.col("sign") * F.col("n_missing")).alias("n_missing"),
        F.any_value("all_mean").alias("mean"),
        F.when(total > 1, F.sqrt(F.greatest(F.sum(squares), F.lit(0.0)) / (total - 1))).alias("std"))


def hourly_feature_stats(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per hour of scoring and feature: rows, missing values, mean and deviation."""
    def moments(lines: DataFrame) -> DataFrame:
        longs = lines.select("sign", utc_hour("scored_at").alias("hour_start"),
                             *[F.col(f).cast("double").alias(f) for f in FEATURES]).unpivot(
            ["sign", "hour_start"], list(FEATURES), "feature", "x")
        x = finite_or_null("x")
        return longs.groupBy("sign", "hour_start", "feature").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(is_missing("x")).alias("n_missing"), F.count(x).alias("n"),
            F.avg(x).alias("mean"), (F.var_pop(x) * F.count(x)).alias("squares"))

    parts = keep_aggregates(spark, root, out_dir or work_dir(spark, "hourly_feature_stats"), moments)
    return merged_moments(parts, ["hour_start", "feature"]).where("n_rows > 0")


def bin_edges(spark: SparkSession, root: str, features: list[str]) -> DataFrame:
    """The nine decile edges of each feature of the reference."""
    return decile_edges(long_values(reference_rows(spark, root, features), features), ["feature"])


def stream_daily_bin_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per-day counts in reference decile bins, with the edges of the stream's first start."""
    out_dir = out_dir or work_dir(spark, "stream_daily_bin_counts")
    numeric = [f for f in FEATURES if f != "education"]
    kept = frozen(spark, os.path.join(out_dir, "edges"), lambda: bin_edges(spark, root, numeric))
    edges = {r["feature"]: [float(e) for e in r["decile_edges"]] for r in kept.collect()}
    bins = []
    for f in FEATURES:
        x = F.col(f).cast("double")
        if f == "education":
            b = x.cast("int")
        else:
            # A feature without reference values has no edges: its values fall in bin 0.
            b = sum(((x >= F.lit(e)).cast("int") for e in edges.get(f, [])), F.lit(0))
        bins.append(F.when(is_missing(f), F.lit(-1)).otherwise(b).cast("int").alias(f))

    def counts(lines: DataFrame) -> DataFrame:
        longs = lines.select("sign", F.col("scored_date").alias("day"), *bins).unpivot(
            ["sign", "day"], list(FEATURES), "feature", "bin")
        return longs.groupBy("sign", "day", "feature", "bin").agg(F.count(F.lit(1)).alias("n"))

    parts = keep_aggregates(spark, root, out_dir, counts)
    return parts.groupBy("day", "feature", "bin").agg(F.sum(F.col("sign") * F.col("n")).alias("n")).where("n > 0")


def stream_weekly_score_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per week and score value: rows and calibrated mass, with the calibration of the stream's first start."""
    out_dir = out_dir or work_dir(spark, "stream_weekly_score_counts")
    model = kept_isotonic(reference_rows(spark, root, ["prob", "label"]), os.path.join(out_dir, "calibration"))

    def counts(lines: DataFrame) -> DataFrame:
        scored = lines.filter(~is_null_or_nan("prob")).groupBy("sign", utc_week_start("scored_at").alias("week_start"), "prob").agg(
            F.count(F.lit(1)).alias("n"))
        return apply_isotonic(scored, model, out="q")

    parts = keep_aggregates(spark, root, out_dir, counts)
    n = F.sum(F.col("sign") * F.col("n"))
    return parts.groupBy("week_start", "prob").agg(n.alias("n"), (n * F.any_value("q")).alias("sum_q")).where("n > 0")


def weekly_auc_from_counts(counts: DataFrame) -> DataFrame:
    """Weekly CBPE AUC from the streamed (week_start, prob, n, sum_q) rows alone."""
    from scorewatch.operators.auc import grouped_auc
    return grouped_auc(counts, ["week_start"], "prob", F.col("sum_q"), F.col("n") - F.col("sum_q"))


def weekly_estimated_auc_stream(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Weekly AUC estimates from the streamed score counts, beside those from the log itself."""
    counts = materialize(stream_weekly_score_counts(spark, root, out_dir))
    rows = counts.groupBy("week_start").agg(F.sum("n").alias("n_rows"))
    streamed = weekly_auc_from_counts(counts).select("week_start", F.col("auc").alias("streamed_auc"))
    batch = weekly_estimated_auc(spark, root).select("week_start", F.col("estimated_auc").alias("batch_auc"))
    return rows.join(streamed, "week_start", "left").join(batch, "week_start", "left")
