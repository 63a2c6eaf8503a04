"""Drift between the reference and the prediction log: per feature, per day, per channel.

The test for each feature follows its kind, the number of distinct values over both
sides and the reference size:

==========================  ==============================  =====================
column                      reference n <= 1000             reference n > 1000
==========================  ==============================  =====================
numeric, k > 5              KS, drift if p < 0.05           Wasserstein / std >= 0.1
categorical, or k <= 5      z (k <= 2) or chi2, p < 0.05    Jensen-Shannon >= 0.1
==========================  ==============================  =====================

All statistics come from one pass of :func:`group_statistics` over value counts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, LongType, MapType, StringType, StructField,
                               StructType, TimestampType)

from scorewatch.functions.columns import hard_prediction, is_null_or_nan, normalized_version, utc_day
from scorewatch.functions.stats import normal_two_sided_p
from scorewatch.operators.twosample import group_statistics, whole_statistics
from scorewatch.plans.common import feature_kinds, long_values, materialize, names_frame
from scorewatch.session import as_table, work_dir
from scorewatch.sources.log import labels as label_table, log_rows, reference_rows
from scorewatch.sources.tables import read_table
from scorewatch.spec import (DATASET_DRIFT_SHARE, DISTANCE_THRESHOLD, FEATURES, LOW_CARDINALITY,
                             P_VALUE_THRESHOLD, SMALL_REFERENCE)

SCORE_COLUMNS = ["age", "limit_bal", "pay_delay", "bill_amt", "pay_amt", "prob"]
P_VALUE_METHODS = ("ks", "chi2", "z")


def choose_method(kind: Column, n: Column, m: Column, k: Column) -> Column:
    small = n <= SMALL_REFERENCE
    numeric_wide = (kind == "numeric") & (k > LOW_CARDINALITY)
    return (F.when(n.isNull() | m.isNull() | (n == 0) | (m == 0), F.lit(None).cast("string"))
            .when(numeric_wide & small, "ks")
            .when(numeric_wide, "wasserstein")
            .when(small & (k <= 2), "z")
            .when(small, "chi2")
            .otherwise("jensen_shannon"))


def method_threshold(method: Column) -> Column:
    return (F.when(method.isin(*P_VALUE_METHODS), F.lit(P_VALUE_THRESHOLD))
            .when(method.isNotNull(), F.lit(DISTANCE_THRESHOLD)))


def method_score(method: Column) -> Column:
    return (F.when(method == "ks", F.col("ks_p_value"))
            .when(method == "chi2", F.col("chi2_p_value"))
            .when(method == "z", F.col("z_p_value"))
            .when(method == "wasserstein", F.col("wasserstein"))
            .when(method == "jensen_shannon", F.col("jensen_shannon")))


def drift_flag(method: Column, score: Column, threshold: Column) -> Column:
    return (F.when(score.isNull(), F.lit(None).cast("boolean"))
            .when(method.isin(*P_VALUE_METHODS), score < threshold)
            .otherwise(score >= threshold))


def decide(stats: DataFrame, kind_col: str = "kind") -> DataFrame:
    """Add method, threshold, score and drifted to a statistics table."""
    method = choose_method(F.col(kind_col), F.col("n_reference"), F.col("n_cur"), F.col("n_distinct"))
    out = stats.withColumn("method", method)
    out = out.withColumn("threshold", method_threshold(F.col("method")))
    out = out.withColumn("score", method_score(F.col("method")))
    return out.withColumn("drifted", drift_flag(F.col("method"), F.col("score"), F.col("threshold")))


def _sides(spark: SparkSession, root: str, columns: list[str], period=None):
    ref = reference_rows(spark, root, columns)
    return ref, log_rows(spark, root, ["scored_at", *columns], period)


def whole_log_statistics(spark: SparkSession, root: str, columns: list[str], period=None) -> DataFrame:
    """Statistics of each column, reference against the whole (or a period of the) log."""
    ref, cur = _sides(spark, root, columns, period)
    return whole_statistics(long_values(ref, columns), long_values(cur, columns))


def _with_all_features(spark, stats: DataFrame, names: list[str]) -> DataFrame:
    return names_frame(spark, names).join(stats, "feature", "left").orderBy("_pos").drop("_pos")


def drift_test_selection(spark: SparkSession, root: str) -> DataFrame:
    """Method and threshold per feature from its kind, reference size and distinct values.

    Only counts are needed, so no test statistic is computed: (feature, value) counts
    (partially aggregated before the exchange) give both side sizes and the distinct
    count, also for a feature that one side lacks."""
    columns = list(FEATURES)
    ref, cur = _sides(spark, root, columns)
    both = (long_values(ref, columns).withColumn("_cur", F.lit(0))
            .unionByName(long_values(cur, columns).withColumn("_cur", F.lit(1))))
    vc = both.groupBy("feature", "value").agg(F.count_if(F.col("_cur") == 0).alias("n_r"),
                                              F.count_if(F.col("_cur") == 1).alias("n_c"))
    stats = vc.groupBy("feature").agg(F.sum("n_r").alias("n_reference"), F.sum("n_c").alias("n_cur"),
                                      F.count(F.lit(1)).alias("n_distinct"))
    kinds = feature_kinds(spark, root)
    t = kinds.join(F.broadcast(stats), "feature", "left")
    t = t.withColumn("method", choose_method(F.col("kind"), F.col("n_reference"), F.col("n_cur"),
                                             F.col("n_distinct")))
    return t.select("feature", "kind",
                    F.coalesce(F.col("n_reference"), F.lit(0)).cast("long").alias("n_reference"),
                    F.coalesce(F.col("n_cur"), F.lit(0)).cast("long").alias("n_current"),
                    F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
                    "method", method_threshold(F.col("method")).alias("threshold"))


def ks_drift(spark: SparkSession, root: str) -> DataFrame:
    stats = whole_log_statistics(spark, root, SCORE_COLUMNS)
    out = _with_all_features(spark, stats, SCORE_COLUMNS)
    return out.select("feature", F.coalesce("n_reference", F.lit(0)).cast("long").alias("n_reference"),
                      F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_current"),
                      F.col("ks_statistic").alias("statistic"), F.col("ks_p_value").alias("p_value"))


def wasserstein_drift(spark: SparkSession, root: str) -> DataFrame:
    stats = whole_log_statistics(spark, root, SCORE_COLUMNS)
    out = _with_all_features(spark, stats, SCORE_COLUMNS)
    return out.select("feature", F.col("wasserstein").alias("distance"))


def chi2_drift(spark: SparkSession, root: str, columns: tuple[str, ...] = ("education", "pay_delay")
               ) -> DataFrame:
    stats = whole_log_statistics(spark, root, list(columns))
    out = _with_all_features(spark, stats, list(columns))
    return out.select("feature", F.col("chi2_statistic").alias("statistic"),
                      F.col("chi2_dof").alias("dof"), F.col("chi2_p_value").alias("p_value"),
                      F.col("n_new").cast("long").alias("n_new_categories"))


def z_test_drift(spark: SparkSession, root: str, threshold: float = 0.40) -> DataFrame:
    """Two-proportion z-test of the hard-prediction rate."""
    ref = reference_rows(spark, root, ["prob"]).filter(~is_null_or_nan("prob"))
    cur = log_rows(spark, root, ["prob"]).filter(~is_null_or_nan("prob"))
    both = (ref.select(F.lit(0).alias("_cur"), hard_prediction("prob", threshold).alias("y"))
            .unionByName(cur.select(F.lit(1).alias("_cur"), hard_prediction("prob", threshold).alias("y"))))
    a = both.agg(F.count_if(F.col("_cur") == 0).alias("n_reference"),
                 F.count_if(F.col("_cur") == 1).alias("n_current"),
                 F.sum(F.when(F.col("_cur") == 0, F.col("y"))).alias("x_r"),
                 F.sum(F.when(F.col("_cur") == 1, F.col("y"))).alias("x_c"))
    n, m = F.col("n_reference").cast("double"), F.col("n_current").cast("double")
    p_r = F.try_divide(F.col("x_r").cast("double"), n)
    p_c = F.try_divide(F.col("x_c").cast("double"), m)
    pooled = F.try_divide((F.col("x_r") + F.col("x_c")).cast("double"), n + m)
    var = pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), m))
    out = a.select("n_reference", "n_current", p_r.alias("p_ref"), p_c.alias("p_cur"),
                   F.when(var > 0, (p_r - p_c) / F.sqrt(var)).alias("z"))
    return out.withColumn("p_value", F.when(F.col("z").isNull(), F.lit(1.0))
                          .otherwise(normal_two_sided_p(F.col("z"))))


def js_drift(spark: SparkSession, root: str) -> DataFrame:
    """Jensen-Shannon distance (natural log) per feature over categories or equal-width bins.

    Categorical features use their categories. A numeric feature with more than 20
    distinct values over both sides uses ceil(log2(n + m)) + 1 equal-width bins on
    the joint [min, max]; otherwise its distinct values are the cells."""
    columns = list(FEATURES)
    ref, cur = _sides(spark, root, columns)
    both = (long_values(ref, columns).withColumn("_cur", F.lit(0))
            .unionByName(long_values(cur, columns).withColumn("_cur", F.lit(1))))
    kinds = feature_kinds(spark, root).select("feature", "kind")
    summary = both.groupBy("feature").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.count_if(F.col("_cur") == 0).alias("n"), F.count_if(F.col("_cur") == 1).alias("m"))
    exact_k = both.select("feature", "value").distinct().groupBy("feature").agg(
        F.count(F.lit(1)).alias("k"))
    summary = summary.join(exact_k, "feature").join(F.broadcast(kinds), "feature")
    b = (F.ceil(F.log2((F.col("n") + F.col("m")).cast("double"))) + 1).cast("long")
    summary = summary.withColumn("binned", (F.col("kind") == "numeric") & (F.col("k") > 20)) \
        .withColumn("b", F.when(F.col("binned"), b))
    width = (F.col("hi") - F.col("lo")) / F.col("b")
    cell = F.when(F.col("binned"),
                  F.least(F.floor((F.col("value") - F.col("lo")) / width), F.col("b") - 1).cast("double")
                  ).otherwise(F.col("value"))
    cells = (both.join(F.broadcast(summary.select("feature", "lo", "b", "binned", "hi")), "feature")
             .withColumn("cell", cell)
             .groupBy("feature", "cell").agg(F.count_if(F.col("_cur") == 0).alias("n_r"),
                                             F.count_if(F.col("_cur") == 1).alias("n_c")))
    cells = cells.join(F.broadcast(summary.select("feature", "n", "m", "b", "k", "binned")), "feature")
    # Shares are null on a side with no values; such a feature gets a null distance.
    p = F.try_divide(F.col("n_r"), F.col("n"))
    q = F.try_divide(F.col("n_c"), F.col("m"))
    mid = (p + q) / 2
    term = (F.when(p > 0, 0.5 * p * F.log(p / mid)).otherwise(F.lit(0.0))
            + F.when(q > 0, 0.5 * q * F.log(q / mid)).otherwise(F.lit(0.0)))
    per = cells.groupBy("feature").agg(F.sum(term).alias("_js"), F.first("b").alias("b"),
                                       F.first("k").alias("k"), F.first("binned").alias("binned"),
                                       F.first("n").alias("n"), F.first("m").alias("m"))
    per = per.select("feature",
                     F.when(F.col("binned"), F.col("b")).otherwise(F.col("k")).cast("long").alias("n_cells"),
                     F.when((F.col("n") > 0) & (F.col("m") > 0),
                            F.sqrt(F.greatest(F.col("_js"), F.lit(0.0)))).alias("distance"))
    return _with_all_features(spark, per, columns).select("feature", "n_cells", "distance")


def drift_table(spark: SparkSession, root: str, columns: list[str] | None = None, period=None
                ) -> DataFrame:
    """Per feature: kind, method, score, threshold and drifted, reference against the log."""
    columns = list(columns or FEATURES)
    stats = whole_log_statistics(spark, root, columns, period)
    kinds = feature_kinds(spark, root).filter(F.col("feature").isin(columns))
    t = decide(kinds.join(F.broadcast(stats), "feature", "left"))
    return t.orderBy("position").select("feature", "kind", "method", "score", "threshold", "drifted")


def summarize_drift(table: DataFrame) -> DataFrame:
    """One row: drifted count, share (3 decimals), overall flag and the feature-to-flag map."""
    tested = table.filter(F.col("drifted").isNotNull())
    a = tested.agg(
        F.count_if(F.col("drifted")).cast("long").alias("number_of_drifted_columns"),
        F.count(F.lit(1)).alias("_tested"),
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("feature", "drifted")))).alias(
            "drift_by_column"))
    share = F.try_divide(F.col("number_of_drifted_columns").cast("double"), F.col("_tested").cast("double"))
    return a.select("number_of_drifted_columns", F.round(share, 3).alias("share_of_drifted_columns"),
                    F.when(F.col("_tested") > 0, share >= DATASET_DRIFT_SHARE).alias("dataset_drift_detected"),
                    "drift_by_column", F.col("_tested").alias("n_tested"))


def dataset_drift(spark: SparkSession, root: str) -> DataFrame:
    return summarize_drift(drift_table(spark, root)).drop("n_tested")


def column_drift(spark: SparkSession, root: str,
                 columns: tuple[str, ...] = ("pay_delay", "bill_amt", "age")) -> DataFrame:
    """Drift tests of only the named columns; the scans read nothing else."""
    t = drift_table(spark, root, list(columns))
    return t.select("feature", "method", "score", "threshold", "drifted")


SUMMARY_SCHEMA = StructType([
    StructField("period_start", TimestampType()), StructField("period_end", TimestampType()),
    StructField("n_reference", LongType()), StructField("n_current", LongType()),
    StructField("number_of_drifted_columns", LongType()),
    StructField("share_of_drifted_columns", DoubleType()),
    StructField("dataset_drift_detected", BooleanType()),
    StructField("drift_by_column", MapType(StringType(), BooleanType())),
])


def drift_check(spark: SparkSession, root: str, start=None, end=None, out_dir: str | None = None
                ) -> DataFrame:
    """Compare a period of the log with the reference; publish the drift table, the
    summary JSON document and the quality profiles of both sides under ``out_dir``."""
    from scorewatch.plans.quality import numeric_profile_of
    out_dir = out_dir or work_dir(spark, "drift_check")
    period = (start, end)
    ref, cur = _sides(spark, root, list(FEATURES), period)
    stats = whole_statistics(long_values(ref, list(FEATURES)), long_values(cur, list(FEATURES)))
    kinds = feature_kinds(spark, root)
    table = decide(kinds.join(F.broadcast(stats), "feature", "left")).select(
        "feature", "kind", "method", "score", "threshold", "drifted")
    table_path = os.path.join(out_dir, "drift_table")
    table.write.mode("overwrite").parquet(table_path)
    table = spark.read.parquet(table_path)
    counts = (ref.agg(F.count(F.lit(1)).alias("n_reference"))
              .crossJoin(cur.agg(F.count(F.lit(1)).alias("n_current"))))
    summary = summarize_drift(table).drop("n_tested").crossJoin(counts).select(
        F.lit(start).cast("timestamp").alias("period_start"), F.lit(end).cast("timestamp").alias("period_end"),
        "n_reference", "n_current", "number_of_drifted_columns", "share_of_drifted_columns",
        "dataset_drift_detected", "drift_by_column")
    summary_path = os.path.join(out_dir, "summary")
    summary.coalesce(1).write.mode("overwrite").json(summary_path)
    numeric_profile_of(ref, cur).write.mode("overwrite").parquet(os.path.join(out_dir, "quality_profile"))
    return spark.read.schema(SUMMARY_SCHEMA).json(summary_path)


def summary_json_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The drift summary over the whole log, written as JSON and read back with a fixed schema."""
    out = drift_check(spark, root)
    return out.select("n_reference", "n_current", "number_of_drifted_columns",
                      "share_of_drifted_columns", "dataset_drift_detected", "drift_by_column")


def grouped_drift(ref: DataFrame, cur: DataFrame, group_cols: list[str], kinds: DataFrame,
                  columns: list[str]) -> DataFrame:
    # p-value tests are chosen only for references of at most SMALL_REFERENCE rows.
    stats = group_statistics(long_values(ref, columns), long_values(cur, columns, group_cols),
                             group_cols, p_value_rows=F.col("n_reference") <= SMALL_REFERENCE)
    return decide(stats.join(F.broadcast(kinds), "feature"))


def daily_drift(spark: SparkSession, root: str, history_dir: str | None = None) -> DataFrame:
    """Each UTC day of scoring against the reference; closed days are appended to a
    history table partitioned by day, a rerun replacing that day's rows."""
    columns = list(FEATURES)
    ref = reference_rows(spark, root, columns)
    cur = log_rows(spark, root, ["scored_at", *columns]).withColumn("day", utc_day("scored_at"))
    t = grouped_drift(ref, cur, ["day"], feature_kinds(spark, root), columns)
    result = materialize(t.select("day", "feature", F.col("n_cur").cast("long").alias("n_current"),
                                  "method", "score", "threshold", "drifted"))
    history_dir = history_dir or work_dir(spark, "daily_drift_history")
    last_day = result.agg(F.max("day")).first()[0]
    closed = result.filter(F.col("day") < F.lit(last_day)) if last_day is not None else result
    # Days x features rows: one task per day keeps one file per day folder.
    (closed.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(history_dir))
    return result


def drift_by_partner(spark: SparkSession, root: str) -> DataFrame:
    """Per referring-partner channel, each feature against the reference."""
    columns = list(FEATURES)
    ref = reference_rows(spark, root, columns)
    # The partner list is a fixed registry (thousands of rows), broadcast to the log.
    partners = read_table(spark, root, "partners").select(
        "partner_id", F.lower(F.trim("channel")).alias("channel"))
    cur = (log_rows(spark, root, ["partner_id", *columns])
           .join(F.broadcast(partners), "partner_id", "left")
           .withColumn("channel", F.coalesce(F.col("channel"), F.lit("unknown"))))
    t = grouped_drift(ref, cur, ["channel"], feature_kinds(spark, root), columns)
    return t.select("channel", "feature", F.col("n_cur").cast("long").alias("n_current"), "method",
                    "score", "threshold", "drifted")


def drift_by_model_version(spark: SparkSession, root: str) -> DataFrame:
    """Each feature against the reference, separately for the rows of each model version."""
    columns = list(FEATURES)
    # The plan is used three times below; a slim copy of the log saves two deduplications.
    cur = as_table(log_rows(spark, root, ["scored_at", "model_version", *columns]).withColumn(
        "model_version", normalized_version("model_version")))
    tests = grouped_drift(reference_rows(spark, root, columns), cur, ["model_version"],
                          feature_kinds(spark, root), columns)
    # Versions x features rows: a version without values for a feature keeps its row.
    grid = cur.groupBy("model_version").agg(
        F.min("scored_at").alias("first_scored_at"), F.max("scored_at").alias("last_scored_at")).withColumn(
        "feature", F.explode(F.array(*[F.lit(c) for c in columns])))
    return grid.join(tests, ["model_version", "feature"], "left").select(
        "model_version", "feature", "first_scored_at", "last_scored_at",
        F.coalesce("n_cur", F.lit(0)).cast("long").alias("n_current"), "method", "score", "threshold", "drifted")


def drift_check_period(spark: SparkSession, root: str, start: str | None = "2026-09-30 00:00:00+00:00",
                       end: str | None = None, out_dir: str | None = None) -> DataFrame:
    """:func:`drift_check` of the predictions scored from ``start`` to before ``end``."""
    return drift_check(spark, root, start, end, out_dir)


def prediction_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of the score (numeric rules) and of the default label (categorical)."""
    ref = reference_rows(spark, root, ["prob", "label"])
    cur = log_rows(spark, root, ["prob"])
    prob_stats = whole_statistics(long_values(ref, ["prob"]), long_values(cur, ["prob"])).withColumn("kind", F.lit("numeric"))
    prob_t = decide(prob_stats)
    logged = read_table(spark, root, "predictions").select("pred_id").distinct()
    cur_labels = label_table(spark, root).join(logged, "pred_id", "left_semi")
    lab_stats = whole_statistics(long_values(ref, ["label"]), long_values(cur_labels, ["label"]))
    small = F.col("n_reference") <= SMALL_REFERENCE
    lab_method = (F.when((F.col("n_reference") == 0) | (F.col("n_cur") == 0), F.lit(None).cast("string"))
                  .when(small, "z").otherwise("jensen_shannon"))
    lab_t = lab_stats.withColumn("method", lab_method)
    lab_t = lab_t.withColumn("threshold", method_threshold(F.col("method"))) \
        .withColumn("score", method_score(F.col("method")))
    lab_t = lab_t.withColumn("drifted", drift_flag(F.col("method"), F.col("score"), F.col("threshold")))
    cols = [F.col("n_reference").cast("long").alias("n_reference"),
            F.col("n_cur").cast("long").alias("n_current"), "method", "score", "threshold", "drifted"]
    both = (prob_t.select(F.lit("prob").alias("target"), *cols)
            .unionByName(lab_t.select(F.lit("label").alias("target"), *cols)))
    return both


def approx_ks_drift(spark: SparkSession, root: str, levels: int = 1000, accuracy: int = 10000
                    ) -> DataFrame:
    """KS statistic from mergeable quantile summaries of each side.

    Each side is summarized by ``levels - 1`` approximate quantiles (one partial
    aggregate per task, merged; no sort of the data). Each side's CDF is then known
    within about 1/levels + 1/accuracy at the summary points, which bounds the error
    of the statistic well inside 0.02."""
    columns = SCORE_COLUMNS
    ref, cur = _sides(spark, root, columns)
    fracs = [i / levels for i in range(1, levels)]
    both = (long_values(ref, columns).withColumn("side", F.lit(0))
            .unionByName(long_values(cur, columns).withColumn("side", F.lit(1))))
    summ = both.groupBy("feature", "side").agg(
        F.percentile_approx("value", fracs, accuracy).alias("q"), F.count(F.lit(1)).alias("n"))
    pts = summ.select("feature", "side", F.explode("q").alias("x"))
    grid = pts.groupBy("feature", "x").agg(F.count_if(F.col("side") == 0).alias("r"),
                                           F.count_if(F.col("side") == 1).alias("c"))
    w = Window.partitionBy("feature").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    grid = grid.withColumn("Fr", F.sum("r").over(w) / levels).withColumn("Fc", F.sum("c").over(w) / levels)
    stat = grid.groupBy("feature").agg(F.max(F.abs(F.col("Fr") - F.col("Fc"))).alias("statistic"))
    present = summ.groupBy("feature").agg(F.count(F.lit(1)).alias("_sides"))
    stat = stat.join(present, "feature").withColumn(
        "statistic", F.when(F.col("_sides") == 2, F.col("statistic")))
    out = _with_all_features(spark, stat.drop("_sides"), columns)
    return out.select("feature", "statistic", (F.col("statistic") > 0.1).alias("drifted"))
