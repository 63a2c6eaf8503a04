"""Data quality of the reference and the log: profiles, missing values, ranges, correlations.

Exact quartiles are taken from value counts and bucketed running counts rather than
Spark's ``percentile``, which keeps every distinct value of a group in one buffer.
"""

from __future__ import annotations

import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import (finite_or_null, is_finite, is_infinite, is_missing,
                                          is_null_or_nan, normalized_version, risk_band, utc_day)
from scorewatch.operators.ordered import running_sums
from scorewatch.plans.common import long_values, materialize
from scorewatch.session import work_dir
from scorewatch.sources.log import log_rows, reference_rows
from scorewatch.sources.tables import read_table
from scorewatch.spec import FEATURES

PROFILE_COLUMNS = ["age", "limit_bal", "pay_delay", "bill_amt", "pay_amt", "prob"]
QUALITY_COLUMNS = [*FEATURES, "prob"]


def _two_sides(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    ref = reference_rows(spark, root, columns).withColumn("side", F.lit("reference"))
    cur = log_rows(spark, root, columns).drop("pred_id").withColumn("side", F.lit("current"))
    return ref.unionByName(cur)


def exact_quantiles(long_df: DataFrame, group_cols: list[str], probs: list[float],
                    n_buckets: int | None = None) -> DataFrame:
    """Linear-interpolation quantiles at position q*(c-1) of each group's sorted values."""
    counts = long_df.groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*group_cols).agg(F.sum("n").alias("c"))
    run = running_sums(counts, group_cols, ["value"], ["n"], n_buckets=n_buckets)
    run = run.join(F.broadcast(totals), group_cols)
    aggs = []
    for i, q in enumerate(probs):
        pos = F.lit(q) * (F.col("c") - 1)
        for tag, r in (("lo", F.floor(pos)), ("hi", F.ceil(pos))):
            hit = ((F.col("cum_n") - F.col("n")) <= r) & (r < F.col("cum_n"))
            aggs.append(F.max(F.when(hit, F.col("value"))).alias(f"_{tag}{i}"))
    aggs.append(F.first("c").alias("_c"))
    a = run.groupBy(*group_cols).agg(*aggs)
    outs = []
    for i, q in enumerate(probs):
        pos = F.lit(q) * (F.col("_c") - 1)
        frac = pos - F.floor(pos)
        outs.append((F.col(f"_lo{i}") + frac * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}"))
    return a.select(*group_cols, *outs)


def numeric_profile_of(ref: DataFrame, cur: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = list(columns or [c for c in PROFILE_COLUMNS if c in ref.columns and c in cur.columns])
    both = (ref.select(*columns).withColumn("side", F.lit("reference"))
            .unionByName(cur.select(*columns).withColumn("side", F.lit("current"))))
    raw = both.select("side", *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        ["side"], columns, "column_name", "x")
    counts = raw.groupBy("side", "column_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_null_or_nan("x")).alias("n_missing"),
        F.count_if(is_infinite("x")).alias("n_infinite"),
        F.avg(finite_or_null("x")).alias("mean"),
        F.stddev_samp(finite_or_null("x")).alias("std"),
        F.min(finite_or_null("x")).alias("min"),
        F.max(finite_or_null("x")).alias("max"))
    fin = raw.filter(is_finite("x")).select("side", "column_name", F.col("x").alias("value"))
    vc = fin.groupBy("side", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    distinct = vc.groupBy("side", "column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.max_by("value", F.struct(F.col("n"), -F.col("value"))).alias("mode"))
    qs = exact_quantiles(fin, ["side", "column_name"], [0.25, 0.5, 0.75])
    out = (counts.join(distinct, ["side", "column_name"], "left").join(qs, ["side", "column_name"], "left"))
    return out.select("side", "column_name", "n_rows", "n_missing", "n_infinite", "mean", "std", "min",
                      F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"),
                      "max", F.col("n_distinct").cast("long").alias("n_distinct"),
                      "mode")


def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    ref = reference_rows(spark, root, PROFILE_COLUMNS)
    cur = log_rows(spark, root, PROFILE_COLUMNS)
    return numeric_profile_of(ref, cur, PROFILE_COLUMNS)


def approx_numeric_profile(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about 1/accuracy) and HyperLogLog++ distinct counts."""
    both = _two_sides(spark, root, PROFILE_COLUMNS)
    fin = long_values(both, PROFILE_COLUMNS, ["side"]).withColumnRenamed("feature", "column_name")
    return fin.groupBy("side", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
        F.approx_count_distinct("value", 0.01).alias("n_distinct_approx")).select(
        "side", "column_name", "n", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"), "n_distinct_approx")


def categorical_profile(spark: SparkSession, root: str, column: str = "education") -> DataFrame:
    both = _two_sides(spark, root, [column]).filter(F.col(column).isNotNull())
    vc = both.groupBy(column).agg(F.count_if(F.col("side") == "reference").alias("n_r"),
                                  F.count_if(F.col("side") == "current").alias("n_c"))
    v = F.col(column)
    a = vc.agg(
        F.count_if(F.col("n_r") > 0).alias("ref_distinct"),
        F.count_if(F.col("n_c") > 0).alias("cur_distinct"),
        F.max_by(v, F.struct(F.col("n_r"), -v)).alias("ref_mode"),
        F.max_by(v, F.struct(F.col("n_c"), -v)).alias("cur_mode"),
        F.max("n_r").alias("_r_top"), F.max("n_c").alias("_c_top"),
        F.sum("n_r").alias("_nr"), F.sum("n_c").alias("_nc"),
        F.count_if((F.col("n_c") > 0) & (F.col("n_r") == 0)).alias("n_new"),
        F.count_if((F.col("n_r") > 0) & (F.col("n_c") == 0)).alias("n_absent"))
    return a.select(F.lit(column).alias("column_name"), F.col("ref_distinct").cast("long"),
                    F.col("cur_distinct").cast("long"),
                    F.when(F.col("_nr") > 0, F.col("ref_mode")).cast("long").alias("ref_mode"),
                    F.when(F.col("_nc") > 0, F.col("cur_mode")).cast("long").alias("cur_mode"),
                    F.try_divide(F.col("_r_top").cast("double"), F.col("_nr")).alias("ref_mode_share"),
                    F.try_divide(F.col("_c_top").cast("double"), F.col("_nc")).alias("cur_mode_share"),
                    F.col("n_new").cast("long"), F.col("n_absent").cast("long"))


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    cols = QUALITY_COLUMNS
    both = _two_sides(spark, root, cols)
    norm = both.select("side", *[F.when(F.col(c).isNull(), F.lit(None)).otherwise(
        F.col(c).cast("double")).alias(c) for c in cols])
    rows = norm.groupBy("side").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.expr(" AND ".join(f"({c} IS NULL OR isnan({c}) OR abs({c}) = double('inf'))"
                                       for c in cols))).alias("n_empty_rows"))
    # Distinct value tuples: grouping treats nulls as equal and NaN as equal to NaN.
    tuples = norm.groupBy("side", *cols).count().groupBy("side").agg(
        F.count(F.lit(1)).alias("_tuples"))
    fin = long_values(both, cols, ["side"])
    vc = fin.groupBy("side", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    per_col = vc.groupBy("side", "feature").agg(F.count(F.lit(1)).alias("k"), F.max("n").alias("top"))
    per_col = per_col.join(rows.select("side", "n_rows"), "side")
    col_stats = per_col.groupBy("side").agg(
        F.count_if(F.col("k") == 1).alias("n_constant_columns"),
        F.count_if(F.col("top") >= 0.95 * F.col("n_rows")).alias("n_almost_constant_columns"),
        F.count(F.lit(1)).alias("_nonempty"))
    out = rows.join(tuples, "side").join(col_stats, "side", "left")
    return out.select(
        "side", "n_rows", F.lit(len(cols)).alias("n_columns"),
        F.coalesce("n_constant_columns", F.lit(0)).cast("int").alias("n_constant_columns"),
        F.coalesce("n_almost_constant_columns", F.lit(0)).cast("int").alias("n_almost_constant_columns"),
        (F.lit(len(cols)) - F.coalesce("_nonempty", F.lit(0))).cast("int").alias("n_empty_columns"),
        F.col("n_empty_rows").cast("long"), (F.col("n_rows") - F.col("_tuples")).cast("long").alias(
            "n_duplicate_rows"))


def missing_values(spark: SparkSession, root: str) -> DataFrame:
    cols = QUALITY_COLUMNS
    both = _two_sides(spark, root, cols)
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    aggs += [F.count_if(is_missing(c)).alias(c) for c in cols]
    aggs.append(F.count_if(F.expr(" OR ".join(
        f"({c} IS NULL OR isnan({c}) OR abs({c}) = double('inf'))" for c in cols))).alias("_any_"))
    a = both.groupBy("side").agg(*aggs)
    long = a.unpivot(["side", "n_rows"], [*cols, "_any_"], "column_name", "n_missing")
    return long.select("side", "column_name", "n_rows", F.col("n_missing").cast("long"),
                       F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("share"))


def _bounds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_specs").select(
        "feature", "lower", "upper", "lower_closed", "upper_closed")


def below_expr(v, lower, lower_closed):
    return F.when(F.col(lower).isNull(), F.lit(False)).when(
        F.col(lower_closed), v < F.col(lower)).otherwise(v <= F.col(lower))


def above_expr(v, upper, upper_closed):
    return F.when(F.col(upper).isNull() | F.isnan(F.col(upper)), F.lit(False)).when(
        F.coalesce(F.col(upper_closed), F.lit(True)), v > F.col(upper)).otherwise(v >= F.col(upper))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    both = _two_sides(spark, root, list(FEATURES))
    raw = both.select("side", *[F.col(c).cast("double").alias(c) for c in FEATURES]).unpivot(
        ["side"], list(FEATURES), "feature", "value").filter(~is_null_or_nan("value"))
    # Six declared ranges: a fixed, tiny table.
    j = raw.join(F.broadcast(_bounds(spark, root)), "feature")
    v = F.col("value")
    a = j.groupBy("side", "feature").agg(
        F.count(F.lit(1)).alias("n_checked"),
        F.count_if(below_expr(v, "lower", "lower_closed")).alias("n_below"),
        F.count_if(above_expr(v, "upper", "upper_closed")).alias("n_above"))
    return a.select("side", "feature", "n_checked", F.col("n_below").cast("long"),
                    F.col("n_above").cast("long"),
                    F.try_divide((F.col("n_below") + F.col("n_above")).cast("double"),
                                 F.col("n_checked")).alias("share"))


def correlation_shift(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each of the 21 pairs per side, in one aggregate per side."""
    cols = QUALITY_COLUMNS
    both = _two_sides(spark, root, cols).select(
        "side", *[finite_or_null(c).alias(c) for c in cols])
    pairs = list(itertools.combinations(cols, 2))
    aggs = []
    for i, (a, b) in enumerate(pairs):
        ok = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(ok, F.col(a)), F.when(ok, F.col(b))
        aggs += [F.covar_pop(xa, xb).alias(f"cov{i}"), F.stddev_pop(xa).alias(f"sa{i}"),
                 F.stddev_pop(xb).alias(f"sb{i}"), F.count_if(ok).alias(f"n{i}")]
    a = both.groupBy("side").agg(*aggs)
    rows = []
    for i, (ca, cb) in enumerate(pairs):
        corr = F.when((F.col(f"n{i}") >= 2) & (F.col(f"sa{i}") > 0) & (F.col(f"sb{i}") > 0),
                      F.col(f"cov{i}") / (F.col(f"sa{i}") * F.col(f"sb{i}")))
        rows.append(F.struct(F.lit(ca).alias("column_a"), F.lit(cb).alias("column_b"),
                             F.lit(i).alias("_pos"), corr.alias("corr")))
    long = a.select("side", F.explode(F.array(*rows)).alias("r")).select("side", "r.*")
    ref = long.filter(F.col("side") == "reference").select("column_a", "column_b", "_pos",
                                                            F.col("corr").alias("ref_corr"))
    cur = long.filter(F.col("side") == "current").select("column_a", "column_b",
                                                          F.col("corr").alias("cur_corr"))
    out = ref.join(cur, ["column_a", "column_b"], "full")
    return out.orderBy("_pos").select("column_a", "column_b", "ref_corr", "cur_corr",
                                      (F.col("cur_corr") - F.col("ref_corr")).alias("delta"))


def decile_edges(long_df: DataFrame, group_cols: list[str], n_buckets: int | None = None) -> DataFrame:
    """e1..e9 per group: ek = the value at rank ceil(k*n/10) (1-based) in ascending order."""
    counts = long_df.groupBy(*group_cols, "value").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*group_cols).agg(F.sum("n").alias("c"))
    run = running_sums(counts, group_cols, ["value"], ["n"], n_buckets=n_buckets).join(
        F.broadcast(totals), group_cols)
    aggs = []
    for k in range(1, 10):
        r = F.ceil(F.lit(k) * F.col("c") / 10)
        aggs.append(F.max(F.when(((F.col("cum_n") - F.col("n")) < r) & (r <= F.col("cum_n")),
                                 F.col("value"))).alias(f"e{k}"))
    return run.groupBy(*group_cols).agg(*aggs).select(
        *group_cols, F.array(*[F.col(f"e{k}") for k in range(1, 10)]).alias("decile_edges"))


def reference_profile(ref: DataFrame, columns: list[str]) -> DataFrame:
    fin = long_values(ref, columns).withColumnRenamed("feature", "column_name")
    mom = fin.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std_pop"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count_distinct("value").alias("n_distinct"))
    edges = decile_edges(fin, ["column_name"])
    return mom.join(edges, "column_name").select("column_name", "n", "mean", "std_pop", "min", "max",
                                                 "decile_edges", "n_distinct")


def reference_profile_build(spark: SparkSession, root: str, out_dir: str | None = None,
                            reference_version: str = "reference") -> DataFrame:
    """Fit once and store the reference profile and its value counts for reuse."""
    cols = QUALITY_COLUMNS
    ref = reference_rows(spark, root, cols)
    out_dir = out_dir or work_dir(spark, "reference_profile")
    prof = reference_profile(ref, cols)
    (prof.withColumn("reference_version", F.lit(reference_version))
     .withColumn("built_at", F.current_timestamp())
     .write.mode("overwrite").parquet(os.path.join(out_dir, "profile")))
    (long_values(ref, cols).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
     .write.mode("overwrite").partitionBy("feature").parquet(os.path.join(out_dir, "value_counts")))
    return spark.read.parquet(os.path.join(out_dir, "profile")).select(
        "column_name", "n", "mean", "std_pop", "min", "max", "decile_edges", "n_distinct")


def daily_quality_check(spark: SparkSession, root: str, history_dir: str | None = None) -> DataFrame:
    cols = QUALITY_COLUMNS
    bounds = _bounds(spark, root).unionByName(spark.createDataFrame(
        [("prob", 0.0, 1.0, True, True)], "feature string, lower double, upper double, "
                                          "lower_closed boolean, upper_closed boolean"))
    ref = reference_rows(spark, root, cols).withColumn("day", F.lit(None).cast("date"))
    cur = log_rows(spark, root, ["scored_at", *cols]).withColumn("day", utc_day("scored_at"))

    def shares(df: DataFrame, keys: list[str]) -> DataFrame:
        raw = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
            keys, cols, "column_name", "value")
        j = raw.join(F.broadcast(bounds.withColumnRenamed("feature", "column_name")), "column_name")
        v = F.col("value")
        viol = ~is_missing(v) & (below_expr(v, "lower", "lower_closed") | above_expr(v, "upper", "upper_closed"))
        a = j.groupBy(*keys, "column_name").agg(F.count(F.lit(1)).alias("n_rows"),
                                                F.count_if(is_missing(v)).alias("_miss"),
                                                F.count_if(viol).alias("_viol"))
        return a.select(*keys, "column_name", "n_rows",
                        F.try_divide(F.col("_miss").cast("double"), F.col("n_rows")).alias("missing_share"),
                        F.try_divide(F.col("_viol").cast("double"),
                                     (F.col("n_rows") - F.col("_miss")).cast("double")).alias("range_share"))

    day = shares(cur, ["day"])
    refs = shares(ref.drop("day"), []).select(
        "column_name", F.col("missing_share").alias("ref_missing_share"),
        F.col("range_share").alias("ref_range_share"))
    out = day.join(F.broadcast(refs), "column_name").select(
        "day", "column_name", "n_rows", "missing_share", F.coalesce("range_share", F.lit(0.0)).alias("range_share"),
        "ref_missing_share", F.coalesce("ref_range_share", F.lit(0.0)).alias("ref_range_share"))
    out = out.withColumn("flagged", (F.col("missing_share") > F.col("ref_missing_share"))
                         | (F.col("range_share") > F.col("ref_range_share")))
    result = materialize(out)
    history_dir = history_dir or work_dir(spark, "daily_quality_history")
    last_day = result.agg(F.max("day")).first()[0]
    closed = result.filter(F.col("day") < F.lit(last_day)) if last_day is not None else result
    # Days x columns rows: one task per day keeps one file per day folder.
    (closed.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(history_dir))
    return result


def feature_histograms(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width bins on edges shared by both sides, with zero counts included."""
    cols = list(FEATURES)
    both = long_values(_two_sides(spark, root, cols), cols, ["side"])
    rng = both.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = both.join(F.broadcast(rng), "feature").withColumn(
        "bin", F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
            F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1))).cast("int"))
    counts = binned.groupBy("feature", "side", "bin").agg(F.count(F.lit(1)).alias("n"))
    # The grid is features x 2 sides x 30 bins.
    grid = (rng.crossJoin(F.broadcast(spark.createDataFrame([("reference",), ("current",)], "side string")))
            .withColumn("bin", F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(0)))
                                         .otherwise(F.sequence(F.lit(0), F.lit(bins - 1))))))
    out = grid.join(counts, ["feature", "side", "bin"], "left")
    w = F.when(F.col("hi") == F.col("lo"), F.lit(0.0)).otherwise(width)
    return out.select("feature", "side", "bin", (F.col("lo") + F.col("bin") * w).alias("bin_start"),
                      (F.col("lo") + F.col("bin") * w + w).alias("bin_end"),
                      F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    ref = reference_rows(spark, root, ["prob"]).select(
        F.lit("reference").alias("side"), F.lit("reference").alias("model_version"), "prob")
    cur = log_rows(spark, root, ["model_version", "prob"]).select(
        F.lit("current").alias("side"), normalized_version("model_version").alias("model_version"), "prob")
    both = ref.unionByName(cur)
    return both.groupBy("side", "model_version").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(is_null_or_nan("prob")).alias("n_missing_prob"),
        F.avg(F.when(~is_null_or_nan("prob"), F.col("prob"))).alias("mean_prob"))


def daily_band_mix(spark: SparkSession, root: str) -> DataFrame:
    cur = log_rows(spark, root, ["scored_at", "prob"]).select(
        utc_day("scored_at").alias("day"), F.coalesce(risk_band("prob"), F.lit("NONE")).alias("band"), "prob")
    a = cur.groupBy("day", "band").agg(F.count(F.lit(1)).alias("n"),
                                       F.avg(F.when(~is_null_or_nan("prob"), F.col("prob"))).alias("mean_prob"))
    tot = a.groupBy("day").agg(F.sum("n").alias("_day_n"))
    return a.join(tot, "day").select("day", "band", "n", (F.col("n") / F.col("_day_n")).alias("share"),
                                     F.when(F.col("band") != "NONE", F.col("mean_prob")).alias("mean_prob"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Lateness of every log line (re-deliveries included) per scoring day."""
    raw = read_table(spark, root, "predictions").select(
        "pred_id", utc_day("scored_at").alias("day"),
        (F.unix_micros("logged_at") - F.unix_micros("scored_at")).alias("_us"))
    raw = raw.withColumn("delay_s", (F.col("_us") / F.lit(1_000_000)).cast("long"))
    a = raw.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("pred_id").alias("_ids"),
        F.count_if(F.col("_us") > F.lit(3_600_000_000)).alias("n_late_1h"),
        F.count_if(F.col("_us") > F.lit(86_400_000_000)).alias("n_late_1d"),
        F.max("delay_s").alias("max_delay_seconds"))
    # Nearest-rank p99 per day from counts of each whole-second delay.
    vc = raw.groupBy("day", F.col("delay_s").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    run = running_sums(vc, ["day"], ["value"], ["n"]).join(
        F.broadcast(a.select("day", "n_lines")), "day")
    need = F.floor((F.lit(99) * F.col("n_lines") + F.lit(99)) / F.lit(100))
    p99 = run.filter(F.col("cum_n") >= need).groupBy("day").agg(F.min("value").alias("p99_delay_seconds"))
    return a.join(p99, "day", "left").select(
        "day", "n_lines", (F.col("n_lines") - F.col("_ids")).alias("n_redelivered"),
        F.col("n_late_1h").cast("long"), F.col("n_late_1d").cast("long"), "max_delay_seconds",
        F.col("p99_delay_seconds").cast("long"))
