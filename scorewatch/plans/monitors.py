"""Monitors that are fitted once, stored, and then check any later period without the reference or the log.

* ``daily_application_monitor`` checks each day's scoring requests. Its store, one folder per model
  version, holds the reference's value counts, the calibration curve and the limits of the AUC.
* ``rolling_drift`` keeps one summary per day and column: how many values fall into each of at most 201 cells
  around the percentiles of the reference. Summaries of any days add up, and the cells bound the error.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.functions.columns import finite_or_null, utc_day
from scorewatch.operators.auc import hard_auc, soft_auc
from scorewatch.operators.calibration import apply_isotonic, kept_isotonic
from scorewatch.operators.chunks import assign_chunks, limits, outside
from scorewatch.operators.model import LinearModel
from scorewatch.operators.records import validate_bodies
from scorewatch.operators.twosample import group_statistics, value_counts
from scorewatch.plans.common import feature_kinds, long_values, materialize
from scorewatch.plans.drift import SCORE_COLUMNS, decide
from scorewatch.plans.model import serving_model
from scorewatch.plans.performance import REF_ORDER
from scorewatch.plans.records import feature_specs, unique_requests
from scorewatch.session import work_dir
from scorewatch.sources.log import log_rows, reference_rows
from scorewatch.sources.tables import path_exists, read_table
from scorewatch.spec import DATASET_DRIFT_SHARE, FEATURES, HIGH_RISK, SMALL_REFERENCE

PERCENTILES = 100
DRIFTED_KS = 0.1
ROLLING_DAYS = 30


def fit_monitors(spark: SparkSession, root: str, model: LinearModel, path: str) -> None:
    """Fit the monitors of requests that ``model`` scores, on the whole reference, and store them at ``path``."""
    scored = reference_rows(spark, root, ["ref_id", "observed_at", *FEATURES, "label"]).withColumn("prob", model.score())
    scored = materialize(scored.withColumn("side", F.lit("reference")))
    value_counts(long_values(scored, list(FEATURES))).write.mode("overwrite").parquet(os.path.join(path, "value_counts"))
    kept_isotonic(scored, os.path.join(path, "calibration"))
    chunks = hard_auc(assign_chunks(scored, "side", REF_ORDER), ["chunk_index"], n_buckets=1)
    # The limits come last: where they are stored, everything is.
    limits(chunks, [], "auc").write.mode("overwrite").parquet(os.path.join(path, "limits"))


def requests_of(spark: SparkSession, root: str, days: Sequence[date] | None) -> DataFrame:
    """The first copy of each request, of all days or of those received on ``days``."""
    requests = read_table(spark, root, "applications").select("request_id", "received_at", "partner_id", "body")
    day = utc_day("received_at")
    if days is not None:
        earlier = requests.where(day < F.lit(max(days))).groupBy("request_id").agg(F.min("received_at").alias("first_at"))
        requests = requests.where(day.isin(list(days))).join(earlier, "request_id", "left")
        requests = requests.where("first_at is null or received_at <= first_at").drop("first_at")
    return unique_requests(requests).withColumn("day", day)


def daily_application_monitor(spark: SparkSession, root: str, out_dir: str | None = None,
                              days: Sequence[date] | None = None) -> DataFrame:
    """Validate and score each day's requests, and check them for drift and for a doubtful AUC.

    The first run with a model fits its monitors and stores them under ``out_dir``; later runs only load them.
    ``days`` limits a run to requests received on these days. A day's row and its rejected requests
    replace those of an earlier run."""
    out_dir = out_dir or work_dir(spark, "daily_application_monitor")
    model = serving_model(spark, root)
    store = os.path.join(out_dir, "monitors", model.version.strip().lower())
    if not path_exists(spark, os.path.join(store, "limits", "_SUCCESS")):
        fit_monitors(spark, root, model, store)

    checked = validate_bodies(requests_of(spark, root, days), feature_specs(spark, root))
    checked = materialize(checked.withColumn("prob", F.when(F.col("accepted"), model.score())))
    replace_days(checked.where("not accepted").select("day", "request_id", "received_at", "partner_id", "body", "errors"),
                 os.path.join(out_dir, "quarantine"))
    accepted = checked.where("accepted")

    reference = spark.read.parquet(os.path.join(store, "value_counts"))
    tests = decide(group_statistics(reference, long_values(accepted, list(FEATURES), ["day"]), ["day"],
                                    p_value_rows=F.col("n_reference") <= SMALL_REFERENCE)
                   .join(F.broadcast(feature_kinds(spark, root)), "feature"))
    drifted = tests.groupBy("day").agg(F.count_if("drifted").alias("n_drifted"))
    calibration = IsotonicRegressionModel.load(os.path.join(store, "calibration"))
    estimate = soft_auc(apply_isotonic(accepted, calibration, out="q"), ["day"]).select("day", F.col("auc").alias("estimated_auc"))

    volume = checked.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_if("accepted").alias("n_accepted"), F.avg("prob").alias("mean_prob"),
        F.avg((F.col("prob") >= HIGH_RISK).cast("double")).alias("high_share"))
    bounds = spark.read.parquet(os.path.join(store, "limits")).first()
    lower, upper = (F.lit(bounds[side]).cast("double") for side in ("lower", "upper"))
    rows = volume.join(drifted, "day", "left").join(estimate, "day", "left").select(
        *volume.columns, "n_drifted", (F.col("n_drifted") >= DATASET_DRIFT_SHARE * len(FEATURES)).alias("dataset_drift"),
        "estimated_auc", lower.alias("lower_limit"), upper.alias("upper_limit"),
        outside(F.col("estimated_auc"), lower, upper).alias("auc_alert"))
    rows = materialize(rows)
    replace_days(rows, os.path.join(out_dir, "days"))
    return rows


def replace_days(rows: DataFrame, table: str) -> None:
    """Write ``rows`` over the day partitions that they belong to; other days stay."""
    (rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(table))


def cell_of(columns: list[str], edges: dict[str, list[float]], df: DataFrame) -> DataFrame:
    """Replace each column by the cell of its value: odd cells hold one edge's value, even ones what lies between
    two edges. Missing values have a null cell."""
    clean = df.withColumns({c: finite_or_null(c) for c in columns})
    splits = [[-float("inf"), *edges[c], float("inf")] for c in columns]
    placed = Bucketizer(splitsArray=splits, inputCols=columns, outputCols=[f"_{c}" for c in columns], handleInvalid="keep").transform(clean)

    def cell(c: str) -> Column:
        passed = F.col(f"_{c}").cast("int")
        on_edge = F.array_contains(F.array(*map(F.lit, edges[c])), F.col(c))
        return F.when(F.col(c).isNotNull(), 2 * passed - on_edge.cast("int"))

    return placed.withColumns({c: cell(c) for c in columns}).drop(*[f"_{c}" for c in columns])


def cell_counts(cells: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key and column, with an array that counts the values in each cell."""
    n = cells.select(*keys, *columns).unpivot(keys, columns, "column_name", "cell").groupBy(*keys, "column_name", "cell").count()
    pairs = F.collect_list(F.when(F.col("cell").isNotNull(), F.struct("cell", "count")))
    places = F.sequence(F.lit(0), F.lit(2 * PERCENTILES))
    return n.groupBy(*keys, "column_name").agg(F.map_from_entries(pairs).alias("_n")).select(
        *keys, "column_name", F.transform(places, lambda i: F.coalesce(F.try_element_at("_n", i), F.lit(0))).alias("counts"))


def added(counts: Column) -> Column:
    """The element-wise sum of an array of arrays."""
    zeros = F.array_repeat(F.lit(0).cast("long"), 2 * PERCENTILES + 1)
    return F.aggregate(counts, zeros, lambda acc, one: F.zip_with(acc, one, lambda a, b: a + b))


def total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, k: acc + k)


def largest_gap(reference: Column, n: Column, current: Column, m: Column) -> Column:
    """The largest distance between two distributions, of ``n`` and ``m`` values, at the borders of their cells.

    Between borders the reference holds about a percent of its values, which bounds what is missed."""
    start = F.struct(F.lit(0).cast("long").alias("r"), F.lit(0).cast("long").alias("c"), F.lit(0.0).alias("d"))

    def step(acc, pair):
        r, c = acc["r"] + pair["r"], acc["c"] + pair["c"]
        return F.struct(r.alias("r"), c.alias("c"), F.greatest(acc["d"], F.abs(r / n - c / m)).alias("d"))

    pairs = F.zip_with(reference, current, lambda r, c: F.struct(r.alias("r"), c.alias("c")))
    return F.aggregate(pairs, start, step, lambda acc: acc["d"])


def summarize_days(spark: SparkSession, root: str, store: str, days: Sequence[date] | None = None) -> None:
    """Store the summary of each day of the log, or bring those of ``days`` up to date after late lines.

    The cells come from the reference at the first call and stay."""
    columns = list(SCORE_COLUMNS)
    if not path_exists(spark, os.path.join(store, "reference", "_SUCCESS")):
        reference = reference_rows(spark, root, columns)
        shares = [i / PERCENTILES for i in range(1, PERCENTILES)]
        found = reference.agg(*[F.percentile_approx(finite_or_null(c), shares, 10_000).alias(c) for c in columns]).first()
        edges = {c: sorted(set(found[c] or [0.0])) for c in columns}
        counted = cell_counts(cell_of(columns, edges, reference), [], columns)
        known = spark.createDataFrame(list(edges.items()), "column_name string, edges array<double>")
        counted.join(known, "column_name").write.mode("overwrite").parquet(os.path.join(store, "reference"))
    edges = {r["column_name"]: r["edges"] for r in spark.read.parquet(os.path.join(store, "reference")).collect()}
    period = None
    if days is not None:
        midnight = datetime.min.time()
        period = datetime.combine(min(days), midnight), datetime.combine(max(days) + timedelta(days=1), midnight)
    log = log_rows(spark, root, ["scored_at", *columns], period).withColumn("day", utc_day("scored_at"))
    if days is not None:
        log = log.where(F.col("day").isin(list(days)))
    replace_days(cell_counts(cell_of(columns, edges, log), ["day"], columns), os.path.join(store, "days"))


def drift_of_counts(spark: SparkSession, store: str, merged: DataFrame) -> DataFrame:
    """Add ``n_values``, ``statistic`` and ``drifted`` to rows of ``column_name`` and ``counts``."""
    reference = spark.read.parquet(os.path.join(store, "reference")).select("column_name", F.col("counts").alias("reference"))
    # One row per column.
    out = merged.join(F.broadcast(reference), "column_name").withColumns({"n_reference": total(F.col("reference")), "n_values": total(F.col("counts"))})
    n, m = F.col("n_reference"), F.col("n_values")
    statistic = F.when((n > 0) & (m > 0), largest_gap(F.col("reference"), n, F.col("counts"), m))
    return out.withColumn("statistic", statistic).withColumn("drifted", F.col("statistic") > DRIFTED_KS).drop(
        "reference", "counts", "n_reference")


def drift_between(spark: SparkSession, store: str, first: date, last: date) -> DataFrame:
    """Drift per column of all log rows scored from day ``first`` to day ``last``, from the stored summaries."""
    days = spark.read.parquet(os.path.join(store, "days")).where(F.col("day").between(first, last))
    return drift_of_counts(spark, store, days.groupBy("column_name").agg(added(F.collect_list("counts")).alias("counts")))


def rolling_drift(spark: SparkSession, root: str, store: str | None = None, span: int = ROLLING_DAYS) -> DataFrame:
    """For every day of the log, the drift of the ``span`` days that end with it."""
    store = store or work_dir(spark, "rolling_drift")
    summarize_days(spark, root, store)
    days = spark.read.parquet(os.path.join(store, "days"))
    # A row per day: the frame holds at most ``span`` summaries.
    frame = Window.partitionBy("column_name").orderBy(F.unix_date("day")).rangeBetween(1 - span, 0)
    merged = days.select("day", "column_name", added(F.collect_list("counts").over(frame)).alias("counts"))
    return drift_of_counts(spark, store, materialize(merged)).select("day", "column_name", "n_values", "statistic", "drifted")
