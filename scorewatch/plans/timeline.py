"""Stable periods of every monitored series.

A single alert is often chance. A real change shows in the cumulated deviations from the mean: they drift away
from zero up to the change and back after it. A series is cut where they are largest, if they are too large for
chance (Kolmogorov's distribution), and both parts are treated alike. All parts of all series are tested
together, so the number of passes is the depth of the cuts, not the number of series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.stats import kolmogorov_tail
from scorewatch.operators.ordered import running_sums
from scorewatch.plans.common import materialize
from scorewatch.plans.performance import estimated_auc
from scorewatch.plans.univariate import both_chunks, chunk_ks_rows, chunk_missing_rate, reconstruction_drift
from scorewatch.spec import FEATURES, P_VALUE_THRESHOLD

SERIES = ["metric", "column_name"]
#: Series that vary less than this are constant; cuts whose deviations differ by less than the second are equal.
CONSTANT, SAME_HEIGHT = 1e-12, 1e-9


def monitored_series(spark: SparkSession, root: str) -> DataFrame:
    """The drift, missing share, estimated AUC and reconstruction error of each chunk of the log, one value a row."""
    chunks = both_chunks(spark, root, [*FEATURES, "prob"])
    starts = materialize(chunks.where("side = 'current'").groupBy("chunk_index").agg(F.min("scored_at").alias("started_at")))

    def series(rows: DataFrame, metric: str, column, value: str) -> DataFrame:
        return rows.select(F.lit(metric).alias("metric"), column.alias("column_name"), "chunk_index", "started_at", F.col(value).alias("value"))

    return (series(chunk_ks_rows(spark, root, chunks=chunks).withColumnRenamed("chunk_start", "started_at"), "ks", F.col("feature"), "statistic")
            .union(series(chunk_missing_rate(spark, root, chunks=chunks).join(starts, "chunk_index"), "missing_share", F.col("column_name"), "missing_share"))
            .union(series(estimated_auc(spark, root).withColumnRenamed("chunk_start", "started_at"), "estimated_auc", F.lit("prob"), "estimated_auc"))
            .union(series(reconstruction_drift(spark, root, chunks=chunks).join(starts, "chunk_index"), "reconstruction_error", F.lit("all"), "reconstruction_error"))
            .where("value is not null"))


def cut_once(parts: DataFrame) -> DataFrame:
    """Cut each part of a series, named by its first chunk in ``since``, where its mean changes; ``cut`` tells which were."""
    keys = [*SERIES, "since"]
    sums = parts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))
    away = parts.join(sums, keys).withColumn("away", F.col("value") - F.col("mean")).withColumn("one", F.lit(1))
    away = running_sums(away, keys, ["chunk_index"], ["away", "one"])
    height = F.when((F.col("std") >= CONSTANT) & (F.col("cum_one") < F.col("n")), F.abs("cum_away") / (F.col("std") * F.sqrt("n")))
    away = materialize(away.withColumn("height", height))
    tops = away.groupBy(*keys).agg(F.max("height").alias("top")).where(kolmogorov_tail(F.col("top")) < P_VALUE_THRESHOLD)
    ends = away.join(tops, keys).where(F.col("height") >= F.col("top") - SAME_HEIGHT).groupBy(*keys).agg(F.min("chunk_index").alias("last"))
    later = away.join(ends, keys, "left").withColumn("cut", F.col("last").isNotNull())
    starts = later.where("chunk_index > last").groupBy(*keys).agg(F.min("chunk_index").alias("next"))
    since = F.when(F.col("chunk_index") > F.col("last"), F.col("next")).otherwise(F.col("since"))
    return later.join(starts, keys, "left").select(*SERIES, since.alias("since"), "chunk_index", "started_at", "value", "cut")


def stable_periods(series: DataFrame) -> DataFrame:
    """Split series of ``metric``, ``column_name``, ``chunk_index``, ``started_at`` and ``value`` into periods without a change."""
    first = series.groupBy(*SERIES).agg(F.min("chunk_index").alias("since"))
    open_parts = materialize(series.join(first, SERIES))
    done = None
    while not open_parts.isEmpty():
        tested = materialize(cut_once(open_parts))
        whole = tested.where("not cut").drop("cut")
        done = whole if done is None else done.union(whole)
        open_parts = tested.where("cut").drop("cut")
    if done is None:
        done = open_parts
    periods = materialize(done.groupBy(*SERIES, "since").agg(F.min("started_at").alias("started_at"), F.count(F.lit(1)).alias("n_chunks"),
                                                             F.avg("value").alias("level"), F.lit(1).alias("one")))
    numbered = running_sums(periods, SERIES, ["since"], ["one"])
    return numbered.select(*SERIES, F.col("cum_one").cast("int").alias("period"), F.col("since").alias("first_chunk"), "started_at", "n_chunks", "level")


def monitoring_timeline(spark: SparkSession, root: str) -> DataFrame:
    """When the inputs, missing values or estimated performance really changed, and to what level."""
    return stable_periods(materialize(monitored_series(spark, root)))
