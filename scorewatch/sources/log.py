"""The monitored sides: the deduplicated prediction log, late labels and the reference.

The raw log holds re-delivered lines (same ``pred_id``, later ``logged_at``). Every
monitor sees one row per ``pred_id``: the line logged first. Outcomes may hold several
records per prediction (corrections); the label of a prediction is its non-null
record observed last, ties going to the larger ``outcome_id``.

Both reductions shuffle once on ``pred_id``: a key with one row per scoring event,
so no partition can be hot. Spark's window group limit keeps only the first row
per key on the map side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewatch.functions.columns import normalized_version
from scorewatch.sources.tables import read_table
from scorewatch.spec import FEATURES

LOG_COLUMNS = ("pred_id", "scored_at", "logged_at", "applicant_id", "partner_id", "model_version",
               *FEATURES, "prob")
REFERENCE_COLUMNS = ("ref_id", "observed_at", *FEATURES, "prob", "label")


def first_per_key(df: DataFrame, key: str | list[str], order: list) -> DataFrame:
    """One row per key: the first in ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedup_log(raw: DataFrame) -> DataFrame:
    """One row per pred_id, from its line with the earliest logged_at."""
    return first_per_key(raw, "pred_id", [F.col("logged_at").asc()])


def log_rows(spark: SparkSession, root: str, columns: list[str] | None = None, period: tuple | None = None) -> DataFrame:
    """The deduplicated log. Pass ``columns`` to shuffle only what a monitor reads.

    ``period`` (from, before; null: open) keeps lines by ``scored_at``. Copies of a line share it, so the
    filter comes first and reaches the scan."""
    raw = read_table(spark, root, "predictions")
    start, end = period or (None, None)
    if start is not None:
        raw = raw.filter(F.col("scored_at") >= F.lit(start).cast("timestamp"))
    if end is not None:
        raw = raw.filter(F.col("scored_at") < F.lit(end).cast("timestamp"))
    if columns is not None:
        need = list(dict.fromkeys(["pred_id", "logged_at", *columns]))
        raw = raw.select(*need)
    out = dedup_log(raw)
    if columns is not None:
        out = out.select(*dict.fromkeys(["pred_id", *columns]))
    return out


def latest_labels(outcomes: DataFrame) -> DataFrame:
    """Per pred_id the non-null outcome observed last (ties: larger outcome_id),
    with the number of non-null records and whether their labels disagree."""
    known = outcomes.filter(F.col("label").isNotNull())
    w = Window.partitionBy("pred_id")
    ranked = (known
              .withColumn("n_records", F.count(F.lit(1)).over(w))
              .withColumn("_min", F.min("label").over(w))
              .withColumn("_max", F.max("label").over(w))
              .withColumn("_rn", F.row_number().over(
                  w.orderBy(F.col("observed_at").desc(), F.col("outcome_id").desc()))))
    return (ranked.filter(F.col("_rn") == 1)
            .select("pred_id", "label", "observed_at", "outcome_id", "n_records",
                    (F.col("_min") != F.col("_max")).alias("corrected")))


def label_of_prediction(outcomes: DataFrame) -> DataFrame:
    """(pred_id, label) of the winning outcome record, without the audit columns."""
    known = outcomes.filter(F.col("label").isNotNull()).select("pred_id", "label", "observed_at",
                                                                "outcome_id")
    return first_per_key(known, "pred_id",
                         [F.col("observed_at").desc(), F.col("outcome_id").desc()]).select(
        "pred_id", "label")


def labels(spark: SparkSession, root: str) -> DataFrame:
    return label_of_prediction(read_table(spark, root, "outcomes"))


def labeled_log(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Log rows that have a label. Both sides are shuffled on pred_id once."""
    return log_rows(spark, root, columns).join(labels(spark, root), "pred_id", "inner")


def reference_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    ref = read_table(spark, root, "reference_rows")
    return ref.select(*columns) if columns is not None else ref


def monitor_frame(spark: SparkSession, root: str) -> DataFrame:
    """Reference and log rows on the monitoring roles, tagged by side."""
    ref = reference_rows(spark, root).select(
        F.lit("reference").alias("side"), F.col("ref_id").alias("row_id"),
        F.col("observed_at").alias("ts"), *FEATURES, "prob", F.col("label").cast("int").alias("label"))
    cur = log_rows(spark, root, ["scored_at", *FEATURES, "prob"]).select(
        F.lit("current").alias("side"), F.col("pred_id").alias("row_id"),
        F.col("scored_at").alias("ts"), *FEATURES, "prob", F.lit(None).cast("int").alias("label"))
    return ref.unionByName(cur)


def clean_log_table(raw: DataFrame) -> DataFrame:
    """The ingested log: deduplicated, version normalized, with date and lateness."""
    from scorewatch.functions.columns import seconds_between, utc_day
    d = dedup_log(raw)
    return d.select(
        "pred_id", "scored_at", "logged_at", utc_day("scored_at").alias("scored_date"),
        seconds_between("logged_at", "scored_at").alias("lateness_seconds"),
        "applicant_id", "partner_id", normalized_version("model_version").alias("model_version"),
        *FEATURES, "prob")
