"""Which model serves when: an append-only log of promotions and rollbacks.

Nothing in the log is ever changed. The model in service follows from the events alone: a promotion
puts a known version on top, a rollback takes the latest one off again.
"""

from __future__ import annotations

import os
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.operators.model import MODEL_SCHEMA, LinearModel, model_from_row
from scorewatch.plans.records import validated_requests
from scorewatch.sources.tables import path_exists, read_table
from scorewatch.spec import HIGH_RISK

PROMOTE, ROLLBACK = "promote", "rollback"
EVENT_SCHEMA = "event_at timestamp, action string, model_version string"


class Release(NamedTuple):
    """An event with its outcome: whether it was valid and which version serves after it."""

    event_no: int
    event_at: datetime
    action: str
    model_version: str | None
    valid: bool
    serving_version: str | None


def append_event(spark: SparkSession, log: str, at: datetime, action: str, version: str | None = None) -> None:
    """Add one event to the release log at ``log``."""
    if action not in (PROMOTE, ROLLBACK):
        raise ValueError(f"action must be '{PROMOTE}' or '{ROLLBACK}'")
    spark.createDataFrame([(at, action, version)], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(log)


def known_models(spark: SparkSession, root: str, trained: str | None = None) -> dict[str, LinearModel]:
    """The models that can serve, by trimmed lower-case version: those of the registry table and
    those that training has published under ``trained``."""
    columns = ["model_version", "features", "means", "scales", "coefficients", "intercept"]
    rows = read_table(spark, root, "models").select(*columns).collect()
    if trained and path_exists(spark, trained):
        rows += spark.read.schema(MODEL_SCHEMA).json(os.path.join(trained, "*", "metadata")).select(*columns).collect()
    return {r["model_version"].strip().lower(): model_from_row(r) for r in rows}


def releases(events: DataFrame, known: dict[str, LinearModel]) -> list[Release]:
    """The outcome of each event, in order of time.

    A promotion of an unknown version and a rollback without an earlier model to return to are invalid
    and change nothing. Release events are made by people, a few a month, so they fit on the driver."""
    out, served = [], []
    for no, e in enumerate(events.select("event_at", "action", "model_version").orderBy("event_at").collect(), 1):
        if e["action"] == PROMOTE:
            version = (e["model_version"] or "").strip().lower()
            valid = version in known
            served += [version] * valid
        else:
            valid = len(served) > 1
            served = served[:-1] if valid else served
        out.append(Release(no, e["event_at"], e["action"], e["model_version"], valid, known[served[-1]].version if served else None))
    return out


def serving_release(spark: SparkSession, root: str, log: str, trained: str | None = None) -> LinearModel | None:
    """The model that the release log at ``log`` names now; null if none was ever promoted."""
    known = known_models(spark, root, trained)
    outcomes = releases(spark.read.schema(EVENT_SCHEMA).parquet(log), known)
    version = outcomes[-1].serving_version if outcomes else None
    return known[version.strip().lower()] if version else None


def model_release_log(spark: SparkSession, root: str, events: DataFrame, trained: str | None = None) -> DataFrame:
    """Each release event with its outcome and the requests that were scored until the next one.

    An accepted request is scored by the model in service when it was received."""
    known = known_models(spark, root, trained)
    outcomes = releases(events, known)
    rows = spark.createDataFrame(outcomes, "event_no int, event_at timestamp, action string, model_version string, "
                                           "valid boolean, serving_version string")
    accepted = validated_requests(spark, root).where("accepted")
    passed = sum(((F.col("received_at") >= F.lit(r.event_at)).cast("int") for r in outcomes), F.lit(0))
    version = F.lit(None).cast("double")
    for name in {r.serving_version for r in outcomes if r.serving_version}:
        during = [r.event_no for r in outcomes if r.serving_version == name]
        version = F.when(F.col("event_no").isin(during), known[name.strip().lower()].score()).otherwise(version)
    # Requests that no model scores have a null score, which all three aggregates skip.
    scored = accepted.withColumn("event_no", passed).withColumn("prob", version)
    scored = scored.groupBy("event_no").agg(F.count("prob").alias("n_scored"), F.avg("prob").alias("mean_prob"),
                                            F.avg((F.col("prob") >= HIGH_RISK).cast("double")).alias("high_share"))
    return rows.join(scored, "event_no", "left").withColumn("n_scored", F.coalesce("n_scored", F.lit(0)))
