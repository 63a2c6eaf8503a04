"""Streaming request scoring and appends to the prediction log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import round_half_up, utc_day
from scorewatch.operators.records import validate_bodies
from scorewatch.plans.model import serving_model
from scorewatch.plans.records import feature_specs, score_accepted, unique_requests, validated_requests
from scorewatch.session import checkpoint, work_dir
from scorewatch.sources.log import first_per_key
from scorewatch.sources.tables import read_table
from scorewatch.spec import FEATURES
from scorewatch.streaming.common import other_batches, path_exists, run_available, table_stream, write_batch

SCORED_COLUMNS = ["request_id", "received_at", "partner_id", "applicant_id", *FEATURES, "prob", "risk_level",
                  "model_version"]


def log_lines(scored: DataFrame, scored_at, id_shift: int = 0) -> DataFrame:
    """Prediction-log lines for scored requests, in the log's own schema, with the ``request_id`` behind them.

    A line's ``pred_id`` is its request's id plus ``id_shift``."""
    ts = F.current_timestamp() if scored_at is None else F.lit(scored_at).cast("timestamp")
    return scored.select(
        "request_id", (F.col("request_id") + F.lit(id_shift)).alias("pred_id"),
        ts.alias("scored_at"), ts.alias("logged_at"), "applicant_id", "partner_id", "model_version",
        *FEATURES, round_half_up("prob", 4).alias("prob")).withColumn("scored_date", utc_day("scored_at"))


def free_ids(scored: DataFrame, *logs: DataFrame) -> int:
    """The shift that puts the ids of ``scored`` requests behind the largest ``pred_id`` of the logs."""
    last = max(log.agg(F.max("pred_id")).first()[0] or 0 for log in logs)
    return last + 1 - (scored.agg(F.min("request_id")).first()[0] or 0)


def seen_before(requests: DataFrame, batch: DataFrame) -> DataFrame:
    """Those of the stored ``requests`` whose ids lie within the batch's range of ids.

    Ids mostly grow with time, so the range spares most of the stored files from being read."""
    low, high = batch.agg(F.min("request_id"), F.max("request_id")).first()
    return requests.where(F.col("request_id").between(low, high))


def application_scoring_stream(spark: SparkSession, root: str, out_dir: str | None = None,
                               scored_at=None) -> DataFrame:
    """Validate, score, band and log requests read as a stream.

    Each micro-batch keeps the first copy of each request, quarantines rejected requests with
    their failed rules, scores accepted ones and appends them, without the band, to the prediction log.
    Batch folders are keyed by batch id, so a retried batch overwrites itself.

    Every request is remembered, rejected ones too: one sent again is neither logged nor quarantined
    again. In the returned table the copy received first decides, whatever the order of arrival."""
    out_dir = out_dir or work_dir(spark, "application_scoring")
    specs = feature_specs(spark, root)
    model = serving_model(spark, root)
    requests_path, log_path = os.path.join(out_dir, "requests"), os.path.join(out_dir, "log")
    stream = table_stream(spark, root, "applications")

    def handle(batch: DataFrame, batch_id: int) -> None:
        v = validate_bodies(unique_requests(batch.select("request_id", "received_at", "partner_id", "body")), specs)
        # The band is taken from the unrounded score; the table of requests has 4 decimals.
        scored = checkpoint(score_accepted(v, model))
        requests = scored.select(*SCORED_COLUMNS, "accepted").withColumn("prob", round_half_up("prob", 4))
        seen = seen_before(other_batches(spark, requests_path, requests, batch_id), scored)
        new = scored.join(seen.select("request_id"), "request_id", "left_anti")
        write_batch(new.filter(~F.col("accepted")).select("request_id", "received_at", "body", "errors"),
                    os.path.join(out_dir, "quarantine"), batch_id)
        accepted = new.filter("accepted")
        logged = other_batches(spark, log_path, log_lines(accepted, scored_at), batch_id)
        shift = free_ids(accepted, read_table(spark, root, "predictions"), logged)
        write_batch(log_lines(accepted, scored_at, shift), log_path, batch_id, ["scored_date"])
        write_batch(requests.sort("request_id"), requests_path, batch_id)

    run_available(stream.writeStream.foreachBatch(handle), os.path.join(out_dir, "_checkpoint"))
    if not path_exists(spark, requests_path):
        return spark.createDataFrame([], read_scored_schema())
    requests = spark.read.parquet(requests_path)
    return first_per_key(requests, "request_id", [F.col("received_at").asc()]).where("accepted").select(*SCORED_COLUMNS)


def read_scored_schema() -> str:
    return ("request_id bigint, received_at timestamp, partner_id bigint, applicant_id bigint, age int, "
            "limit_bal double, pay_delay int, bill_amt double, pay_amt double, education int, prob double, "
            "risk_level string, model_version string")


def prediction_log_append(spark: SparkSession, root: str, scored_at=None, log_dir: str | None = None,
                          batch_id: str = "manual") -> DataFrame:
    """Append scored accepted requests to a log folder partitioned by scoring date.

    The folder keeps the ``request_id`` of each line. Requests that have a line are skipped, so
    retrying a batch appends nothing twice, however the log has grown in between."""
    log_dir = log_dir or work_dir(spark, "prediction_log")
    scored = score_accepted(validated_requests(spark, root).filter(F.col("accepted")), serving_model(spark, root))
    scored = checkpoint(scored)
    logs = [read_table(spark, root, "predictions")]
    if path_exists(spark, log_dir):
        logs.append(spark.read.schema(log_lines(scored, scored_at).schema).parquet(log_dir))
        scored = scored.join(seen_before(logs[1], scored).select("request_id"), "request_id", "left_anti")
    lines = checkpoint(log_lines(scored, scored_at, free_ids(scored, *logs)))
    lines.write.mode("append").partitionBy("scored_date").parquet(os.path.join(log_dir, f"batch={batch_id}"))
    return lines.select("request_id", "pred_id", "partner_id", "applicant_id", "model_version", *FEATURES, "prob")
