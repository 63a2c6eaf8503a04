"""Streams must count each prediction once, in its own period, however late its lines arrive."""

import datetime as dt
import json
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from scorewatch.plans.records import score_applications
from scorewatch.sources.log import log_rows
from scorewatch.streaming import log_streams, scoring
from tests.helpers import assert_same_rows


@pytest.fixture
def growing(spark, data_root, tmp_path):
    """A copy of the small tables whose log is a folder that gets one more file at a time."""
    for name in ("reference_rows", "models", "feature_specs", "partners"):
        shutil.copyfile(f"{data_root}/sf0.001/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def add_file(rows, root, table, n):
    (root / f"{table}.parquet").mkdir(exist_ok=True)
    pq.write_table(rows.toArrow(), root / f"{table}.parquet" / f"part-{n}.parquet")


def test_older_files_and_late_copies_are_merged(spark, data_root, growing):
    log = spark.read.parquet(f"{data_root}/sf0.001/predictions.parquet")
    log = log.withColumns({c: F.col(c).cast("int") for c in ("age", "pay_delay", "education")}).dropna()
    newer = F.col("scored_at") >= F.lit(dt.datetime(2026, 7, 1))
    copies = log.where("pred_id % 7 = 0").withColumns(
        {"logged_at": F.col("logged_at") + F.expr("interval 60 days"), "age": F.lit(99)})
    out = str(growing / "out")
    for n, rows in enumerate([log.where(newer), log.where(~newer), copies]):
        add_file(rows, growing, "predictions", n)
        streamed = log_streams.hourly_feature_stats(spark, str(growing), out_dir=out)
    clean = log_rows(spark, str(growing), ["scored_at", "age"])
    want = {r.h: (r.n, r.m) for r in clean.groupBy(F.date_trunc("hour", "scored_at").alias("h")).agg(
        F.count("*").alias("n"), F.avg("age").alias("m")).collect()}
    got = {r.hour_start: (r.n_rows, r.mean) for r in streamed.where("feature = 'age'").collect()}
    assert got.keys() == want.keys()
    assert all(got[h][0] == want[h][0] and got[h][1] == pytest.approx(want[h][1]) for h in want)


def test_a_line_logged_earlier_takes_the_place_of_its_copy(spark, data_root, growing):
    log = spark.read.parquet(f"{data_root}/sf0.001/predictions.parquet").where("pred_id % 4 = 0").dropna()
    log = log.withColumns({c: F.col(c).cast("int") for c in ("age", "pay_delay", "education")})
    copies = log.withColumns({"logged_at": F.col("logged_at") + F.expr("interval 9 days"), "age": F.lit(99), "prob": F.lit(0.5)})
    jobs = {"hours": log_streams.hourly_feature_stats, "bins": log_streams.stream_daily_bin_counts,
            "weeks": log_streams.stream_weekly_score_counts}
    got = {}
    for n, rows in enumerate([copies, log, copies]):
        add_file(rows, growing, "predictions", n)
        got = {name: job(spark, str(growing), out_dir=str(growing / name)).toPandas() for name, job in jobs.items()}
    for name, job in jobs.items():
        assert_same_rows(got[name], job(spark, str(growing)).toPandas()[got[name].columns], 1e-7)
    assert (got["hours"].query("feature == 'age'")["mean"] < 99).all()


def test_a_stream_keeps_the_bins_and_the_calibration_it_started_with(spark, data_root, growing):
    log = spark.read.parquet(f"{data_root}/sf0.001/predictions.parquet")
    add_file(log.where("pred_id % 2 = 0"), growing, "predictions", 0)
    jobs = (log_streams.stream_daily_bin_counts, log_streams.stream_weekly_score_counts)
    before = [job(spark, str(growing), out_dir=str(growing / job.__name__)).toPandas() for job in jobs]
    reference = pd.read_parquet(growing / "reference_rows.parquet")
    changed = reference.assign(age=reference.age + 30, bill_amt=0.0, label=1 - reference.label)
    changed.to_parquet(growing / "reference_rows.parquet", coerce_timestamps="us", index=False)
    for job, old in zip(jobs, before):
        assert_same_rows(job(spark, str(growing), out_dir=str(growing / job.__name__)).toPandas(), old)


def body(**fields):
    """A request body made up for the test."""
    return json.dumps({"applicant_id": 5, "age": 40, "limit_bal": 5e4, "pay_delay": 0, "bill_amt": 10.0, "pay_amt": 1.0, "education": 2} | fields)


def test_a_request_is_decided_once_by_its_first_copy(spark, data_root, growing):
    shutil.copy(f"{data_root}/sf0.001/predictions.parquet", growing / "predictions.parquet")
    at = dt.datetime(2026, 10, 1)
    schema = "request_id long, sent_at timestamp, received_at timestamp, partner_id long, body string"
    batches = [[(1, at, at, 7, body()), (2, at, at, 7, body(age=7)), (3, at, at + dt.timedelta(hours=9), 7, body(age=7))],
               [(1, at, at + dt.timedelta(days=1), 7, body(age=50)), (2, at, at + dt.timedelta(days=1), 7, body()),
                (3, at, at + dt.timedelta(hours=1), 7, body()), (4, at, at, None, body(applicant_id="x"))]]
    for n, rows in enumerate(batches):
        add_file(spark.createDataFrame(rows, schema), growing, "applications", n)
        scored = scoring.application_scoring_stream(spark, str(growing), out_dir=str(growing / "out"))
    batch = score_applications(spark, str(growing))
    assert sorted(r.request_id for r in scored.collect()) == sorted(r.request_id for r in batch.collect()) == [1, 3, 4]
    assert {r.request_id: r.age for r in scored.collect()}[1] == 40
    # Request 3 was turned down when its later copy came first, and is not taken up again.
    assert sorted(r.request_id for r in spark.read.parquet(str(growing / "out" / "log")).collect()) == [1, 4]


def test_a_retried_append_adds_nothing_after_the_log_has_grown(spark, data_root, growing):
    shutil.copy(f"{data_root}/sf0.001/applications.parquet", growing / "applications.parquet")
    log = spark.read.parquet(f"{data_root}/sf0.001/predictions.parquet")
    add_file(log, growing, "predictions", 0)
    out = str(growing / "appended")
    first = scoring.prediction_log_append(spark, str(growing), log_dir=out).toPandas()
    add_file(log.limit(1).withColumn("pred_id", F.lit(10**6)), growing, "predictions", 1)
    assert scoring.prediction_log_append(spark, str(growing), log_dir=out).count() == 0
    lines = spark.read.parquet(out).toPandas()
    assert sorted(lines.request_id) == sorted(first.request_id) and lines.pred_id.is_unique
    assert lines.pred_id.min() > log.agg(F.max("pred_id")).first()[0]


def test_a_request_sent_again_is_logged_once(spark, data_root, growing):
    shutil.copy(f"{data_root}/sf0.001/predictions.parquet", growing / "predictions.parquet")
    requests = spark.read.parquet(f"{data_root}/sf0.001/applications.parquet")
    again = requests.withColumn("received_at", F.col("received_at") + F.expr("interval 2 days"))
    for n, rows in enumerate([requests, again]):
        add_file(rows, growing, "applications", n)
        scored = scoring.application_scoring_stream(spark, str(growing), out_dir=str(growing / "out"))
    lines = spark.read.parquet(str(growing / "out" / "log"))
    assert lines.count() == lines.select("pred_id").distinct().count() == scored.count() > 0
