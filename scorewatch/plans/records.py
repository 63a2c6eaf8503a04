"""Scoring requests: validation, rejection reports and batch scoring."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import risk_band, safe_div, utc_day
from scorewatch.operators.records import validate_bodies
from scorewatch.plans.common import materialize
from scorewatch.plans.model import serving_model
from scorewatch.session import work_dir
from scorewatch.sources.log import first_per_key
from scorewatch.sources.tables import read_table
from scorewatch.spec import FEATURES


def feature_specs(spark: SparkSession, root: str) -> list:
    """The declared ranges: six rows, collected to build the rule expressions."""
    return read_table(spark, root, "feature_specs").orderBy("position").collect()


def unique_requests(apps: DataFrame) -> DataFrame:
    """One row per request_id: the copy received first."""
    return first_per_key(apps, "request_id", [F.col("received_at").asc()])


def validated_requests(spark: SparkSession, root: str, apps: DataFrame | None = None) -> DataFrame:
    apps = apps if apps is not None else read_table(spark, root, "applications")
    reqs = unique_requests(apps.select("request_id", "received_at", "partner_id", "body"))
    return validate_bodies(reqs, feature_specs(spark, root))


def validate_applications(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "validate_applications")
    v = materialize(validated_requests(spark, root))
    (v.filter(~F.col("accepted")).select("request_id", "received_at", "partner_id", "body", "errors")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))
    return v.select("request_id", "received_at", "accepted", "errors", "applicant_id", *FEATURES)


def rejection_report(spark: SparkSession, root: str) -> DataFrame:
    v = validated_requests(spark, root).withColumn("day", utc_day("received_at"))
    per_day = v.groupBy("day").agg(F.count(F.lit(1)).alias("_all"))
    # One row per request, and each request lists a rule at most once: a plain count is exact.
    fails = v.select("day", F.explode("errors").alias("rule")).groupBy("day", "rule").agg(
        F.count(F.lit(1)).alias("n_requests"))
    return fails.join(per_day, "day").select("day", "rule", "n_requests",
                                             safe_div("n_requests", "_all").alias("share"))


def score_accepted(accepted: DataFrame, model) -> DataFrame:
    prob = model.score()
    return accepted.withColumn("prob", prob).withColumn("risk_level", risk_band("prob")).withColumn(
        "model_version", F.lit(model.version))


def score_applications(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    model = serving_model(spark, root, version)
    acc = validated_requests(spark, root).filter(F.col("accepted"))
    return score_accepted(acc, model).select("request_id", "model_version", "prob", "risk_level")
