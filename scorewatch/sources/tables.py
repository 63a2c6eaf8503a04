"""Reading the monitored tables from a folder: ``<name>.parquet`` or, failing that, a
headered ``<name>.csv`` read with the table's declared schema (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the tables that may also arrive as CSV, in file column order.
TABLE_SCHEMAS = {
    "reference_rows": ("ref_id bigint, observed_at timestamp, age int, limit_bal double, pay_delay int, "
                       "bill_amt double, pay_amt double, education int, prob double, label int"),
    "predictions": ("pred_id bigint, scored_at timestamp, logged_at timestamp, applicant_id bigint, "
                    "partner_id bigint, model_version string, age int, limit_bal double, pay_delay int, "
                    "bill_amt double, pay_amt double, education int, prob double"),
    "outcomes": "outcome_id bigint, pred_id bigint, label int, observed_at timestamp, source string",
    "applications": "request_id bigint, sent_at timestamp, received_at timestamp, partner_id bigint, body string",
    "feature_specs": ("feature string, position int, kind string, dtype string, lower double, upper double, "
                      "lower_closed boolean, upper_closed boolean"),
    "partners": ("partner_id bigint, name string, channel string, country string, onboarded_at timestamp, "
                 "active boolean"),
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """A headered CSV file or folder with the declared schema of ``name``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).option("header", True).csv(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (or ``<root>/<name>.csv``). Later selects and filters
    reach the scan."""
    parquet = table_path(root, name)
    csv = os.path.join(root, f"{name}.csv")
    if name in TABLE_SCHEMAS and not path_exists(spark, parquet) and path_exists(spark, csv):
        return read_csv_table(spark, csv, name)
    return spark.read.parquet(parquet)
