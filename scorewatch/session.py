"""Session helpers: a tuned local or cluster session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "scorewatch",
                  shuffle_partitions: int | None = None, driver_memory: str | None = None
                  ) -> SparkSession:
    """Build a session with adaptive execution, skew-join splitting and a UTC clock.

    On a cluster, leave ``master`` unset so ``spark-submit`` decides; shuffle
    partitions then default to Spark's setting and AQE coalesces them at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only when unset.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that folder is
    used as is. Only a local session without the setting gets a fresh folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="scorewatch-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    The rows are persisted first: an eager checkpoint runs one job to count them and
    another to write the files, and without the persisted copy the second job would
    compute the whole plan again. The persisted copy is released once written."""
    ensure_checkpoint_dir(df.sparkSession)
    staged = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = staged.checkpoint(eager=True)
    staged.unpersist()
    return out


def as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    For tables that several later steps read: each takes only its columns, where a checkpoint
    returns whole rows one by one. The order of the rows is not kept."""
    path = work_dir(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    Jobs write their published tables and documents here unless the caller gives
    an explicit output path.
    """
    root = ensure_checkpoint_dir(spark)
    return os.path.join(root.rstrip("/"), "scorewatch", job, uuid.uuid4().hex)
