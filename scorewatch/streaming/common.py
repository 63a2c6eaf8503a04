"""Stream sources, idempotent sinks, and settings that a stream keeps from its first start on."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from scorewatch.sources.tables import TABLE_SCHEMAS, is_directory, path_exists, table_path


def table_stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read the table ``name`` as a stream of Parquet files, with its declared schema.

    A table stored as a folder of part files streams that folder (new files become new
    micro-batches); a table stored as a single file streams just that file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_available(query_builder, checkpoint: str):
    """Start a stream with ``trigger(availableNow=True)`` and wait for it to drain."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return q


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under ``batch_id=<n>``; a retry overwrites its own folder."""
    target = os.path.join(path, f"batch_id={batch_id}")
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)


def other_batches(spark: SparkSession, path: str, like: DataFrame, batch_id: int) -> DataFrame:
    """What all batches but ``batch_id`` have written under ``path``, with the columns of ``like``.

    The schema is given, as a folder that only empty batches have written holds no file to tell it."""
    schema = StructType([*like.schema.fields, StructField("batch_id", IntegerType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop("batch_id")
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") != batch_id).drop("batch_id")


def frozen(spark: SparkSession, path: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``make`` gave when the stream in this folder first started.

    What a stream has counted stays comparable only while bins and curves stay the same, so a
    restart reads them back instead of deriving them from tables that may have changed."""
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        make().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
