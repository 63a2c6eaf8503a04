"""Shared inputs of the jobs: long value tables, feature kinds and result materialization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import finite_or_null
from scorewatch.session import checkpoint
from scorewatch.sources.tables import read_table


def long_values(df: DataFrame, columns: list[str], id_cols: list[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` to (id cols, feature, value double), dropping missing values."""
    id_cols = list(id_cols or [])
    wide = df.select(*id_cols, *[finite_or_null(c).alias(c) for c in columns])
    return (wide.unpivot(id_cols, list(columns), "feature", "value")
            .filter(F.col("value").isNotNull()))


def feature_kinds(spark: SparkSession, root: str) -> DataFrame:
    """(feature, kind) from the declared feature specs; six fixed rows."""
    return read_table(spark, root, "feature_specs").select("feature", "kind", "position")


def names_frame(spark: SparkSession, names: list[str], column: str = "feature") -> DataFrame:
    """A one-column frame listing result keys, so every key gets a row."""
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{column} string, _pos int")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small results that are both published and returned, so the work runs
    once and a lost executor does not force a recomputation from the raw log."""
    return checkpoint(df)
