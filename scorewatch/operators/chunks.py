"""Count-based chunks of ordered rows and alert limits learned on reference chunks.

Positions come from bucketed running counts (see :mod:`scorewatch.operators.ordered`),
so numbering a side never runs in one task. The order key must be unique per side,
e.g. ``(scored_at, pred_id)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorewatch.operators.ordered import positions
from scorewatch.spec import CHUNK_SIZE


def assign_chunks(df: DataFrame, side_col: str, order_cols: list[str], size: int = CHUNK_SIZE,
                  last: str = "keep") -> DataFrame:
    """Add ``position`` (0-based per side) and ``chunk_index`` = position div size.

    ``last``: 'keep' a short last chunk, 'drop' it, or 'append' it to the chunk before."""
    if last not in ("keep", "drop", "append"):
        raise ValueError("last must be 'keep', 'drop' or 'append'")
    out = positions(df, [side_col], order_cols)
    chunk = F.floor(F.col("position") / size).cast("long")
    if last == "keep":
        return out.withColumn("chunk_index", chunk)
    totals = out.groupBy(side_col).agg(F.count(F.lit(1)).alias("_n"))
    out = out.join(F.broadcast(totals), side_col)
    full = F.floor(F.col("_n") / size).cast("long")
    if last == "drop":
        out = out.filter(F.col("position") < full * size).withColumn("chunk_index", chunk)
    else:
        out = out.withColumn("chunk_index", F.when(full >= 1, F.least(chunk, full - 1)).otherwise(F.lit(0)))
    return out.drop("_n")


def limits(reference_metrics: DataFrame, keys: list[str], value: str, *, clip: tuple | None = (0.0, 1.0),
           floor_zero: bool = False) -> DataFrame:
    """Per key: mean +- 3 population std of ``value`` over reference chunks with a value."""
    a = reference_metrics.filter(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_chunks"), F.avg(value).alias("mean"), F.stddev_pop(value).alias("std"))
    lower = F.col("mean") - 3 * F.col("std")
    upper = F.col("mean") + 3 * F.col("std")
    if clip is not None:
        lower = F.least(F.greatest(lower, F.lit(clip[0])), F.lit(clip[1]))
        upper = F.least(F.greatest(upper, F.lit(clip[0])), F.lit(clip[1]))
    if floor_zero:
        lower = F.greatest(lower, F.lit(0.0))
    return a.select(*keys, "n_chunks", "mean", "std", lower.alias("lower"), upper.alias("upper"))


def outside(value: Column, lower: Column, upper: Column) -> Column:
    """Strictly below ``lower`` or above ``upper``; null when the value is null."""
    return F.when(value.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.coalesce(value < lower, F.lit(False)) | F.coalesce(value > upper, F.lit(False)))
