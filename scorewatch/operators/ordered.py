"""Running sums over an ordering, without a window that runs in one task.

A window with no partition key, or one keyed only by a few values (a side, a
feature), sorts all rows of a key in a single task. ``running_sums`` splits each
group into order-preserving buckets first:

1. approximate quantiles of the first order key give up to ``n_buckets`` split
   points for every group that holds a large share of the rows; small groups stay whole;
2. each row's bucket is the number of split points at or below its key (a binary
   search), so rows with equal keys share a bucket and buckets follow the order;
3. per-bucket totals are accumulated over the buckets of each split group and joined
   back as offsets;
4. the window then runs per (group, bucket), in parallel.

The result is exact; only the bucket sizes are approximate. The order keys must be unique
within a group. Fewer than ``n_buckets`` groups are split, so the tables of split points
and offsets are small however many groups there are. Both are broadcast: a join on the
group alone would bring all rows of a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from scorewatch.session import as_table, checkpoint

# Inputs at or below this many rows run one plain window per group; above it, each
# group is split into buckets of about ROWS_PER_BUCKET rows.
AUTO_MIN_ROWS = 2_000_000
ROWS_PER_BUCKET = 250_000


def with_position(df: DataFrame, name: str, splits: str, key: str, max_splits: int) -> DataFrame:
    """Add ``name``: the number of ``splits`` (an array, ascending) at or below ``key``, by binary search.

    Each halving step is a column of its own, so that Spark compiles the search. As a function
    over an array it is interpreted for every row, which took most of the time of a running sum."""
    out = df.withColumn(name, F.lit(0))
    for i in reversed(range(max_splits.bit_length())):
        ahead = F.col(name) + F.lit(1 << i)
        out = out.withColumn(name, F.when(F.get(splits, ahead - 1) <= F.col(key), ahead).otherwise(F.col(name)))
    return out


def _numeric_key(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.unix_micros(F.col(name).cast("timestamp")).cast("double")
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(name)).cast("double")
    return F.col(name).cast("double")


def buckets_for_rows(rows: int) -> int:
    """Bucket count for a running sum over ``rows`` rows (1: a plain window per group)."""
    if rows <= AUTO_MIN_ROWS:
        return 1
    return -(-rows // ROWS_PER_BUCKET)


def auto_buckets(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` in the checkpoint folder and pick a bucket count from its size."""
    df = as_table(df)
    return df, buckets_for_rows(df.count())


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], sum_cols: list[str],
                 *, n_buckets: int | None = None, next_cols: list[str] | None = None,
                 prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><c>``: the sum of ``c`` over the rows of the group up to and
    including this row in ``order_cols`` order; and, for ``next_cols``, ``next_<c>``:
    the value of ``c`` on the following row of the group (null on the last row).

    ``n_buckets=None`` sizes the buckets from the row count of ``df`` (which is then
    materialized once); 1 runs a plain window per group."""
    sized = n_buckets is None
    if sized:
        df, n_buckets = auto_buckets(df)
    group_cols = list(group_cols)
    next_cols = list(next_cols or [])
    order = [F.col(c).asc() for c in order_cols]

    if n_buckets <= 1:
        w = Window.partitionBy(*group_cols).orderBy(*order)
        wc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = df
        for c in sum_cols:
            out = out.withColumn(prefix + c, F.sum(F.col(c)).over(wc))
        for c in next_cols:
            out = out.withColumn("next_" + c, F.lead(F.col(c)).over(w))
        return out

    # The rows are read several times below.
    tagged = _with_buckets(df if sized else as_table(df), group_cols, order_cols[0], n_buckets)
    bucket_keys = [*group_cols, "_bucket"]
    aggs = [F.sum(F.col(c)).alias("_tot_" + c) for c in sum_cols]
    if next_cols:
        aggs.append(F.min_by(F.struct(*[F.col(c).alias(c) for c in next_cols]),
                             F.struct(*[F.col(c) for c in order_cols])).alias("_first"))
    offsets = tagged.where("_bucket is not null").groupBy(*bucket_keys).agg(*aggs)
    wb = Window.partitionBy(*group_cols).orderBy("_bucket")
    wprev = wb.rowsBetween(Window.unboundedPreceding, -1)
    for c in sum_cols:
        offsets = offsets.withColumn("_off_" + c, F.sum("_tot_" + c).over(wprev))
    if next_cols:
        offsets = offsets.withColumn("_next_first", F.lead("_first").over(wb))
    added = ["_off_" + c for c in sum_cols] + (["_next_first"] if next_cols else [])

    # Only groups with a large share of the rows have buckets, so this table stays small.
    out = tagged.join(F.broadcast(offsets.select(*bucket_keys, *added)), bucket_keys, "left")
    w = Window.partitionBy(*bucket_keys).orderBy(*order)
    wc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sum_cols:
        out = out.withColumn(prefix + c, F.coalesce("_off_" + c, F.lit(0)) + F.sum(F.col(c)).over(wc))
    if next_cols:
        is_last = F.lead(F.lit(1)).over(w).isNull()
        for c in next_cols:
            out = out.withColumn("next_" + c, F.when(is_last, F.col("_next_first")[c])
                                 .otherwise(F.lead(F.col(c)).over(w)))
    return out.drop("_bucket", *added)


def _with_buckets(df: DataFrame, group_cols: list[str], order_col: str, n_buckets: int) -> DataFrame:
    """Add ``_bucket``, the part of its group that a row falls into; null in groups that need no parts.

    A group is split if it has more than one in ``n_buckets`` of all rows, so fewer than
    ``n_buckets`` groups are, and their split points can go to every task."""
    keyed = df.withColumn("_key", _numeric_key(df, order_col))
    fracs = [i / n_buckets for i in range(1, n_buckets)]
    points = F.array_sort(F.array_distinct(F.percentile_approx("_key", fracs, max(10_000, 10 * n_buckets))))
    if not group_cols:
        splits = checkpoint(keyed.agg(points.alias("_splits")))
        tagged = keyed.crossJoin(F.broadcast(splits))
    else:
        sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_rows"))
        large = sizes.crossJoin(F.broadcast(df.agg(F.count(F.lit(1)).alias("_all")))).where(
            F.col("_rows") * n_buckets > F.col("_all")).select(*group_cols)
        # Written once: approximate quantiles may differ when they are computed again.
        splits = checkpoint(keyed.join(F.broadcast(large), group_cols).groupBy(*group_cols).agg(points.alias("_splits")))
        tagged = keyed.join(F.broadcast(splits), group_cols, "left")
    placed = with_position(tagged, "_bucket", "_splits", "_key", n_buckets)
    return placed.withColumn("_bucket", F.when(F.col("_splits").isNotNull(), F.col("_bucket"))).drop("_splits", "_key")


def positions(df: DataFrame, group_cols: list[str], order_cols: list[str], *,
              n_buckets: int | None = None) -> DataFrame:
    """Add ``position``: the 0-based index of each row in its group's order.

    ``n_buckets`` is as for :func:`running_sums`: by default the row count decides."""
    out = running_sums(df.withColumn("_one", F.lit(1).cast("long")), group_cols, order_cols, ["_one"],
                       n_buckets=n_buckets)
    return out.withColumn("position", F.col("cum__one") - 1).drop("_one", "cum__one")
