"""Weekly drift of any table's columns, with kinds, methods and limits named by the user."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewatch.functions.columns import is_finite, utc_week_start
from scorewatch.operators.binned import group_js, mixed_values
from scorewatch.operators.twosample import group_ks
from scorewatch.plans.common import long_values, materialize
from scorewatch.sources.log import first_per_key
from scorewatch.sources.tables import read_table

KS, JS = "kolmogorov_smirnov", "jensen_shannon"


@dataclass(frozen=True)
class WatchedColumn:
    """A column to watch: ``numeric`` or ``categorical``, its methods and its alert limit."""

    name: str
    kind: str = "numeric"
    methods: tuple[str, ...] = (JS,)
    limit: float = 0.1

    def __post_init__(self):
        allowed = {"numeric": {KS, JS}, "categorical": {JS}}
        if self.kind not in allowed or not set(self.methods) <= allowed[self.kind]:
            raise ValueError(f"column {self.name!r}: no methods {self.methods} for kind {self.kind!r}")


LOG_COLUMNS = (WatchedColumn("prob", methods=(KS, JS)), WatchedColumn("bill_amt", methods=(KS, JS)),
               WatchedColumn("channel", "categorical"), WatchedColumn("country", "categorical"))


def weekly_drift(table: DataFrame, id_column: str, time_column: str, columns: tuple[WatchedColumn, ...],
                 reference_end: str, arrival_column: str | None = None) -> DataFrame:
    """Each week from ``reference_end`` on against all rows before it.

    With ``arrival_column``, only the row of each id that arrived first counts. A week
    without values for a column keeps its row, with a null value and alert."""
    if arrival_column is not None:
        table = first_per_key(table, id_column, [F.col(arrival_column).asc()])
    names = [c.name for c in columns]
    rows = materialize(table.select(
        F.when(F.col(time_column) >= F.lit(reference_end).cast("timestamp"), utc_week_start(time_column))
        .alias("week_start"), *names).where(F.col(time_column).isNotNull()))
    before, after = rows.filter("week_start is null"), rows.filter("week_start is not null")
    numeric = {c.name for c in columns if c.kind == "numeric"}
    measured = []
    by_ks = [c.name for c in columns if KS in c.methods]
    if by_ks:
        measured.append(group_ks(long_values(before, by_ks), long_values(after, by_ks, ["week_start"]), ["week_start"],
                                 group_buckets=None).select("week_start", "feature", F.lit(KS).alias("method"),
                                                            F.col("statistic").alias("value")))
    by_js = [c.name for c in columns if JS in c.methods]
    if by_js:
        kinds = [c for c in by_js if c in numeric], [c for c in by_js if c not in numeric]
        measured.append(group_js(mixed_values(before, [], *kinds), mixed_values(after, ["week_start"], *kinds),
                                 ["week_start"]).select("week_start", "feature", F.lit(JS).alias("method"),
                                                        F.col("distance").alias("value")))
    values = measured[0] if len(measured) == 1 else measured[0].unionByName(measured[1])
    # Weeks x columns x methods rows.
    present = [F.count_if(is_finite(c) if c in numeric else F.col(c).isNotNull()).alias(c) for c in names]
    wanted = F.array(*[F.struct(F.lit(c.name).alias("feature"), F.lit(m).alias("method"),
                                F.lit(float(c.limit)).alias("upper_limit"), F.col(c.name).alias("n_values"))
                       for c in columns for m in c.methods])
    grid = after.groupBy("week_start").agg(*present).select("week_start", F.inline(wanted))
    return grid.join(values, ["week_start", "feature", "method"], "left").select(
        "week_start", F.col("feature").alias("column_name"), "method", "n_values", "value", "upper_limit",
        (F.col("value") > F.col("upper_limit")).alias("alert"))


def configured_drift_monitor(spark: SparkSession, root: str, columns: tuple[WatchedColumn, ...] = LOG_COLUMNS,
                             reference_end: str = "2026-03-30 00:00:00+00:00") -> DataFrame:
    """:func:`weekly_drift` of the prediction log with its partners' channel and country."""
    # The partner registry has a fixed few thousand rows.
    partners = read_table(spark, root, "partners").select(
        "partner_id", F.lower(F.trim("channel")).alias("channel"), "country")
    log = read_table(spark, root, "predictions").join(F.broadcast(partners), "partner_id", "left")
    return weekly_drift(log, "pred_id", "scored_at", columns, reference_end, arrival_column="logged_at")
