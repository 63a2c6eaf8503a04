"""Exact ROC-AUC with ties, for hard and soft labels, and the ROC and PR curves.

Rows are grouped by score into positive mass ``P`` and negative mass ``N``; then
``AUC = sum P * (N_below + N/2) / (sum P * sum N)``. With 0/1 labels this is the
Mann-Whitney statistic with ties counted half; with calibrated probabilities as
soft labels it is the confidence-based estimate of the AUC (CBPE).

Scores are first reduced to one row per (group, score), so ties cost nothing and
the running sum of ``N`` covers distinct scores only. Few large groups (sides,
months, partners) use bucketed running sums; many small ones (chunks of 200 rows)
use a plain window per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.operators.ordered import running_sums


def score_masses(df: DataFrame, group_cols: list[str], score: str, pos, neg) -> DataFrame:
    return df.groupBy(*group_cols, score).agg(F.sum(pos).cast("double").alias("P"),
                                              F.sum(neg).cast("double").alias("N"))


def grouped_auc(df: DataFrame, group_cols: list[str], score: str, pos, neg, *,
                n_buckets: int | None = None) -> DataFrame:
    """Per group: P (sum of pos), N (sum of neg) and auc (null when P or N is 0)."""
    masses = score_masses(df, group_cols, score, pos, neg)
    run = running_sums(masses, group_cols, [score], ["N"], n_buckets=n_buckets)
    term = F.col("P") * (F.col("cum_N") - F.col("N") + F.col("N") / 2)
    agg = run.groupBy(*group_cols).agg(F.sum("P").alias("P"), F.sum("N").alias("N"),
                                       F.sum(term).alias("_t"))
    return agg.select(*group_cols, "P", "N",
                      F.when((F.col("P") > 0) & (F.col("N") > 0),
                             F.col("_t") / (F.col("P") * F.col("N"))).alias("auc"))


def hard_auc(df: DataFrame, group_cols: list[str], score: str = "prob", label: str = "label",
             *, n_buckets: int | None = None) -> DataFrame:
    y = F.col(label).cast("double")
    return grouped_auc(df, group_cols, score, y, 1 - y, n_buckets=n_buckets)


def soft_auc(df: DataFrame, group_cols: list[str], score: str = "prob", q: str = "q",
             *, n_buckets: int | None = None) -> DataFrame:
    qq = F.col(q).cast("double")
    return grouped_auc(df, group_cols, score, qq, 1 - qq, n_buckets=n_buckets)


def auc_with_error(df: DataFrame, group_cols: list[str], score: str = "prob", label: str = "label",
                   *, n_buckets: int | None = None) -> DataFrame:
    """Per group: P, N, auc and ``std_error``, the sampling error of the AUC by DeLong's method.

    A positive's placement is the share of negatives it outranks, a negative's the share of positives
    that outrank it, ties counting half. Both average to the AUC; their sample variances over the
    class sizes add up to its variance. Null if a class has fewer than two rows."""
    y = F.col(label).cast("double")
    masses = score_masses(df, group_cols, score, y, 1 - y)
    run = running_sums(masses, group_cols, [score], ["P", "N"], n_buckets=n_buckets)
    totals = masses.groupBy(*group_cols).agg(F.sum("P").alias("all_P"), F.sum("N").alias("all_N"))
    run = run.join(totals, group_cols)
    outranked = F.try_divide(F.col("cum_N") - F.col("N") / 2, F.col("all_N"))
    outranking = F.try_divide(F.col("all_P") - F.col("cum_P") + F.col("P") / 2, F.col("all_P"))
    placed = run.withColumn("_p", outranked).withColumn("_n", outranking)
    auc = placed.groupBy(*group_cols).agg(F.try_divide(F.sum(F.col("P") * F.col("_p")), F.sum("P")).alias("auc"))
    placed = placed.join(auc, group_cols)

    def variance(weight: str, placement: str):
        return F.try_divide(F.sum(F.col(weight) * F.pow(F.col(placement) - F.col("auc"), 2)), F.sum(weight) - 1) / F.sum(weight)

    both = (F.sum("P") > 1) & (F.sum("N") > 1)
    return placed.groupBy(*group_cols).agg(
        F.sum("P").alias("P"), F.sum("N").alias("N"), F.any_value("auc").alias("auc"),
        F.when(both, F.sqrt(variance("P", "_p") + variance("N", "_n"))).alias("std_error"))


def curve_points(df: DataFrame, group_cols: list[str], score: str = "prob", label: str = "label",
                 *, n_buckets: int | None = None) -> DataFrame:
    """Per group and distinct score t: positives and negatives with score >= t, and totals."""
    y = F.col(label).cast("double")
    masses = score_masses(df, group_cols, score, y, 1 - y)
    run = running_sums(masses, group_cols, [score], ["P", "N"], n_buckets=n_buckets)
    totals = masses.groupBy(*group_cols).agg(F.sum("P").alias("P_total"), F.sum("N").alias("N_total"))
    run = run.join(F.broadcast(totals), group_cols) if group_cols else run.crossJoin(F.broadcast(totals))
    return run.select(*group_cols, F.col(score).alias("threshold"),
                      (F.col("P_total") - F.col("cum_P") + F.col("P")).alias("P_ge"),
                      (F.col("N_total") - F.col("cum_N") + F.col("N")).alias("N_ge"),
                      "P_total", "N_total")
