"""Two-sample drift statistics of a reference against one or many current groups.

Inputs are long tables of non-missing values: the reference ``(feature, value)``
and the current side ``(<group cols>, feature, value)``, where a group is the whole
log, a day, a chunk or a partner channel. Everything derives from value counts,
so a hot value costs one row, not one task:

* ``T``: every distinct value of the reference per feature, with its CDF ``F_r`` and the
  integral ``G(v) = int_{-inf}^{v} F_r``; built with bucketed running sums.
* Each group's distinct values find the last value of ``T`` at or below them, by a search in
  blocks of ``T``, and take a running count within the group.
* KS: ``D = max(|F_g(v) - F_r(v)|, |F_g(v-) - F_r(v-)|)`` over the group's own values,
  which equals the supremum over the line.
* Wasserstein-1: between consecutive group values ``a < b`` the group CDF is a constant ``c``.
  Where ``F_r`` stays on one side of ``c``, ``int_a^b |c - F_r|`` follows from ``G`` alone. In the
  other gaps, the point ``x_c`` where ``F_r`` first exceeds ``c`` is found by joining on a level
  bucket (``floor(c * B)``, ``B`` a power of two at least the reference's distinct values) and an
  exact rational filter, so no group is ever crossed with the reference.
* Chi-squared, the two-proportion z-test and Jensen-Shannon over distinct values
  use the identity that reference cells absent from a group contribute a closed form.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewatch.functions.stats import chi2_sf, ks_p_value, normal_two_sided_p
from scorewatch.operators.joins import HEAVY_ROWS, skew_safe_join
from scorewatch.operators.ordered import AUTO_MIN_ROWS, buckets_for_rows, running_sums, with_position
from scorewatch.session import as_table, checkpoint

GROUP = "_grp"
# Up to this many (group, feature) pairs, their sizes go to every task.
FEW_GROUPS = 100_000
# Distinct reference values that are looked up together.
BLOCK_VALUES = 4096


def _dec(c):
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(38,0)")


def value_counts(ref_long: DataFrame) -> DataFrame:
    """How often each value of each feature occurs: all that the statistics need of a reference."""
    return ref_long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_r"))


def reference_stats(ref_counts: DataFrame) -> DataFrame:
    """Per feature from the reference value counts: n, distinct values, population
    std (two passes over the counts, not sums of squares) and the maximum."""
    first = ref_counts.groupBy("feature").agg(
        F.sum("n_r").alias("n_ref"), F.count(F.lit(1)).alias("k_ref"),
        (F.sum(F.col("n_r") * F.col("value")) / F.sum("n_r")).alias("_mean"),
        F.max("value").alias("max_ref"))
    second = ref_counts.join(F.broadcast(first.select("feature", "_mean")), "feature").groupBy(
        "feature").agg(F.sqrt(F.sum(F.col("n_r") * (F.col("value") - F.col("_mean"))
                                    * (F.col("value") - F.col("_mean"))) / F.sum("n_r")).alias("std_ref"))
    return first.join(second, "feature").drop("_mean")


def cdf_table(ref_counts: DataFrame, cur_values: DataFrame, ref_stats: DataFrame) -> DataFrame:
    """(feature, value, F_le, F_lt) over values of either side."""
    values = (ref_counts.select("feature", "value", "n_r")
              .unionByName(cur_values.select("feature", "value", F.lit(0).cast("long").alias("n_r")))
              .groupBy("feature", "value").agg(F.sum("n_r").alias("n_r")))
    t = running_sums(values, ["feature"], ["value"], ["n_r"]).join(F.broadcast(ref_stats.select("feature", "n_ref")), "feature")
    return t.select("feature", "value", (F.col("cum_n_r") / F.col("n_ref")).alias("F_le"),
                    ((F.col("cum_n_r") - F.col("n_r")) / F.col("n_ref")).alias("F_lt"))


def reference_table(ref_counts: DataFrame, ref_stats: DataFrame, n_buckets: int) -> DataFrame:
    """``T``: (feature, value, n_r, cum_r, G) over the distinct values of the reference, in numbered blocks."""
    t = running_sums(ref_counts.select("feature", "value", "n_r", F.lit(1).cast("long").alias("_one")), ["feature"], ["value"],
                     ["n_r", "_one"], n_buckets=n_buckets, next_cols=["value"])
    # One row per feature.
    t = t.join(F.broadcast(ref_stats.select("feature", "n_ref")), "feature")
    width = F.col("next_value") - F.col("value")
    t = t.withColumn("_area", F.coalesce(F.col("cum_n_r") / F.col("n_ref") * width, F.lit(0.0)))
    t = running_sums(t, ["feature"], ["value"], ["_area"], n_buckets=n_buckets)
    return t.select("feature", F.floor((F.col("cum__one") - 1) / BLOCK_VALUES).cast("int").alias("_block"), "value", "n_r",
                    F.col("cum_n_r").alias("cum_r"), (F.col("cum__area") - F.col("_area")).alias("_G"))


def last_reference_values(rows: DataFrame, table: DataFrame, max_blocks: int, heavy_rows: int = HEAVY_ROWS,
                          n_rows: int | None = None) -> DataFrame:
    """Add the last reference value at or below each row's value as ``_x``, with its ``_n_r``, ``_cum_r`` and ``_Gx``.

    Null where nothing is below; features without a reference are left out. A search over the first values of
    the blocks finds a row's block, and one within the block its value, so the rows are never sorted."""
    found = {"_x": "value", "_n_r": "n_r", "_cum_r": "cum_r", "_Gx": "_G"}
    by_block = table.groupBy("feature", "_block")
    starts = by_block.agg(F.min("value").alias("_start")).groupBy("feature").agg(
        F.array_sort(F.collect_list("_start")).alias("_starts"))
    blocks = by_block.agg(F.array_sort(F.collect_list(F.struct(*found.values()))).alias("_all")).select(
        "feature", "_block", *[F.col(f"_all.{c}").alias(f"_all{name}") for name, c in found.items()])
    # One number per block.
    rows = with_position(rows.join(F.broadcast(starts), "feature"), "_at", "_starts", "value", max_blocks)
    rows = rows.withColumn("_block", F.col("_at") - 1).drop("_starts", "_at")
    rows = skew_safe_join(rows, blocks.hint("shuffle_hash"), ["feature", "_block"], "left", heavy_rows, n_rows)
    rows = with_position(rows, "_at", "_all_x", "value", BLOCK_VALUES)
    return rows.withColumns({name: F.get(f"_all{name}", F.col("_at") - 1) for name in found}).drop(
        "_at", "_block", *[f"_all{name}" for name in found])


def group_statistics(ref_long: DataFrame, cur_long: DataFrame, group_cols: list[str] | None = None,
                     *, n_buckets: int | None = None, group_buckets: int | None = None,
                     heavy_rows: int = HEAVY_ROWS, p_value_rows=None) -> DataFrame:
    """Per (group, feature): n_ref, n_cur, n_distinct, n_new and every test statistic.

    ``p_value_rows``, a condition on the output columns, limits the chi-squared and
    normal tail computations to the rows that need them (default: all rows).
    Bucket counts default to a choice from the size of the value-count tables (see
    :func:`running_sums`); pass integers to force them. Blocks of the reference that more than
    ``heavy_rows`` values fall into are joined by broadcast (see :mod:`joins`).
    """
    group_cols = list(group_cols or [])
    if not group_cols:
        cur_long = cur_long.withColumn(GROUP, F.lit(0))
        gcols = [GROUP]
    else:
        gcols = group_cols
    gf = [*gcols, "feature"]

    # Value counts are the only tables built from raw rows; they are written once to
    # the checkpoint folder so the steps below read compact tables, not the log.
    # A reference that is counted already (with a column ``n_r``) is taken as it is.
    ref_counts = ref_long if "n_r" in ref_long.columns else as_table(value_counts(ref_long))
    cur_counts = as_table(cur_long.dropna(subset=gcols).groupBy(*gf, "value").agg(F.count(F.lit(1)).alias("n_c")))
    # One row per feature.
    rstats = checkpoint(reference_stats(ref_counts).withColumn(
        "_B", F.pow(F.lit(2.0), F.ceil(F.log2(F.greatest(F.col("k_ref"), F.lit(1024)).cast("double"))))))
    g_tot = checkpoint(cur_counts.groupBy(*gf).agg(F.sum("n_c").alias("m"), F.count(F.lit(1)).alias("_k")))
    n_groups, largest, cur_rows = g_tot.agg(F.count(F.lit(1)), F.max("_k"), F.coalesce(F.sum("_k"), F.lit(0))).first()
    ref_rows = ref_counts.count()
    t = as_table(reference_table(ref_counts, rstats, n_buckets or buckets_for_rows(ref_rows)))
    if group_buckets is None:
        group_buckets = buckets_for_rows(cur_rows) if (largest or 0) > AUTO_MIN_ROWS else 1

    rows = last_reference_values(cur_counts, t, ref_rows // BLOCK_VALUES + 1, heavy_rows, cur_rows)
    rows = rows.join(F.broadcast(rstats.select("feature", "n_ref")), "feature")
    cum_r = F.coalesce("_cum_r", F.lit(0))
    rows = rows.select(
        *gf, "value", "n_c", "n_ref", F.when(F.col("_x") == F.col("value"), F.col("_n_r")).otherwise(F.lit(0)).alias("n_r"),
        cum_r.alias("cum_r"),
        F.coalesce(F.col("_Gx") + cum_r / F.col("n_ref") * (F.col("value") - F.col("_x")), F.lit(0.0)).alias("_G"))
    rows = rows.withColumn("F_lt", (F.col("cum_r") - F.col("n_r")) / F.col("n_ref"))
    rows = running_sums(rows, gf, ["value"], ["n_c"], n_buckets=group_buckets, next_cols=["value", "_G", "F_lt"])
    sizes = g_tot.select(*gf, "m")
    rows = rows.join(F.broadcast(sizes) if n_groups <= FEW_GROUPS else sizes, gf)

    c = F.col("cum_n_c") / F.col("m")
    c_prev = (F.col("cum_n_c") - F.col("n_c")) / F.col("m")
    f_le = F.col("cum_r") / F.col("n_ref")
    a, b = F.col("value"), F.col("next_value")
    # Only where the group's CDF crosses the reference's between two values is the place of the crossing needed.
    crossing = (f_le < c) & (c < F.col("next_F_lt"))
    gap = F.when(crossing, 0.0).otherwise(F.abs(c * (b - a) - (F.col("next__G") - F.col("_G"))))
    rows = as_table(rows.select(
        *gf, "value", "n_c", "cum_n_c", "m", "n_ref", "n_r", "cum_r", "_G", F.coalesce(gap, F.lit(0.0)).alias("_gap"),
        *[F.when(crossing, F.col(name)).alias(name) for name in ("next_value", "next__G")]))

    # Level lookup: the reference value x_c at which F_r first exceeds c.
    levels = (t.join(F.broadcast(rstats.select("feature", "_B", "n_ref")), "feature")
              .select("feature", F.col("value").alias("_x"), F.col("_G").alias("_Gx"),
                      F.col("cum_r").alias("_cum_r"), F.col("n_r").alias("_n_r"),
                      F.explode(F.sequence(
                          F.floor((F.col("cum_r") - F.col("n_r")) / F.col("n_ref") * F.col("_B")).cast("long"),
                          F.floor(F.col("cum_r") / F.col("n_ref") * F.col("_B")).cast("long"))).alias("_lb")))
    gaps = (rows.filter(b.isNotNull()).join(F.broadcast(rstats.select("feature", "_B")), "feature")
            .select(*gf, "value", "next_value", "_G", "next__G", "cum_n_c", "m", "n_ref",
                    F.floor(c * F.col("_B")).cast("long").alias("_lb")))
    reached = _dec("cum_n_c") * _dec("n_ref")
    hit = (skew_safe_join(gaps, levels, ["feature", "_lb"], heavy_rows=heavy_rows, left_rows=cur_rows)
           .filter((_dec(F.col("_cum_r") - F.col("_n_r")) * _dec("m") <= reached) & (reached < _dec("_cum_r") * _dec("m"))))
    s = F.least(F.greatest("_x", a), b)
    g_s = F.when(F.col("_x") >= b, F.col("next__G")).when(F.col("_x") <= a, F.col("_G")).otherwise(F.col("_Gx"))
    crossed = hit.groupBy(*gf).agg(F.sum(
        c * (s - a) - (g_s - F.col("_G")) + (F.col("next__G") - g_s) - c * (b - s)).alias("_w_crossed"))

    first = F.col("cum_n_c") == F.col("n_c")
    last = F.col("cum_n_c") == F.col("m")
    ends = t.groupBy("feature").agg(F.max_by("_G", "value").alias("_G_total"))
    rows = (rows.join(F.broadcast(rstats.select("feature", "std_ref", "max_ref")), "feature")
            .join(F.broadcast(ends), "feature").withColumn(
                "_ks", F.greatest(F.abs(c - f_le), F.abs(c_prev - (F.col("cum_r") - F.col("n_r")) / F.col("n_ref")))))
    area = (F.col("_gap")
            + F.when(first, F.col("_G")).otherwise(F.lit(0.0))
            + F.when(last & (a < F.col("max_ref")),
                     (F.col("max_ref") - a) - (F.col("_G_total") - F.col("_G"))).otherwise(F.lit(0.0)))

    # Cell terms for chi-squared, z and Jensen-Shannon over distinct values.
    n_ref = F.col("n_ref").cast("double")
    m = F.col("m").cast("double")
    p_cell = F.col("n_r") / n_ref
    q_cell = F.col("n_c") / m
    mid = (p_cell + q_cell) / 2
    js_term = (F.when(p_cell > 0, 0.5 * p_cell * F.log(p_cell / mid)).otherwise(F.lit(0.0))
               + 0.5 * q_cell * F.log(q_cell / mid))
    e = F.col("n_r") * m / n_ref
    chi_term = F.when(F.col("n_r") > 0, (F.col("n_c") - e) * (F.col("n_c") - e) / e - e).otherwise(F.lit(0.0))

    per = rows.groupBy(*gf).agg(
        F.first("m").alias("n_cur"),
        F.first("n_ref").alias("n_reference"),
        F.max("_ks").alias("ks_statistic"),
        F.sum(area).alias("_w_raw"),
        F.first("std_ref").alias("_std"),
        F.sum(js_term).alias("_js_in"),
        F.sum(F.when(F.col("n_r") > 0, p_cell).otherwise(F.lit(0.0))).alias("_p_in"),
        F.sum(chi_term).alias("_chi_in"),
        F.count_if(F.col("n_r") == 0).alias("n_new"),
        F.max("value").alias("_max_cur"),
        F.max_by("n_c", "value").alias("_n_c_at_max"),
    )
    per = per.join(crossed, gf, "left").withColumn("_w_raw", F.col("_w_raw") + F.coalesce("_w_crossed", F.lit(0.0)))
    per = per.join(F.broadcast(rstats.select("feature", "k_ref", "max_ref")), "feature")
    # Reference count at the overall maximum value, for the z-test on binary columns.
    ref_at_max = (ref_counts.join(F.broadcast(rstats.select("feature", "max_ref")), "feature")
                  .filter(F.col("value") == F.col("max_ref")).select("feature", F.col("n_r").alias("_n_r_max")))
    per = per.join(F.broadcast(ref_at_max), "feature", "left")

    k = F.col("k_ref") + F.col("n_new")
    n_d, m_d = F.col("n_reference").cast("double"), F.col("n_cur").cast("double")
    chi_stat = F.col("_chi_in") + m_d
    top_is_cur = F.col("_max_cur") >= F.col("max_ref")
    n1_ref = F.when(top_is_cur & (F.col("_max_cur") > F.col("max_ref")), F.lit(0)) \
        .when(top_is_cur, F.coalesce(F.col("_n_r_max"), F.lit(0))).otherwise(F.col("_n_r_max"))
    n1_cur = F.when(top_is_cur, F.col("_n_c_at_max")).otherwise(F.lit(0))
    p_r, p_c = n1_ref / n_d, n1_cur / m_d
    pooled = (n1_ref + n1_cur) / (n_d + m_d)
    var = pooled * (1 - pooled) * (1 / n_d + 1 / m_d)
    z = F.when(var > 0, (p_r - p_c) / F.sqrt(var))
    js_sq = F.col("_js_in") + F.lit(0.5 * math.log(2.0)) * (F.lit(1.0) - F.col("_p_in"))
    out = per.select(
        *gf, "n_reference", "n_cur", k.alias("n_distinct"), "n_new",
        "ks_statistic",
        ks_p_value(F.col("ks_statistic"), F.col("n_reference"), F.col("n_cur")).alias("ks_p_value"),
        (F.col("_w_raw") / F.greatest(F.col("_std"), F.lit(0.001))).alias("wasserstein"),
        chi_stat.alias("chi2_statistic"), (k - 1).cast("long").alias("chi2_dof"),
        p_r.alias("p_ref"), p_c.alias("p_cur"), z.alias("z"),
        F.sqrt(F.greatest(js_sq, F.lit(0.0))).alias("jensen_shannon"))
    wanted = F.lit(True) if p_value_rows is None else p_value_rows
    out = (out.withColumn("chi2_p_value",
                          F.when(~wanted, F.lit(None).cast("double"))
                          .when(F.col("n_new") > 0, F.lit(0.0))
                          .when(F.col("chi2_dof") <= 0, F.lit(1.0))
                          .otherwise(chi2_sf(F.col("chi2_statistic"), F.col("chi2_dof").cast("double"))))
           .withColumn("z_p_value", F.when(~wanted, F.lit(None).cast("double"))
                       .when(F.col("z").isNull(), F.lit(1.0))
                       .otherwise(normal_two_sided_p(F.col("z"))))
           .withColumn("ks_p_value", F.when(wanted, F.col("ks_p_value"))))
    if not group_cols:
        out = out.drop(GROUP)
    return out


def group_ks(ref_long: DataFrame, cur_long: DataFrame, group_cols: list[str], *,
             group_buckets: int = 1, heavy_rows: int = HEAVY_ROWS) -> DataFrame:
    """Per (group, feature): the KS statistic of the group against the whole reference
    and the group's value count. For many small groups (chunks of a log)."""
    gf = [*group_cols, "feature"]
    ref_counts = as_table(ref_long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n_r")))
    cur_counts = as_table(cur_long.groupBy(*gf, "value").agg(F.count(F.lit(1)).alias("n_c")))
    rstats = reference_stats(ref_counts)
    t = as_table(cdf_table(ref_counts, cur_counts.select("feature", "value").distinct(), rstats))
    rows = skew_safe_join(cur_counts, t, ["feature", "value"], heavy_rows=heavy_rows, left_rows=cur_counts.count())
    rows = running_sums(rows, gf, ["value"], ["n_c"], n_buckets=group_buckets)
    tot = cur_counts.groupBy(*gf).agg(F.sum("n_c").alias("m"))
    rows = rows.join(tot, gf)
    c = F.col("cum_n_c") / F.col("m")
    c_prev = (F.col("cum_n_c") - F.col("n_c")) / F.col("m")
    d = F.greatest(F.abs(c - F.col("F_le")), F.abs(c_prev - F.col("F_lt")))
    return rows.groupBy(*gf).agg(F.max(d).alias("statistic"), F.first("m").alias("n_values"))


def whole_statistics(ref_long: DataFrame, cur_long: DataFrame, *, n_buckets: int | None = None) -> DataFrame:
    """Per feature, the reference against a single current sample: the same columns as
    :func:`group_statistics` without group keys, in one running sum over the distinct
    values of both sides (both CDFs are then known at every breakpoint)."""
    both = (ref_long.select("feature", "value", F.lit(1).cast("long").alias("n_r"), F.lit(0).cast("long").alias("n_c"))
            .unionByName(cur_long.select("feature", "value", F.lit(0).cast("long").alias("n_r"),
                                         F.lit(1).cast("long").alias("n_c"))))
    vc = as_table(both.groupBy("feature", "value").agg(F.sum("n_r").alias("n_r"), F.sum("n_c").alias("n_c")))
    sizes = vc.groupBy("feature").agg(
        F.sum("n_r").alias("n_reference"), F.sum("n_c").alias("n_cur"),
        F.try_divide(F.sum(F.col("n_r") * F.col("value")), F.sum("n_r")).alias("_mean"))
    first = sizes.filter((F.col("n_reference") > 0) & (F.col("n_cur") > 0))
    spread = vc.join(F.broadcast(first.select("feature", "_mean")), "feature").groupBy("feature").agg(
        F.sqrt(F.sum(F.col("n_r") * (F.col("value") - F.col("_mean")) * (F.col("value") - F.col("_mean")))
               / F.sum("n_r")).alias("_std"))
    totals = first.join(spread, "feature").drop("_mean")
    if n_buckets is None:
        # vc is already materialized: size the buckets from its row count.
        n_buckets = buckets_for_rows(vc.count())
    run = running_sums(vc, ["feature"], ["value"], ["n_r", "n_c"], n_buckets=n_buckets, next_cols=["value"])
    # One row per feature.
    run = run.join(F.broadcast(totals), "feature")
    n, m = F.col("n_reference").cast("double"), F.col("n_cur").cast("double")
    f_r, f_c = F.col("cum_n_r") / n, F.col("cum_n_c") / m
    gap = F.abs(f_r - f_c)
    width = F.coalesce(F.col("next_value") - F.col("value"), F.lit(0.0))
    p_cell, q_cell = F.col("n_r") / n, F.col("n_c") / m
    mid = (p_cell + q_cell) / 2
    js_term = (F.when(p_cell > 0, 0.5 * p_cell * F.log(p_cell / mid)).otherwise(F.lit(0.0))
               + F.when(q_cell > 0, 0.5 * q_cell * F.log(q_cell / mid)).otherwise(F.lit(0.0)))
    e = F.col("n_r") * m / n
    chi_term = F.when(F.col("n_r") > 0, (F.col("n_c") - e) * (F.col("n_c") - e) / e).otherwise(F.lit(0.0))
    per = run.groupBy("feature").agg(
        F.first("n_reference").alias("n_reference"), F.first("n_cur").alias("n_cur"),
        F.first("_std").alias("_std"),
        F.count(F.lit(1)).alias("n_distinct"), F.count_if(F.col("n_r") == 0).alias("n_new"),
        F.max(gap).alias("ks_statistic"), F.sum(gap * width).alias("_w_raw"),
        F.sum(js_term).alias("_js"), F.sum(chi_term).alias("chi2_statistic"),
        F.max_by("n_r", "value").alias("_n1_ref"), F.max_by("n_c", "value").alias("_n1_cur"))
    n_d, m_d = F.col("n_reference").cast("double"), F.col("n_cur").cast("double")
    p_r, p_c = F.col("_n1_ref") / n_d, F.col("_n1_cur") / m_d
    pooled = (F.col("_n1_ref") + F.col("_n1_cur")) / (n_d + m_d)
    var = pooled * (1 - pooled) * (1 / n_d + 1 / m_d)
    z = F.when(var > 0, (p_r - p_c) / F.sqrt(var))
    out = per.select(
        "feature", "n_reference", "n_cur", "n_distinct", "n_new", "ks_statistic",
        ks_p_value(F.col("ks_statistic"), F.col("n_reference"), F.col("n_cur")).alias("ks_p_value"),
        (F.col("_w_raw") / F.greatest(F.col("_std"), F.lit(0.001))).alias("wasserstein"),
        "chi2_statistic", (F.col("n_distinct") - 1).cast("long").alias("chi2_dof"),
        p_r.alias("p_ref"), p_c.alias("p_cur"), z.alias("z"),
        F.sqrt(F.greatest(F.col("_js"), F.lit(0.0))).alias("jensen_shannon"))
    out = (out.withColumn("chi2_p_value",
                          F.when(F.col("n_new") > 0, F.lit(0.0))
                          .when(F.col("chi2_dof") <= 0, F.lit(1.0))
                          .otherwise(chi2_sf(F.col("chi2_statistic"), F.col("chi2_dof").cast("double"))))
           .withColumn("z_p_value", F.when(F.col("z").isNull(), F.lit(1.0))
                       .otherwise(normal_two_sided_p(F.col("z")))))
    # A feature that one side lacks keeps its side sizes, with null statistics.
    # One row per feature on both sides of this join.
    return (sizes.select("feature", "n_reference", "n_cur")
            .join(F.broadcast(out.drop("n_reference", "n_cur")), "feature", "left")
            .select(*out.columns))
