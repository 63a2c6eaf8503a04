"""Two-sample statistics, AUC and running sums against brute force on small frames."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewatch.functions.stats import chi2_sf_values
from scorewatch.operators.auc import hard_auc, soft_auc
from scorewatch.operators.ordered import positions, running_sums, with_position
from scorewatch.operators.twosample import group_ks, group_statistics
from scorewatch.session import as_table


def _frames(spark, ref, groups):
    rdf = spark.createDataFrame(pd.DataFrame({"feature": "x", "value": np.asarray(ref, dtype=float)}))
    cdf = spark.createDataFrame(pd.concat(
        [pd.DataFrame({"grp": k, "feature": "x", "value": np.asarray(v, dtype=float)}) for k, v in groups.items()]))
    return rdf, cdf


def _brute(ref, cur):
    grid = np.union1d(ref, cur)
    fr = np.searchsorted(np.sort(ref), grid, side="right") / len(ref)
    fc = np.searchsorted(np.sort(cur), grid, side="right") / len(cur)
    ks = np.max(np.abs(fr - fc))
    w = np.sum(np.abs(fr - fc)[:-1] * np.diff(grid)) / max(np.std(ref), 0.001)
    return ks, w


@pytest.mark.parametrize("buckets", [1, 4])
def test_ks_and_wasserstein_match_brute_force(spark, buckets):
    rng = np.random.default_rng(7)
    ref = np.round(rng.normal(0, 1, 600), 1)
    ref[:100] = 0.0  # many ties at one value
    groups = {0: np.round(rng.normal(0.4, 1.3, 300), 1), 1: np.array([5.0, 5.0, 9.0]), 2: ref[:50].copy(),
              3: np.array([-7.0])}
    rdf, cdf = _frames(spark, ref, groups)
    res = group_statistics(rdf, cdf, ["grp"], n_buckets=buckets, group_buckets=buckets).toPandas()
    for _, row in res.iterrows():
        ks, w = _brute(ref, groups[row.grp])
        assert row.ks_statistic == pytest.approx(ks, abs=1e-12)
        assert row.wasserstein == pytest.approx(w, rel=1e-9, abs=1e-12)
        assert row.n_distinct == len(np.union1d(ref, groups[row.grp]))


def test_identical_sides_give_zero_and_ks_is_symmetric(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(0, 1, 200), 2)
    b = np.round(rng.normal(0.5, 1, 150), 2)
    rdf, cdf = _frames(spark, a, {0: a})
    same = group_statistics(rdf, cdf, ["grp"]).first()
    assert same.ks_statistic == 0.0 and abs(same.wasserstein) < 1e-12 and abs(same.jensen_shannon) < 1e-7
    ab = group_statistics(*_frames(spark, a, {0: b}), ["grp"]).first()
    ba = group_statistics(*_frames(spark, b, {0: a}), ["grp"]).first()
    assert ab.ks_statistic == pytest.approx(ba.ks_statistic, abs=1e-12)


def test_chunk_ks_matches_whole_statistics(spark):
    rng = np.random.default_rng(11)
    ref = rng.integers(0, 30, 500).astype(float)
    groups = {k: rng.integers(5, 40, 200).astype(float) for k in range(5)}
    rdf, cdf = _frames(spark, ref, groups)
    res = group_ks(rdf, cdf, ["grp"]).toPandas()
    for _, row in res.iterrows():
        assert row.statistic == pytest.approx(_brute(ref, groups[row.grp])[0], abs=1e-12)


def test_chi2_and_js_on_categories(spark):
    ref = np.array([1] * 50 + [2] * 30 + [3] * 20, dtype=float)
    cur = np.array([1] * 20 + [2] * 20 + [3] * 40, dtype=float)
    row = group_statistics(*_frames(spark, ref, {0: cur}), ["grp"]).first()
    n, m = len(ref), len(cur)
    exp = np.array([50, 30, 20]) * m / n
    obs = np.array([20, 20, 40])
    stat = ((obs - exp) ** 2 / exp).sum()
    assert row.chi2_statistic == pytest.approx(stat)
    assert row.chi2_dof == 2
    assert row.chi2_p_value == pytest.approx(float(np.exp(-stat / 2)), rel=1e-9)  # 2 dof: exp(-x/2)
    p, q = np.array([50, 30, 20]) / n, obs / m
    mid = (p + q) / 2
    js = np.sqrt(0.5 * (p * np.log(p / mid)).sum() + 0.5 * (q * np.log(q / mid)).sum())
    assert row.jensen_shannon == pytest.approx(js, rel=1e-9)
    new = group_statistics(*_frames(spark, ref, {0: np.array([1.0, 4.0])}), ["grp"]).first()
    assert new.n_new == 1 and new.chi2_p_value == 0.0


def test_chi2_tail_known_values():
    out = chi2_sf_values(pd.Series([3.841458820694124, 0.0, 20.0]), pd.Series([1.0, 3.0, 10.0]))
    assert out[0] == pytest.approx(0.05, rel=1e-9)
    assert out[1] == pytest.approx(1.0)
    assert out[2] == pytest.approx(0.029252688076961127, rel=1e-8)


def test_auc_with_ties_and_soft_labels(spark):
    rng = np.random.default_rng(5)
    y = (rng.random(800) < 0.3).astype(int)
    s = np.round(rng.random(800), 2)
    df = spark.createDataFrame(pd.DataFrame({"g": 1, "prob": s, "label": y, "q": y.astype(float)}))
    pos, neg = s[y == 1], s[y == 0]
    brute = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    for nb in (1, 8):
        assert hard_auc(df, ["g"], n_buckets=nb).first().auc == pytest.approx(brute, abs=1e-12)
    # With 0/1 soft labels the confidence-based estimate is the realized AUC.
    assert soft_auc(df, ["g"], n_buckets=1).first().auc == pytest.approx(brute, abs=1e-12)
    # An increasing transform of the score leaves the AUC unchanged.
    t = df.withColumn("prob", F.exp(F.col("prob") * 3))
    assert hard_auc(t, ["g"], n_buckets=1).first().auc == pytest.approx(brute, abs=1e-12)
    one = spark.createDataFrame(pd.DataFrame({"g": [1, 1], "prob": [0.1, 0.2], "label": [1, 1]}))
    assert hard_auc(one, ["g"], n_buckets=1).first().auc is None


def test_running_sums_bring_no_whole_group_into_one_task(spark):
    rows = spark.range(1000).select(F.lit("all").alias("g"), "id", F.lit(1).alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sums = running_sums(rows, ["g"], ["id"], ["v"], n_buckets=4)
        plan = sums._jdf.queryExecution().executedPlan().toString()
        assert [r.cum_v for r in sums.orderBy("id").collect()] == list(range(1, 1001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan


def test_rows_find_their_bucket_by_compiled_code(spark):
    splits = [1.0, 4.0, 4.5, 9.0, 20.0]
    keys = spark.createDataFrame([(x, splits) for x in (None, -1.0, 1.0, 4.2, 9.0, 19.0, 20.0, 99.0)], "key double, splits array<double>")
    found = with_position(keys, "at", "splits", "key", 7)
    assert [r["at"] for r in found.collect()] == [0, 0, 1, 2, 4, 4, 5, 5]
    rows = spark.range(1000).withColumn("one", F.lit(1))
    plan = running_sums(rows, [], ["id"], ["one"], n_buckets=8)._jdf.queryExecution().toString()
    assert "lambda" not in plan


def test_bucketed_running_sums_equal_plain_window(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 3000), "k": rng.permutation(3000).astype(float),
                        "v": rng.integers(0, 5, 3000)})
    df = spark.createDataFrame(pdf)
    plain = running_sums(df, ["g"], ["k"], ["v"], n_buckets=1, next_cols=["k"]).toPandas()
    bucketed = running_sums(df.repartition(7), ["g"], ["k"], ["v"], n_buckets=16, next_cols=["k"]).toPandas()
    key = ["g", "k"]
    a = plain.sort_values(key).reset_index(drop=True)
    b = bucketed.sort_values(key).reset_index(drop=True)[a.columns]
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


def test_column_tails_match_numpy(spark):
    import math

    from scorewatch.functions.stats import chi2_sf, normal_two_sided_p
    rows = [(float(s), d) for d in (1, 2, 5, 11, 101) for s in (0.0, 0.3, 3.84, 12.0, 60.0, 400.0)]
    got = spark.createDataFrame(rows, "s double, d long").select(
        "s", "d", chi2_sf(F.col("s"), F.col("d")).alias("p")).toPandas()
    want = chi2_sf_values(got.s, got.d)
    np.testing.assert_allclose(got.p.values, want.values, rtol=1e-12, atol=1e-15)
    z = spark.createDataFrame([(v,) for v in (0.0, 1.0, 1.959963984540054, -3.0, 8.0)], "z double")
    gz = z.select("z", normal_two_sided_p(F.col("z")).alias("p")).toPandas()
    np.testing.assert_allclose(gz.p.values, [math.erfc(abs(v) / math.sqrt(2)) for v in gz.z], rtol=1e-12, atol=1e-300)


def test_statistics_with_heavy_values(spark):
    rng = np.random.default_rng(9)
    ref = np.round(rng.normal(0, 1, 400), 1)
    groups = {k: np.concatenate([np.zeros(30), np.round(rng.normal(0.2, 1, 20), 1)]) for k in range(8)}
    rdf, cdf = _frames(spark, ref, groups)
    res = group_statistics(rdf, cdf, ["grp"], heavy_rows=3).toPandas()
    for _, row in res.iterrows():
        ks, w = _brute(ref, groups[row.grp])
        assert row.ks_statistic == pytest.approx(ks, abs=1e-12)
        assert row.wasserstein == pytest.approx(w, rel=1e-9, abs=1e-12)
    ks_rows = group_ks(rdf, cdf, ["grp"], heavy_rows=3).toPandas()
    for _, row in ks_rows.iterrows():
        assert row.statistic == pytest.approx(_brute(ref, groups[row.grp])[0], abs=1e-12)


@pytest.mark.parametrize("buckets", [1, 4])
def test_single_sample_path_equals_grouped_path(spark, buckets):
    from scorewatch.operators.twosample import whole_statistics
    rng = np.random.default_rng(21)
    ref = np.concatenate([np.round(rng.normal(0, 1, 500), 1), np.zeros(80)])
    cur = np.concatenate([np.round(rng.normal(0.3, 1.1, 300), 1), [8.5, 8.5]])
    rdf, cdf = _frames(spark, ref, {0: cur})
    whole = whole_statistics(rdf, cdf.drop("grp"), n_buckets=buckets).first().asDict()
    grouped = group_statistics(rdf, cdf, ["grp"]).first().asDict()
    ks, w = _brute(ref, cur)
    assert whole["ks_statistic"] == pytest.approx(ks, abs=1e-12)
    assert whole["wasserstein"] == pytest.approx(w, rel=1e-9)
    for key in ("n_reference", "n_cur", "n_distinct", "n_new", "chi2_dof"):
        assert whole[key] == grouped[key]
    for key in ("chi2_statistic", "jensen_shannon", "p_ref", "p_cur", "z", "ks_p_value", "chi2_p_value", "z_p_value"):
        assert whole[key] == pytest.approx(grouped[key], rel=1e-9, abs=1e-12), key


@pytest.mark.parametrize("buckets", [None, 1, 50])
def test_positions_of_uneven_groups(spark, buckets):
    rows = [(g, i) for g, n in (("large", 900), ("small", 3), ("one", 1)) for i in range(n)]
    df = spark.createDataFrame([(g, i * 7 % 1000) for g, i in rows], "g string, v long").distinct()
    got = positions(df, ["g"], ["v"], n_buckets=buckets).toPandas().sort_values(["g", "v"])
    assert len(got) == len(rows)
    assert (got.position == got.groupby("g").cumcount()).all()


def test_value_counts_are_kept_as_tables_read_by_column(spark):
    rows = [("x", 1.5, None), ("x", None, 2), (None, -0.0, 3)]
    table = as_table(spark.createDataFrame(rows, "feature string, value double, n_c long"))
    assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)
    rdf, cdf = _frames(spark, [1.0, 2.0, 3.0], {0: [1.0, 2.0], 1: [4.0]})
    folder = f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/scorewatch/tables"
    before = set(os.listdir(folder))
    assert group_statistics(rdf, cdf, ["grp"]).count() == 2
    assert len(set(os.listdir(folder)) - before) == 4
