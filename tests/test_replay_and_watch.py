"""Rescoring, retraining and configurable monitors against pandas and NumPy restatements."""

import os

import numpy as np
import pandas as pd
import pytest

from scorewatch.plans import drift, performance, replay, watch
from scorewatch.spec import FEATURES
from scorewatch.streaming import log_streams
from tests.helpers import FEATURE_LIST, assert_same_rows, auc, finite, scores


def test_score_replay_audit(spark, tables, tmp_path):
    root, read, log = tables
    log = log.assign(replayed=np.nan, day=log["scored_at"].dt.date)
    for _, m in read["models"].iterrows():
        ok = (log["version"] == m["model_version"].strip().lower()) & finite(log, [*FEATURE_LIST, "prob"])
        log.loc[ok, "replayed"] = scores(log[ok], m)
    log["difference"] = (log["replayed"] - log["prob"]).abs()
    want = log.groupby(["day", "version"]).agg(
        n_rows=("pred_id", "size"), n_checked=("replayed", "count"),
        n_mismatched=("difference", lambda d: int((d > 0.0001).sum())), max_difference=("difference", "max")).reset_index()
    got = replay.score_replay_audit(spark, root, out_dir=str(tmp_path)).toPandas()
    assert_same_rows(got, want)
    assert spark.read.parquet(str(tmp_path / "mismatched")).count() == want["n_mismatched"].sum()


def test_model_version_backtest(spark, tables):
    root, read, log = tables
    rows, want = log[finite(log, FEATURE_LIST) & log["label"].notna()], []
    for month, part in rows.groupby("month"):
        found = []
        for _, m in read["models"].iterrows():
            p, y = scores(part, m), part["label"].to_numpy()
            q = np.clip(p, 1e-15, 1 - 1e-15)
            loss = -(y * np.log(q) + (1 - y) * np.log(1 - q)).mean()
            found.append([month, m["model_version"], m["status"], len(part), p.mean(), auc(y, p), loss])
        places = sorted({round(f[5], 4) for f in found if f[5] is not None}, reverse=True)
        want += [[*f, None if f[5] is None else places.index(round(f[5], 4)) + 1] for f in found]
    got = replay.model_version_backtest(spark, root).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_high_risk_shift(spark, tables):
    root, read, log = tables
    model = read["models"].set_index("model_version").loc["lr-v1"]
    ref, rows = read["reference_rows"], log[finite(log, [*FEATURE_LIST, "prob"])]
    ref_high, want = (ref["prob"].round(4) >= 0.7).mean(), []
    for month, part in rows.groupby("month"):
        high, same = (part["prob"].round(4) >= 0.7).mean(), (scores(part, model).round(4) >= 0.7).mean()
        want.append([month, len(part), ref_high, high, same, same - ref_high, high - same, ref["label"].mean(),
                     part["label"].mean()])
    got = replay.high_risk_shift(spark, root).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns))


def test_high_risk_shift_names_an_unknown_model(spark, tables):
    with pytest.raises(ValueError, match="not registered"):
        replay.high_risk_shift(spark, tables[0], "no-such-version")


def test_retraining_uses_separate_windows_and_publishes_only_winners(spark, tables, tmp_path):
    root, _, log = tables
    row = replay.retrain_after_drift(spark, root, out_dir=str(tmp_path)).first()
    assert row["serving_version"] is not None and row["n_train"] > 0 and row["n_test"] > 0
    won = row["new_auc"] is not None and row["new_auc"] >= 0.8 and row["new_auc"] > row["serving_auc"]
    assert row["promoted"] == won
    assert len(os.listdir(tmp_path)) == int(won)
    nothing = replay.retrain_after_drift(spark, root, "2030-01-01", "2030-02-01", out_dir=str(tmp_path / "none")).first()
    assert (nothing["n_train"], nothing["n_test"], nothing["promoted"]) == (0, 0, False)


def distribution_distances(ref, cur):
    """Wasserstein over the reference deviation, and Jensen-Shannon (natural log) over values."""
    grid = np.unique(np.concatenate([ref, cur]))
    r, c = (np.searchsorted(np.sort(x), grid, side="right") / len(x) for x in (ref, cur))
    p, q = (np.diff(x, prepend=0) for x in (r, c))
    wasserstein = (np.abs(r - c)[:-1] * np.diff(grid)).sum() / max(ref.std(), 0.001)
    return wasserstein, jensen_shannon(p, q, np.log), len(grid)


def jensen_shannon(p, q, log):
    m = (p + q) / 2
    return np.sqrt(max(sum((0.5 * x[x > 0] * log(x[x > 0] / m[x > 0])).sum() for x in (p, q)), 0))


def test_drift_by_model_version(spark, tables):
    root, read, log = tables
    got = drift.drift_by_model_version(spark, root).toPandas().set_index(["model_version", "feature"])
    assert len(got) == log["version"].nunique() * len(FEATURE_LIST)
    for (version, feature), row in got.iterrows():
        part = log[log["version"] == version]
        values = part[feature].astype(float)[np.isfinite(part[feature].astype(float))].to_numpy()
        assert row["n_current"] == len(values)
        assert row["first_scored_at"] == part["scored_at"].min() and row["last_scored_at"] == part["scored_at"].max()
        if row["method"] in ("wasserstein", "jensen_shannon"):
            w, js, _ = distribution_distances(read["reference_rows"][feature].astype(float).to_numpy(), values)
            want = w if row["method"] == "wasserstein" else js
            assert row["score"] == pytest.approx(want, rel=1e-7, abs=1e-7)
            assert row["drifted"] == (want >= 0.1)


def test_drift_check_of_a_period(spark, tables):
    root, _, log = tables
    row = drift.drift_check_period(spark, root).first()
    assert row["n_current"] == (log["scored_at"] >= "2026-09-30").sum() and row["period_end"] is None
    empty = drift.drift_check_period(spark, root, "2030-01-01", "2030-02-01").first()
    assert (empty["n_current"], empty["number_of_drifted_columns"], empty["drift_by_column"]) == (0, 0, {})
    assert empty["share_of_drifted_columns"] is None and empty["dataset_drift_detected"] is None


def test_calibration_choice(spark, tables, tmp_path):
    root, read, _ = tables
    row = performance.calibration_choice(spark, root, out_dir=str(tmp_path)).first()
    ref = read["reference_rows"].sort_values(["observed_at", "ref_id"])
    n = int(0.2 * len(ref) + 0.5)
    held = ref.tail(n)
    bins = held.groupby(np.minimum(np.floor(held["prob"] * 10), 9))
    error = (bins.size() / n * (bins["prob"].mean() - bins["label"].mean()).abs()).sum()
    assert (row["n_fit"], row["n_held_out"]) == (len(ref) - n, n)
    assert row["ece_raw"] == pytest.approx(error)
    assert row["calibrated"] == (row["ece_calibrated"] < row["ece_raw"]) == (tmp_path / "knots").exists()
    assert 0.5 < row["estimated_auc"] <= 1


def doane_cells(ref, values):
    n, lo, hi = len(ref), ref.min(), ref.max()
    skew = ((ref - ref.mean()) ** 3).mean() / ref.std() ** 3
    bins = int(np.ceil(1 + np.log2(n) + np.log2(1 + abs(skew) / np.sqrt(6 * (n - 2) / ((n + 1) * (n + 3))))))
    cell = np.minimum(np.floor((values - lo) / ((hi - lo) / bins)), bins - 1)
    return np.where((values < lo) | (values > hi), -1, cell)


def test_configured_monitor(spark, tables):
    root, read, log = tables
    partners = read["partners"].set_index("partner_id")
    log = log.assign(channel=log["partner_id"].map(partners["channel"].str.strip(" ").str.lower()),
                     country=log["partner_id"].map(partners["country"]))
    week = log["scored_at"].dt.normalize() - pd.to_timedelta(log["scored_at"].dt.weekday, unit="D")
    before, want = log[log["scored_at"] < "2026-03-30"], []
    for start, part in log[log["scored_at"] >= "2026-03-30"].groupby(week):
        for name in ("prob", "bill_amt", "channel", "country"):
            a, b = before[name].dropna(), part[name].dropna()
            if name in ("prob", "bill_amt"):
                a, b = (x[np.isfinite(x)].to_numpy() for x in (a, b))
                grid = np.concatenate([a, b])
                ks = np.abs(np.searchsorted(np.sort(a), grid, "right") / len(a)
                            - np.searchsorted(np.sort(b), grid, "right") / len(b)).max()
                want.append([start.date(), name, "kolmogorov_smirnov", len(b), ks, 0.1, bool(ks > 0.1)])
                a, b = doane_cells(a, a), doane_cells(a, b)
            else:
                b = b.where(b.isin(set(a)), "unseen")
            p, q = (pd.Series(x).value_counts(normalize=True) for x in (a, b))
            p, q = (x.reindex(p.index.union(q.index), fill_value=0).to_numpy() for x in (p, q))
            js = jensen_shannon(p, q, np.log2)
            want.append([start.date(), name, "jensen_shannon", len(b), js, 0.1, bool(js > 0.1)])
    got = watch.configured_drift_monitor(spark, root).toPandas()
    assert_same_rows(got, pd.DataFrame(want, columns=got.columns), tol=1e-7)


def test_monitor_of_another_table_with_an_empty_week(spark):
    rows = spark.createDataFrame(
        [(1, "2026-01-01", 1.0, "a"), (2, "2026-01-02", 2.0, "b"), (3, "2026-02-02", None, "c"),
         (4, "2026-02-03", float("nan"), "a")], "id int, at string, size double, kind string").selectExpr(
        "id", "cast(at as timestamp) at", "size", "kind")
    columns = (watch.WatchedColumn("size", methods=("kolmogorov_smirnov", "jensen_shannon")),
               watch.WatchedColumn("kind", "categorical", limit=0.9))
    got = {(r["column_name"], r["method"]): r for r in watch.weekly_drift(rows, "id", "at", columns, "2026-02-01").collect()}
    assert len(got) == 3
    assert all(got["size", m]["value"] is None and got["size", m]["n_values"] == 0 and got["size", m]["alert"] is None
               for m in ("kolmogorov_smirnov", "jensen_shannon"))
    want = jensen_shannon(np.array([0.5, 0.5, 0]), np.array([0.5, 0, 0.5]), np.log2)
    assert got["kind", "jensen_shannon"]["value"] == pytest.approx(want) and not got["kind", "jensen_shannon"]["alert"]
    with pytest.raises(ValueError):
        watch.WatchedColumn("kind", "categorical", ("kolmogorov_smirnov",))


def test_streamed_weekly_estimates_equal_the_batch(spark, tables):
    rows = log_streams.weekly_estimated_auc_stream(spark, tables[0]).toPandas()
    assert len(rows) and not rows["batch_auc"].isna().any()
    np.testing.assert_allclose(rows["streamed_auc"], rows["batch_auc"], atol=1e-9)
