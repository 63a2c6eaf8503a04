"""Stored monitors, monthly tests, releases, stable periods and repeated columns against plain restatements."""

import datetime as dt
import math
import os
import shutil

import numpy as np
import pandas as pd
import pytest

from scorewatch.operators.same_columns import same_columns
from scorewatch.operators.separability import separability
from scorewatch.plans import model, monitors, records, releases, shifts, status, timeline
from tests.helpers import FEATURE_LIST, assert_same_rows, auc, finite, scores

NUMERIC = FEATURE_LIST[:-1]


def isotonic(score, label):
    """The increasing step fit of label on score, linear between its knots (pool adjacent violators)."""
    pooled = pd.DataFrame({"x": score, "y": label}).groupby("x")["y"].agg(["mean", "size"])
    blocks = []
    for x, (y, w) in pooled.iterrows():
        blocks.append([x, x, y, w])
        while len(blocks) > 1 and blocks[-2][2] >= blocks[-1][2]:
            (a, _, y1, w1), (_, b, y2, w2) = blocks[-2:]
            blocks[-2:] = [[a, b, (y1 * w1 + y2 * w2) / (w1 + w2), w1 + w2]]
    x = [end for a, b, _, _ in blocks for end in (a, b)]
    return lambda s: np.interp(s, x, [y for _, _, y, _ in blocks for _ in range(2)])


def soft_auc(score, q):
    p, n = (pd.Series(v).groupby(np.asarray(score)).sum().to_numpy() for v in (np.asarray(q), 1 - np.asarray(q)))
    return (p * (np.cumsum(n) - n / 2)).sum() / (p.sum() * n.sum())


def drifts(reference, current, numeric):
    """The distance test of a feature whose reference has over 1,000 rows."""
    values, sizes = np.unique(np.concatenate([reference, current])), (len(reference), len(current))
    counts = [np.searchsorted(np.sort(s), values, "right") for s in (reference, current)]
    below = [c / n for c, n in zip(counts, sizes)]
    if numeric and len(values) > 5:
        distance = (np.abs(below[0] - below[1])[:-1] * np.diff(values)).sum() / max(reference.std(), 0.001)
    else:
        p, q = (np.diff(b, prepend=0) for b in below)
        entropy = [sum(a * math.log(a / m) for a, m in zip(s, (p + q) / 2) if a > 0) for s in (p, q)]
        distance = math.sqrt(sum(entropy) / 2)
    return distance >= 0.1


def test_daily_application_monitor(spark, data_root, tmp_path):
    root, out = str(tmp_path / "tables"), str(tmp_path / "out")
    os.mkdir(root)
    for name in ("applications", "models", "feature_specs", "reference_rows"):
        shutil.copy(f"{data_root}/sf0.01/{name}.parquet", root)
    days = [dt.date(2026, 10, 5), dt.date(2026, 10, 6)]
    monitors.daily_application_monitor(spark, root, out, days[:1])
    os.rename(f"{root}/reference_rows.parquet", f"{root}/not_needed_again.parquet")
    monitors.daily_application_monitor(spark, root, out, days[1:])
    monitors.daily_application_monitor(spark, root, out, days[1:])
    got = spark.read.parquet(f"{out}/days").toPandas()

    serving = pd.read_parquet(f"{root}/models.parquet").query("status == 'active'").sort_values("trained_at").iloc[-1]
    reference = pd.read_parquet(f"{root}/not_needed_again.parquet").sort_values(["observed_at", "ref_id"])
    reference["prob"] = scores(reference, serving)
    limits = [auc(c.label.to_numpy(), c.prob) for c in (reference[i:i + 200] for i in range(0, len(reference), 200))]
    low, high = np.clip([np.mean(limits) - 3 * np.std(limits), np.mean(limits) + 3 * np.std(limits)], 0, 1)
    curve = isotonic(reference.prob, reference.label)
    requests = records.validated_requests(spark, root).toPandas()
    want = []
    for day, r in requests.groupby(requests.received_at.dt.date):
        ok = r[r.accepted]
        p = scores(ok, serving)
        drifted = sum(drifts(reference[f].astype(float).to_numpy(), ok[f].astype(float).to_numpy(), f in NUMERIC) for f in FEATURE_LIST)
        estimate = soft_auc(p, curve(p))
        want.append((len(r), len(ok), p.mean(), (p >= 0.7).mean(), drifted, drifted >= 3, estimate, low, high, not low <= estimate <= high, day))
    want = pd.DataFrame(want, columns=["n_requests", "n_accepted", "mean_prob", "high_share", "n_drifted", "dataset_drift", "estimated_auc",
                                       "lower_limit", "upper_limit", "auc_alert", "day"])
    assert len(want) == 31
    assert_same_rows(got[want.columns], want[want.day.isin(days)], 1e-7)


def largest_gap(reference, current):
    at = np.concatenate([reference, current])
    return np.abs(np.searchsorted(np.sort(reference), at, "right") / len(reference)
                  - np.searchsorted(np.sort(current), at, "right") / len(current)).max()


def test_drift_of_any_range_follows_from_daily_summaries(spark, tables, tmp_path):
    root, read, log = tables
    log = log.assign(day=log.scored_at.dt.date)
    got = monitors.rolling_drift(spark, root, str(tmp_path)).toPandas()
    assert len(got) == 6 * log.day.nunique()

    def check(rows, first, last):
        for r in rows.itertuples():
            value = log[(log.day >= first) & (log.day <= last)][r.column_name].astype(float)
            value = value[np.isfinite(value)].to_numpy()
            exact = largest_gap(read["reference_rows"][r.column_name].astype(float).to_numpy(), value)
            assert r.n_values == len(value) and abs(r.statistic - exact) <= 0.02 and r.drifted == (r.statistic > 0.1)

    for day in sorted(log.day.unique())[::40]:
        check(got[got.day == day], day - dt.timedelta(days=29), day)
    for first, last in ((log.day.min(), log.day.max()), (dt.date(2026, 8, 3), dt.date(2026, 8, 3))):
        check(monitors.drift_between(spark, str(tmp_path), first, last).toPandas(), first, last)
    before = spark.read.parquet(f"{tmp_path}/days").toPandas()
    monitors.summarize_days(spark, root, str(tmp_path), [dt.date(2026, 8, 3), dt.date(2026, 8, 5)])
    after = spark.read.parquet(f"{tmp_path}/days").toPandas()
    assert_same_rows(*(d.assign(counts=d.counts.map(str))[["day", "column_name", "counts"]] for d in (before, after)))


def de_long(label, score):
    """The AUC and its error from every pair of a positive and a negative."""
    won = np.sign(score[label == 1].to_numpy()[:, None] - score[label == 0].to_numpy()[None, :]) / 2 + 0.5
    if min(won.shape) < 2:
        return won.mean() if won.size else None, None
    return won.mean(), math.sqrt(won.mean(1).var(ddof=1) / won.shape[0] + won.mean(0).var(ddof=1) / won.shape[1])


def test_monthly_tests_of_performance(spark, tables):
    root, read, log = tables
    reference = read["reference_rows"]
    curve = isotonic(reference.prob, reference.label)
    log = log[log.prob.notna()]
    base, base_error = de_long(reference.label, reference.prob)
    drop, missed = [], []
    for month, rows in log.groupby("month"):
        q, known, flagged = curve(rows.prob), rows.label.notna(), rows.prob >= 0.4
        value, error = de_long(rows.label[known], rows.prob[known])
        low, high = np.clip([value - 1.96 * error, value + 1.96 * error], 0, 1)
        estimate = soft_auc(rows.prob, q)
        drop.append((month, known.sum(), value, error, low, high, estimate, low <= estimate <= high, base,
                     base - value > 1.96 * math.hypot(error, base_error)))
        positive = rows.label == 1
        missed.append((month, len(rows), q.sum(), q[~flagged].sum(), q[flagged].mean(), q[flagged].sum() / q.sum(), known.sum(),
                       positive[known & flagged].mean(), flagged[positive].mean()))
    assert_same_rows(shifts.performance_drop_test(spark, root).toPandas(), pd.DataFrame(drop), 1e-7)
    assert_same_rows(shifts.missed_default_estimate(spark, root).toPandas(), pd.DataFrame(missed), 1e-7)


def test_monthly_causes(spark, tables):
    root, read, log = tables
    first = read["models"][read["models"].model_version == "lr-v1"].iloc[0]
    reference, log = read["reference_rows"], log[finite(log, FEATURE_LIST)]
    log = log.assign(s=scores(log, first))
    changes, causes = [], []
    for month, rows in log.groupby("month"):
        known = rows[rows.label.notna()]
        total = excess = variance = more = less = 0
        for b in range(10):
            a, n1 = known.label[np.minimum(known.s * 10 // 1, 9) == b].agg(["sum", "size"])
            c, n0 = reference.label[np.minimum(reference.prob * 10 // 1, 9) == b].agg(["sum", "size"])
            n = n1 + n0
            if n1 and n0:
                total, excess = total + n1, excess + a - n1 * (a + c) / n
                variance += n1 * n0 * (a + c) * (n - a - c) / (n * n * (n - 1))
                more, less = more + a * (n0 - c) / n, less + (n1 - a) * c / n
        changes.append((month, total, more / less, excess**2 / variance, excess**2 / variance > 3.841))
        means = rows[FEATURE_LIST].astype(float).mean(), reference[FEATURE_LIST].mean()
        part = pd.Series(first.coefficients, FEATURE_LIST) * (means[0] - means[1]) / pd.Series(first.scales, FEATURE_LIST)
        causes += zip([month] * 6, FEATURE_LIST, means[1], means[0], part, part.abs().rank(ascending=False).astype(int))
    assert_same_rows(shifts.concept_drift(spark, root).toPandas(), pd.DataFrame(changes), 1e-7)
    assert_same_rows(shifts.score_shift_by_feature(spark, root).toPandas(), pd.DataFrame(causes), 1e-7)


def cross_fitted_logistic(x, y, folds=5):
    """The AUC of a logistic regression (C = 1) on standardized columns, squares and products, each row scored by a fit without it."""
    z = (x - x[y == 0].mean(0)) / x[y == 0].std(0)
    i, j = np.triu_indices(z.shape[1])
    z = np.column_stack([z, z[:, i] * z[:, j]])
    z = np.column_stack([np.ones(len(z)), (z - z.mean(0)) / z.std(0)])
    fold, out = np.random.default_rng(0).integers(0, folds, len(y)), np.zeros(len(y))
    for k in range(folds):
        a, b, w = z[fold != k], y[fold != k], np.zeros(z.shape[1])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
            penalty = np.r_[0, np.ones(len(w) - 1)]
            w -= np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(penalty), a.T @ (p - b) + penalty * w)
        out[fold == k] = z[fold == k] @ w
    return auc(y, out)


def test_a_classifier_tells_months_from_the_reference(spark, data_root):
    root = f"{data_root}/sf0.01"
    reference = pd.read_parquet(f"{root}/reference_rows.parquet")[FEATURE_LIST].astype(float)
    log = pd.read_parquet(f"{root}/predictions.parquet").sort_values("logged_at").drop_duplicates("pred_id")
    month = log.scored_at.dt.strftime("%Y-%m-01")
    got = {str(r.month): r for r in shifts.domain_classifier_drift(spark, root).collect()}
    assert {m: r.n_current for m, r in got.items()} == month.value_counts().to_dict()
    for m in ("2026-01-01", "2026-06-01", "2026-09-01"):
        own = log[month == m][FEATURE_LIST].astype(float).replace([np.inf, -np.inf], np.nan).fillna(reference.mean())
        y = np.r_[np.zeros(len(reference)), np.ones(len(own))]
        assert got[m].separability >= cross_fitted_logistic(np.vstack([reference, own]), y) - 0.04


def test_separability_of_halves_and_of_a_changed_dependence(spark):
    dice = np.random.default_rng(3)
    x = dice.normal(size=(6000, 3))
    equal = dice.normal(size=(2000, 3))
    equal[:, 1] = equal[:, 0] * dice.choice([-1, 1], 2000)
    frame = pd.DataFrame(np.vstack([x, equal]), columns=list("abc")).assign(id=range(8000), part=["r"] * 3000 + ["half"] * 3000 + ["equal"] * 2000)
    rows = spark.createDataFrame(frame)
    got = {r.part: r.separability for r in separability(rows.where("part = 'r'"), rows.where("part != 'r'"), "part", "id", list("abc")).collect()}
    assert abs(got["half"] - 0.5) < 0.05 and got["equal"] > 0.6
    assert separability(rows.where("part = 'r'"), rows.where("part = 'x'"), "part", "id", list("abc")).count() == 0


def test_releases_name_the_serving_model(spark, data_root, tmp_path):
    root, log, trained = f"{data_root}/sf0.01", str(tmp_path / "log"), str(tmp_path / "trained")
    model.credit_model_training(spark, root, out_dir=trained, model_version="lr-new")
    steps = [("promote", " LR-V1 ", True, "lr-v1"), ("rollback", None, False, "lr-v1"), ("promote", "lr-new", True, "lr-new"),
             ("promote", "unknown", False, "lr-new"), ("promote", "lr-v2", True, "lr-v2"), ("rollback", None, True, "lr-new")]
    for day, (action, version, _, serving) in enumerate(steps, 1):
        releases.append_event(spark, log, dt.datetime(2026, 10, 4 * day), action, version)
        assert releases.serving_release(spark, root, log, trained).version == serving
    got = releases.model_release_log(spark, root, spark.read.parquet(log), trained).orderBy("event_no").toPandas()
    assert [(r.valid, r.serving_version) for r in got.itertuples()] == [s[2:] for s in steps]
    requests = records.validated_requests(spark, root).where("accepted").toPandas()
    known = releases.known_models(spark, root, trained)
    for r, end in zip(got.itertuples(), [*got.event_at[1:], pd.Timestamp.max]):
        m = known[r.serving_version]
        during = requests[(requests.received_at >= r.event_at) & (requests.received_at < end)]
        p = scores(during, {"means": m.means, "scales": m.scales, "coefficients": m.coefficients, "intercept": m.intercept}
                   ) if len(m.features) == 6 else during.assign(p=0.5).p
        assert r.n_scored == len(during) and (len(m.features) < 6 or abs(r.mean_prob - p.mean()) < 1e-9)


def periods(values, start=0):
    """Cut a list where its cumulated deviations are largest, as long as they are too large for chance."""
    n, mean, std = len(values), np.mean(values), np.std(values)
    if n > 1 and std >= 1e-12:
        height = np.abs(np.cumsum(values - mean)[:-1]) / (std * math.sqrt(n))
        if 2 * sum((-1) ** (j - 1) * math.exp(-2 * j * j * height.max() ** 2) for j in range(1, 101)) < 0.05 and height.max() >= 0.2:
            k = int(np.argmax(height >= height.max() - 1e-9)) + 1
            return periods(values[:k], start) + periods(values[k:], start + k)
    return [(start, n, mean)]


def test_stable_periods(spark):
    noise = np.random.default_rng(4).normal(size=(4, 120))
    made = {"still": np.full(50, 0.1), "noise": noise[0], "step": noise[1] + np.where(np.arange(120) < 70, 0, 3), "one": np.ones(1),
            "steps": noise[2] + np.repeat([0, 4, 1, 9], 30)}
    at = dt.datetime(2026, 1, 1)
    rows = [("m", name, 2 * i, at + dt.timedelta(hours=i), float(v)) for name, values in made.items() for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "metric string, column_name string, chunk_index long, started_at timestamp, value double")
    got = timeline.stable_periods(series.repartition(5)).toPandas()
    want = [("m", name, i + 1, 2 * start, at + dt.timedelta(hours=start), n, level)
            for name, values in made.items() for i, (start, n, level) in enumerate(periods(values))]
    assert_same_rows(got, pd.DataFrame(want))
    starts = got.groupby("column_name").first_chunk.apply(sorted)
    assert starts["still"] == starts["noise"] == starts["one"] == [0] and abs(starts["step"][1] - 140) <= 2 and len(starts["steps"]) == 4
    assert timeline.stable_periods(series.where("value is null")).count() == 0


def test_same_columns(spark):
    rows = [(1, 1.0, "1", None, float("nan"), -0.0, 2**60 + 1, None, dt.date(2026, 1, 2)), (2, 2.0, "2", None, None, 0.5, 2**60, None, None)] * 2
    table = spark.createDataFrame(rows, "a int, b double, c string, d int, e double, f double, g long, h string, t date")
    table = table.selectExpr("*", "cast(c as string) `c copy`", "e `e.copy`", "f + 0.0 f2", "cast(g as double) g2", "cast(d as double) d2",
                             "cast(t as timestamp) t2", "if(a = 1, 2, 1) swapped")
    want = {"b": "a", "c copy": "c", "e.copy": "e", "f2": "f", "d2": "d", "t2": "t"}
    assert {r.column_name: r.duplicate_of for r in same_columns(table).collect()} == want
    assert same_columns(table.where("a > 5")).count() == 0
