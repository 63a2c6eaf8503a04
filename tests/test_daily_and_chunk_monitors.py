"""Monitors per day and per chunk against restatements in pandas, on plain and odd tables."""

import math

import numpy as np
import pandas as pd

from scorewatch.plans import model, quality, records
from scorewatch.spec import FEATURES

from tests.helpers import assert_same_rows, auc, finite

BOUNDS = {"age": (18, 100), "limit_bal": (0, np.inf), "pay_delay": (-2, 10), "bill_amt": (0, np.inf), "pay_amt": (0, np.inf),
          "education": (1, 4), "prob": (0, 1)}


def values(column):
    v = column.astype(float).to_numpy()
    return v[np.isfinite(v)]


def outside(column):
    """Which values lie outside their bounds; a credit limit of zero does too."""
    v, (low, high) = values(column), BOUNDS[column.name]
    return (v < low) | (v > high) | ((column.name == "limit_bal") & (v == 0))


def share(flags):
    return flags.mean() if len(flags) else None


def chunks(rows, order):
    rows = rows.sort_values(order).reset_index(drop=True)
    return [part for _, part in rows.groupby(rows.index // 200)]


def both_chunks(tables):
    _, read, log = tables
    return chunks(read["reference_rows"], ["observed_at", "ref_id"]), chunks(log, ["scored_at", "pred_id"])


def limits(reference, low=0.0, high=1.0):
    kept = np.array([v for v in reference if v is not None])
    return max(kept.mean() - 3 * kept.std(), low), min(kept.mean() + 3 * kept.std(), high)


def cdf(sample, at):
    return np.searchsorted(np.sort(sample), at, side="right") / len(sample)


def ks(sample, reference):
    at = np.union1d(sample, reference)
    return float(np.abs(cdf(sample, at) - cdf(reference, at)).max()) if len(sample) else None


def distance(p, q, log=np.log2):
    p, q = p / p.sum(), q / q.sum()
    m = (p + q) / 2
    half = [np.sum(s[s > 0] * log(s[s > 0] / m[s > 0])) / 2 for s in (p, q)]
    return math.sqrt(max(sum(half), 0))


def alerts(value, upper):
    return value is not None and value > upper


def test_daily_quality(spark, tables):
    root, read, log = tables
    ref, want = read["reference_rows"], []
    for name in BOUNDS:
        ref_missing, ref_outside = 1 - len(values(ref[name])) / len(ref), share(outside(ref[name]))
        for day, rows in log.groupby(log["scored_at"].dt.date):
            missing, beyond = 1 - len(values(rows[name])) / len(rows), share(outside(rows[name]))
            want.append((day, name, len(rows), missing, beyond, ref_missing, ref_outside,
                         missing > ref_missing or (beyond or 0) > ref_outside))
    assert_same_rows(quality.daily_quality_check(spark, root).toPandas(), pd.DataFrame(want))


def test_rejections_follow_from_the_validated_requests(spark, tables):
    root = tables[0]
    checked = records.validate_applications(spark, root).select("request_id", "received_at", "errors").toPandas()
    assert checked.request_id.is_unique
    day = checked.received_at.dt.date
    failed = checked.assign(day=day).explode("errors").dropna(subset=["errors"])
    want = failed.groupby(["day", "errors"]).size().rename("n").reset_index()
    want["share"] = want.n / want.day.map(day.value_counts())
    assert_same_rows(records.rejection_report(spark, root).toPandas(), want)


def test_new_reference(spark, tables):
    root, _, log = tables
    rows = log[(log.scored_at >= "2026-01-01") & (log.scored_at < "2026-04-01") & log.label.notna()]
    rows = rows[finite(rows, [*FEATURES, "prob"])]
    for name in FEATURES:
        rows = rows[~outside(rows[name])]
    columns = ["pred_id", "scored_at", *FEATURES, "prob", "label"]
    assert_same_rows(model.build_reference(spark, root).toPandas()[columns], rows[columns])
