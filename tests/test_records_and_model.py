"""Request validation, bands, chunks, the split, calibration and the logistic fit."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from scorewatch.functions.columns import clip, hard_prediction, risk_band
from scorewatch.operators.calibration import apply_isotonic, fit_isotonic
from scorewatch.operators.chunks import assign_chunks
from scorewatch.operators.model import fit_logistic
from scorewatch.operators.records import validate_bodies
from scorewatch.plans.model import stratified_assignment
from scorewatch.plans.records import feature_specs

# Made-up request bodies for the test, including broken ones.
BODIES = [
    '{"age": 31, "limit_bal": 72500.0, "pay_delay": -1, "bill_amt": 1234.5, "pay_amt": 990.0, "education": 3, "applicant_id": 7}',
    '{"age": "45", "limit_bal": 150000.0, "pay_delay": 3.0, "bill_amt": 0, "pay_amt": 0, "education": 4}',
    '{"age": 45.7, "limit_bal": 150000.0, "pay_delay": "late", "bill_amt": 80000.0, "pay_amt": 5000.0, "education": 2}',
    '{"age": 45, "limit_bal": 0, "bill_amt": -1.0, "pay_amt": 5000.0, "Education": 2}',
    '{"age": 130, "limit_bal": null, "pay_delay": 11, "bill_amt": 80000.0, "pay_amt": 5000.0, "education": 0}',
    '{"age": 45, "limit_bal": 150000.0, "pay_delay": 3',
    '[1, 2, 3]',
]


def test_a_filter_on_checked_requests_does_not_repeat_the_parsing(spark, sf001):
    rows = spark.range(10).select("id", F.format_string('{"age": %d}', "id").alias("body"))
    checked = validate_bodies(rows, feature_specs(spark, sf001))
    for used in (checked.where("accepted"), checked.select(F.explode("errors"))):
        plan = used._jdf.queryExecution().optimizedPlan().toString()
        assert 0 < plan.count("from_json") <= 12


def test_validation_rules(spark, sf001):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(BODIES)], "id long, body string")
    out = {r.id: r for r in validate_bodies(df, feature_specs(spark, sf001)).collect()}
    assert out[0].accepted and out[0].errors == [] and out[0].applicant_id == 7 and out[0].age == 31
    assert out[1].accepted and out[1].age == 45 and out[1].pay_delay == 3
    assert out[2].errors == ["age:type", "pay_delay:type"]
    assert out[3].errors == ["bill_amt:range", "education:missing", "limit_bal:range", "pay_delay:missing"]
    assert out[4].errors == ["age:range", "education:range", "limit_bal:missing", "pay_delay:range"]
    assert out[5].errors == ["invalid_json"] and out[6].errors == ["invalid_json"]


def test_only_one_standard_json_object_is_accepted(spark, sf001):
    # Made-up bodies: text after the object, other quotes, NaN, leading white space, too large a number.
    good = BODIES[0]
    bodies = [good + " xyz", good + good, good + "]", good + "}", good + ", " + good, good.replace('"', "'"),
              good.replace("31", "NaN"), "", None, " \n\t" + good + "\n", good.replace("31", "3000000000")]
    df = spark.createDataFrame(list(enumerate(bodies)), "id long, body string")
    out = {r.id: r for r in validate_bodies(df, feature_specs(spark, sf001)).collect()}
    assert all(out[i].errors == ["invalid_json"] for i in range(9))
    assert out[9].accepted and out[9].age == 31
    assert out[10].errors == ["age:range"] and out[10].age is None


def test_band_threshold_and_clip_edges(spark):
    vals = [0.0, 0.39999, 0.40, 0.69996, 0.70, 1.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in vals], "prob double")
    rows = df.select(risk_band("prob").alias("b"), hard_prediction("prob").alias("p"),
                     clip("prob", 0.1, 0.5).alias("c")).collect()
    assert [r.b for r in rows] == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", None, None]
    assert [r.p for r in rows] == [0, 0, 1, 1, 1, 1, None, None]
    assert [r.c for r in rows][:6] == [0.1, 0.39999, 0.40, 0.5, 0.5, 0.5]
    assert rows[6].c is None and np.isnan(rows[7].c)


@pytest.mark.parametrize("last,expected", [("keep", [0, 0, 1, 1, 2]), ("drop", [0, 0, 1, 1]),
                                           ("append", [0, 0, 1, 1, 1])])
def test_chunk_modes(spark, last, expected):
    df = spark.createDataFrame([("a", i, 10 - i) for i in range(5)], "side string, id long, ts long")
    out = assign_chunks(df, "side", ["ts", "id"], size=2, last=last).orderBy("position").collect()
    assert [r.chunk_index for r in out] == expected
    assert [r.id for r in out] == [4, 3, 2, 1, 0][:len(expected)]


def test_stratified_split_is_exact_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(1000)], "ref_id long, label int")
    a = stratified_assignment(df, "ref_id", "label", seed=42).toPandas()
    b = stratified_assignment(df.repartition(5).orderBy(F.rand(1)), "ref_id", "label", seed=42).toPandas()
    c = stratified_assignment(df, "ref_id", "label", seed=7).toPandas()
    counts = a[a.split == "test"].groupby("label").size().to_dict()
    assert counts == {0: int(np.floor(0.2 * 857 + 0.5)), 1: int(np.floor(0.2 * 143 + 0.5))}
    pd.testing.assert_frame_equal(a.sort_values("ref_id").reset_index(drop=True),
                                  b.sort_values("ref_id").reset_index(drop=True))
    assert (a.sort_values("ref_id").split.values != c.sort_values("ref_id").split.values).any()


def _pav(x, y):
    order = np.argsort(x)
    xs, ys = x[order], y[order].astype(float)
    ux, inv = np.unique(xs, return_inverse=True)
    w = np.bincount(inv).astype(float)
    v = np.bincount(inv, weights=ys) / w
    blocks = [[v[i], w[i], 1] for i in range(len(ux))]
    out = []
    for b in blocks:
        out.append(b)
        while len(out) > 1 and out[-2][0] > out[-1][0]:
            b2 = out.pop()
            b1 = out.pop()
            tw = b1[1] + b2[1]
            out.append([(b1[0] * b1[1] + b2[0] * b2[1]) / tw, tw, b1[2] + b2[2]])
    fitted = np.concatenate([[b[0]] * b[2] for b in out])
    return ux, fitted


def test_isotonic_fit_matches_numpy(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.random(500), 3)
    y = (rng.random(500) < x).astype(int)
    ref = spark.createDataFrame(pd.DataFrame({"prob": x, "label": y}))
    model = fit_isotonic(ref)
    ux, fitted = _pav(x, y)
    probe = np.array([-1.0, 0.0005, 0.25, 0.5, 0.7777, 2.0])
    want = np.interp(probe, ux, fitted)
    got = apply_isotonic(spark.createDataFrame(pd.DataFrame({"prob": probe})), model).toPandas()
    np.testing.assert_allclose(got.calibrated.values, want, atol=1e-12)


def test_logistic_fit_matches_newton(spark):
    rng = np.random.default_rng(4)
    n = 1500
    X = rng.normal(size=(n, 3)) * [1.0, 5.0, 0.5] + [0.0, 10.0, -1.0]
    yy = (rng.random(n) < 1 / (1 + np.exp(-(X[:, 0] - 0.3 * X[:, 1] + 2)))).astype(int)
    df = spark.createDataFrame(pd.DataFrame({"a": X[:, 0], "b": X[:, 1], "c": X[:, 2], "label": yy}))
    model, _ = fit_logistic(df, ["a", "b", "c"])
    Z = (X - X.mean(0)) / X.std(0)
    w = np.where(yy == 1, n / (2 * yy.sum()), n / (2 * (n - yy.sum())))
    A = np.hstack([np.ones((n, 1)), Z])
    beta = np.zeros(4)
    for _ in range(50):
        p = 1 / (1 + np.exp(-A @ beta))
        reg = np.diag([0.0, 1.0, 1.0, 1.0])
        g = A.T @ (w * (p - yy)) + reg @ beta
        H = A.T @ (A * (w * p * (1 - p))[:, None]) + reg
        beta -= np.linalg.solve(H, g)
    assert model.intercept == pytest.approx(beta[0], abs=1e-4)
    np.testing.assert_allclose(model.coefficients, beta[1:], atol=1e-4)


def test_published_model_reloads_and_scores_the_same(spark, tmp_path):
    from scorewatch.operators.model import LinearModel, load_linear_model, save_linear_model
    m = LinearModel("test-v1", ["a", "b"], [1.0, 2.0], [0.5, 4.0], [0.3, -1.2], 0.1)
    save_linear_model(spark, m, str(tmp_path / "model"))
    back = load_linear_model(spark, str(tmp_path / "model"))
    assert back == m
    df = spark.createDataFrame([(1.5, 3.0), (0.0, -1.0)], "a double, b double")
    got = [r.p for r in df.select(back.score().alias("p")).collect()]
    want = [1 / (1 + np.exp(-(0.1 + 0.3 * (a - 1) / 0.5 - 1.2 * (b - 2) / 4))) for a, b in [(1.5, 3.0), (0.0, -1.0)]]
    np.testing.assert_allclose(got, want, rtol=1e-12)


def test_tables_read_from_csv_give_the_same_drift(spark, sf001, tmp_path):
    from scorewatch.plans.drift import ks_drift
    from scorewatch.sources.tables import read_table
    root = str(tmp_path)
    read_table(spark, sf001, "reference_rows").write.option("header", True).csv(f"{root}/reference_rows.csv")
    read_table(spark, sf001, "predictions").write.parquet(f"{root}/predictions.parquet")
    a = ks_drift(spark, sf001).toPandas()
    b = ks_drift(spark, root).toPandas()
    pd.testing.assert_frame_equal(a, b)
