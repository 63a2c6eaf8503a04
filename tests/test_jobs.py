"""Whole jobs on the sf0.01 tables: laws stated by each job's definition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from scorewatch.plans import drift, model, performance, quality
from scorewatch.streaming import log_streams


def test_drift_table_and_summary_agree(spark, sf001):
    table = drift.drift_table(spark, sf001).toPandas()
    assert len(table) == 6 and set(table.method) <= {"ks", "wasserstein", "chi2", "z", "jensen_shannon"}
    summary = drift.dataset_drift(spark, sf001).first()
    tested = table[table.drifted.notna()]
    assert summary.number_of_drifted_columns == int(tested.drifted.sum())
    assert summary.drift_by_column == dict(zip(tested.feature, tested.drifted))


def test_approx_ks_within_tolerance(spark, sf001):
    exact = {r.feature: r.statistic for r in drift.ks_drift(spark, sf001).collect()}
    approx = {r.feature: r.statistic for r in drift.approx_ks_drift(spark, sf001).collect()}
    for f, v in exact.items():
        assert abs(approx[f] - v) <= 0.02


def test_chunks_cover_every_row_once(spark, sf001):
    c = performance.chunk_by_size(spark, sf001)
    per_side = {r.side: r for r in c.groupBy("side").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("position").alias("d"), F.max("position").alias("mx"),
        F.max("chunk_index").alias("ci")).collect()}
    for r in per_side.values():
        assert r.n == r.d == r.mx + 1 and r.ci == r.mx // 200


def test_estimate_tracks_realized_auc(spark, sf001):
    rows = performance.estimate_backtest(spark, sf001).toPandas()
    assert rows.abs_error.dropna().median() < 0.1


def test_exact_quartiles_match_numpy(spark, sf001):
    prof = quality.numeric_profile(spark, sf001).filter(F.col("side") == "reference").toPandas()
    ref = spark.read.parquet(f"{sf001}/reference_rows.parquet").toPandas()
    for _, r in prof.iterrows():
        vals = ref[r.column_name].astype(float).values
        assert r.p25 == pytest.approx(float(np.quantile(vals, 0.25)))
        assert r.p50 == pytest.approx(float(np.median(vals)))


def test_feature_importance_ranks(spark, sf001):
    imp = model.feature_importance(spark, sf001).orderBy("rank").toPandas()
    assert list(imp["rank"]) == sorted(imp["rank"]) and imp.importance.is_monotonic_decreasing


def test_stream_restart_adds_nothing(spark, sf001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("hourly"))
    first = log_streams.hourly_feature_stats(spark, sf001, out_dir=out).toPandas()
    again = log_streams.hourly_feature_stats(spark, sf001, out_dir=out).toPandas()
    key = ["hour_start", "feature"]
    assert len(first) == len(again)
    a = first.sort_values(key).reset_index(drop=True)
    b = again.sort_values(key).reset_index(drop=True)
    assert (a.n_rows.values == b.n_rows.values).all()
    log = spark.read.parquet(f"{sf001}/predictions.parquet").select("pred_id").distinct().count()
    per_feature = first.groupby("feature").n_rows.sum()
    assert set(per_feature.values) == {log}


def test_weekly_auc_follows_from_stream_counts(spark, sf001, tmp_path_factory):
    counts = log_streams.stream_weekly_score_counts(spark, sf001, out_dir=str(tmp_path_factory.mktemp("w")))
    from_stream = {r.week_start: r.auc for r in log_streams.weekly_auc_from_counts(counts).collect()}
    batch = {r.week_start: r.estimated_auc for r in performance.weekly_estimated_auc(spark, sf001).collect()}
    assert from_stream.keys() == batch.keys()
    for k in batch:
        assert from_stream[k] == pytest.approx(batch[k], abs=1e-9)


def test_hourly_stream_equals_batch(spark, sf001, tmp_path_factory):
    from scorewatch.functions.columns import finite_or_null, is_missing, utc_hour
    from scorewatch.sources.log import log_rows
    from scorewatch.spec import FEATURES
    streamed = log_streams.hourly_feature_stats(spark, sf001, out_dir=str(tmp_path_factory.mktemp("h"))).toPandas()
    log = log_rows(spark, sf001, ["scored_at", *FEATURES])
    longs = log.select(utc_hour("scored_at").alias("hour_start"),
                       *[F.col(f).cast("double").alias(f) for f in FEATURES]).unpivot(
        ["hour_start"], list(FEATURES), "feature", "x")
    batch = longs.groupBy("hour_start", "feature").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(is_missing("x")).alias("n_missing"),
        F.avg(finite_or_null("x")).alias("mean")).toPandas()
    key = ["hour_start", "feature"]
    a = streamed.sort_values(key).reset_index(drop=True)
    b = batch.sort_values(key).reset_index(drop=True)
    assert len(a) == len(b)
    assert (a.n_rows.values == b.n_rows.values).all() and (a.n_missing.values == b.n_missing.values).all()
    assert np.allclose(a["mean"].fillna(-1).values, b["mean"].fillna(-1).values)


def test_daily_bins_stream_counts_each_prediction_once(spark, sf001, tmp_path_factory):
    bins = log_streams.stream_daily_bin_counts(spark, sf001, out_dir=str(tmp_path_factory.mktemp("b")))
    n_ids = spark.read.parquet(f"{sf001}/predictions.parquet").select("pred_id").distinct().count()
    per_feature = {r.feature: r.n for r in bins.groupBy("feature").agg(F.sum("n").alias("n")).collect()}
    assert set(per_feature.values()) == {n_ids}


def test_streams_read_tables_stored_as_folders(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("folders"))
    spark.read.parquet(f"{sf001}/predictions.parquet").repartition(3).write.parquet(f"{root}/predictions.parquet")
    out = log_streams.prediction_log_ingest(spark, root, table_dir=str(tmp_path_factory.mktemp("t")))
    n_ids = spark.read.parquet(f"{sf001}/predictions.parquet").select("pred_id").distinct().count()
    assert out.count() == n_ids and out.select("pred_id").distinct().count() == n_ids


def test_selection_counts_a_feature_the_log_lacks(spark, data_root, tmp_path_factory):
    # The log's bill_amt is blanked out for this test: the reference keeps its values.
    src = f"{data_root}/sf0.001"
    root = str(tmp_path_factory.mktemp("no_bill"))
    for t in ["reference_rows", "feature_specs"]:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{root}/{t}.parquet")
    spark.read.parquet(f"{src}/predictions.parquet").withColumn(
        "bill_amt", F.lit(None).cast("double")).write.parquet(f"{root}/predictions.parquet")
    rows = {r.feature: r for r in drift.drift_test_selection(spark, root).collect()}
    ref = spark.read.parquet(f"{src}/reference_rows.parquet")
    finite = ref.filter(F.col("bill_amt").isNotNull() & ~F.isnan("bill_amt")
                        & (F.abs("bill_amt") != float("inf"))).count()
    bill = rows["bill_amt"]
    assert (bill.n_reference, bill.n_current, bill.method, bill.threshold) == (finite, 0, None, None)
    assert rows["age"].method is not None and rows["age"].n_current > 0


def test_ks_keeps_side_sizes_when_one_side_is_empty(spark, data_root, tmp_path_factory):
    # One feature is blanked out on one side for this test; the other tables are copies.
    src = f"{data_root}/sf0.001"
    for side, blank in [("predictions", "bill_amt"), ("reference_rows", "limit_bal")]:
        root = str(tmp_path_factory.mktemp(f"blank_{blank}"))
        for t in ["reference_rows", "predictions", "feature_specs"]:
            df = spark.read.parquet(f"{src}/{t}.parquet")
            if t == side:
                df = df.withColumn(blank, F.lit(None).cast("double"))
            df.write.parquet(f"{root}/{t}.parquet")
        other = "reference_rows" if side == "predictions" else "predictions"
        kept = spark.read.parquet(f"{src}/{other}.parquet")
        if other == "predictions":
            kept = kept.dropDuplicates(["pred_id"])
        n_kept = kept.filter(F.col(blank).isNotNull() & ~F.isnan(blank) & (F.abs(blank) != float("inf"))).count()
        row = {r.feature: r for r in drift.ks_drift(spark, root).collect()}[blank]
        sizes = (row.n_reference, row.n_current) if side == "predictions" else (row.n_current, row.n_reference)
        assert sizes == (n_kept, 0) and row.statistic is None and row.p_value is None
        table = {r.feature: r for r in drift.drift_table(spark, root).collect()}
        assert table[blank].method is None and table[blank].drifted is None
        js = {r.feature: r for r in drift.js_drift(spark, root).collect()}
        assert js[blank].distance is None and js["age"].distance is not None
