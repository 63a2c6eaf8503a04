"""Every monitoring job by name, for the command line."""

from __future__ import annotations

from scorewatch.plans import (classification, drift, model, monitors, performance, quality, records, replay, shifts,
                              status, timeline, univariate, watch)
from scorewatch.streaming import log_streams, scoring

JOBS = {
    "chunk_by_size": performance.chunk_by_size,
    "chunk_thresholds": performance.chunk_thresholds,
    "calibrate_scores": performance.calibrate_scores,
    "estimated_auc": performance.estimated_auc,
    "performance_summary": performance.performance_summary,
    "estimate_backtest": performance.estimate_backtest,
    "chunk_ks": univariate.chunk_ks,
    "chunk_js": univariate.chunk_js,
    "drift_onset": univariate.drift_onset,
    "reconstruction_drift": univariate.reconstruction_drift,
    "chunk_missing_rate": univariate.chunk_missing_rate,
    "chunk_summary_stats": univariate.chunk_summary_stats,
    "chunk_realized_auc": performance.chunk_realized_auc,
    "stream_weekly_score_counts": log_streams.stream_weekly_score_counts,
    "daily_quality_check": quality.daily_quality_check,
    "confusion_matrix": classification.confusion_matrix,
    "classification_metrics": classification.classification_metrics,
    "class_report": classification.class_report,
    "roc_curve": classification.roc_curve,
    "pr_curve": classification.pr_curve,
    "class_separation": classification.class_separation,
    "quality_by_feature": classification.quality_by_feature,
    "monthly_performance_audit": classification.monthly_performance_audit,
    "calibration_report": performance.calibration_report,
    "approx_ks_drift": drift.approx_ks_drift,
    "drift_test_selection": drift.drift_test_selection,
    "ks_drift": drift.ks_drift,
    "chi2_drift": drift.chi2_drift,
    "z_test_drift": drift.z_test_drift,
    "wasserstein_drift": drift.wasserstein_drift,
    "js_drift": drift.js_drift,
    "drift_table": drift.drift_table,
    "dataset_drift": drift.dataset_drift,
    "column_drift": drift.column_drift,
    "top_feature_drift": model.top_feature_drift,
    "credit_model_training": model.credit_model_training,
    "application_scoring_stream": scoring.application_scoring_stream,
    "prediction_log_ingest": log_streams.prediction_log_ingest,
    "drift_check": drift.drift_check,
    "performance_estimate": performance.performance_estimate,
    "extended_monitoring": status.extended_monitoring,
    "label_merge_upsert": classification.label_merge_upsert,
    "monthly_backtest": performance.monthly_backtest,
    "daily_drift": drift.daily_drift,
    "weekly_estimated_auc": performance.weekly_estimated_auc,
    "stratified_split": model.stratified_split,
    "standard_scale": model.standard_scale,
    "balanced_weights": model.balanced_weights,
    "train_logistic": model.train_logistic,
    "score_applications": records.score_applications,
    "build_reference": model.build_reference,
    "roc_auc": classification.roc_auc,
    "model_metadata": model.model_metadata,
    "score_summary": quality.score_summary,
    "feature_importance": model.feature_importance,
    "prediction_drift": drift.prediction_drift,
    "feature_histograms": quality.feature_histograms,
    "numeric_profile": quality.numeric_profile,
    "categorical_profile": quality.categorical_profile,
    "dataset_profile": quality.dataset_profile,
    "missing_values": quality.missing_values,
    "range_violations": quality.range_violations,
    "correlation_shift": quality.correlation_shift,
    "reference_profile_build": quality.reference_profile_build,
    "approx_numeric_profile": quality.approx_numeric_profile,
    "validate_applications": records.validate_applications,
    "risk_band": model.risk_band_rows,
    "threshold_prediction": model.threshold_prediction,
    "clip_features": model.clip_features,
    "rule_label": model.rule_label,
    "monitor_frame": model.monitor_frame,
    "reference_export": model.reference_export,
    "summary_json_roundtrip": drift.summary_json_roundtrip,
    "prediction_log_append": scoring.prediction_log_append,
    "model_registry_lookup": model.model_registry_lookup,
    "hourly_feature_stats": log_streams.hourly_feature_stats,
    "late_label_join": classification.late_label_join,
    "alert_events": status.alert_events,
    "monitor_status": status.monitor_status,
    "stream_daily_bin_counts": log_streams.stream_daily_bin_counts,
    "late_arrival_report": quality.late_arrival_report,
    "rejection_report": records.rejection_report,
    "daily_band_mix": quality.daily_band_mix,
    "drift_by_partner": drift.drift_by_partner,
    "partner_quality_report": classification.partner_quality_report,
    "drift_by_model_version": drift.drift_by_model_version,
    "drift_check_period": drift.drift_check_period,
    "chunk_pca_components": univariate.chunk_pca_components,
    "calibration_choice": performance.calibration_choice,
    "score_replay_audit": replay.score_replay_audit,
    "model_version_backtest": replay.model_version_backtest,
    "high_risk_shift": replay.high_risk_shift,
    "retrain_after_drift": replay.retrain_after_drift,
    "configured_drift_monitor": watch.configured_drift_monitor,
    "weekly_estimated_auc_stream": log_streams.weekly_estimated_auc_stream,
    "daily_application_monitor": monitors.daily_application_monitor,
    "rolling_drift": monitors.rolling_drift,
    "monitoring_timeline": timeline.monitoring_timeline,
    "performance_drop_test": shifts.performance_drop_test,
    "concept_drift": shifts.concept_drift,
    "missed_default_estimate": shifts.missed_default_estimate,
    "domain_classifier_drift": shifts.domain_classifier_drift,
    "score_shift_by_feature": shifts.score_shift_by_feature,
}
