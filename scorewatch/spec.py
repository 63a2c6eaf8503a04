"""The credit model's features and the fixed monitoring parameters."""

from __future__ import annotations

# Features of the credit model, in model order.
FEATURES: tuple[str, ...] = ("age", "limit_bal", "pay_delay", "bill_amt", "pay_amt", "education")
# Features of integer type; the rest are doubles.
INT_FEATURES: tuple[str, ...] = ("age", "pay_delay", "education")
# Features treated as categories by drift tests and profiles.
CATEGORICAL_FEATURES: tuple[str, ...] = ("education",)
# Numeric features, in model order.
NUMERIC_FEATURES: tuple[str, ...] = tuple(f for f in FEATURES if f not in CATEGORICAL_FEATURES)
# Money features clamped by the clipping operator, with their bounds.
MONEY_BOUNDS: dict[str, tuple[float, float]] = {
    "limit_bal": (10000.0, 800000.0),
    "bill_amt": (0.0, 500000.0),
    "pay_amt": (0.0, 200000.0),
}

# Risk band cut-offs on the unrounded score.
HIGH_RISK = 0.70
MEDIUM_RISK = 0.40
# Hard-class threshold for classification reports.
DECISION_THRESHOLD = 0.40
# Rows per chunk of the chunked monitors.
CHUNK_SIZE = 200
# Minimum test ROC-AUC before a trained model may be published.
AUC_GATE = 0.80
# Reference size up to which p-value tests are used instead of distances.
SMALL_REFERENCE = 1000
# Distinct values at or below which a numeric column is tested as categorical.
LOW_CARDINALITY = 5
# Thresholds of the drift tests: p-values drift below, distances at or above.
P_VALUE_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.10
# Share of drifted columns at which the whole data set counts as drifted.
DATASET_DRIFT_SHARE = 0.5
