"""Distributed operators: ordered running sums, two-sample tests, AUC, chunks, calibration,
quality profiles, classification reports, multivariate drift, the model and request records."""
