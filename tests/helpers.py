import datetime
import math

import numpy as np
import pandas as pd

from scorewatch.spec import FEATURES

FEATURE_LIST = list(FEATURES)


def _clean(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, (datetime.date, pd.Timestamp)):
        return str(pd.Timestamp(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), round(x, 6) if isinstance(x, float) else (x if x is not None else 0))
                 for x in row)


def normalized(df: pd.DataFrame) -> list[tuple]:
    """Rows with NaN, None and NA made equal and dates as text, sorted."""
    rows = [tuple(_clean(v) for v in rec) for rec in df.itertuples(index=False)]
    return sorted(rows, key=_sort_key)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9) -> None:
    a, b = normalized(got), normalized(want)
    assert len(a) == len(b)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(float(x) - float(y)) <= tol * max(1.0, abs(float(y))), (ra, rb)
            else:
                assert x == y, (ra, rb)


def finite(frame, columns):
    return np.isfinite(frame[columns].astype(float)).all(axis=1)


def scores(rows, model):
    x = rows[FEATURE_LIST].astype(float).to_numpy()
    z = (x - np.array(model["means"])) / np.array(model["scales"])
    return 1 / (1 + np.exp(-(model["intercept"] + z @ np.array(model["coefficients"]))))


def auc(label, score):
    positives = label.sum()
    ranks = pd.Series(score).rank().to_numpy()
    negatives = len(label) - positives
    if not positives or not negatives:
        return None
    return (ranks[label == 1].sum() - positives * (positives + 1) / 2) / (positives * negatives)
