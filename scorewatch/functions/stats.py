"""Tail probabilities of test statistics, as Column expressions.

Spark SQL has no error or incomplete gamma function. They are written here with
``aggregate`` over fixed-length sequences (series, continued fraction), so they run in
the JVM; they are applied to aggregated rows (one per feature and group). The NumPy
versions below are the same algorithms, used to cross-check the Column versions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def ks_p_value(statistic, n, m) -> Column:
    """Asymptotic two-sample KS p-value (Smirnov): 2*sum_{j=1..100} (-1)^(j-1) exp(-2 j^2 lambda^2),
    clamped to [0, 1], and 1 when lambda < 0.2. Null when either sample is empty."""
    d = F.col(statistic) if isinstance(statistic, str) else statistic
    n_ = (F.col(n) if isinstance(n, str) else n).cast("double")
    m_ = (F.col(m) if isinstance(m, str) else m).cast("double")
    p = kolmogorov_tail(d * F.sqrt(F.try_divide(n_ * m_, n_ + m_)))
    return F.when(d.isNotNull() & (n_ > 0) & (m_ > 0), p)


def kolmogorov_tail(lam: Column) -> Column:
    """P(K > lambda) of the Kolmogorov distribution, as the first 100 terms of its series."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)), F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, F.lit(1.0)).otherwise(F.lit(-1.0))
        * F.exp(F.lit(-2.0) * j * j * lam * lam))
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


# Lanczos approximation of the gamma function, g = 7, nine coefficients.
LANCZOS_G = 7.0
LANCZOS_COEFFICIENTS = (
    0.99999999999980993, 676.5203681218851, -1259.1392167224028, 771.32342877765313,
    -176.61502916214059, 12.507343278686905, -0.13857109526572012, 9.9843695780195716e-6,
    1.5056327351493116e-7,
)
SERIES_TERMS = 2000
FRACTION_TERMS = 300
TINY = 1e-300


def log_gamma(a: Column) -> Column:
    """ln Gamma(a) for a >= 0.5 (Lanczos)."""
    x = a - 1.0
    series = F.lit(LANCZOS_COEFFICIENTS[0])
    for i, c in enumerate(LANCZOS_COEFFICIENTS[1:], start=1):
        series = series + F.lit(c) / (x + F.lit(float(i)))
    t = x + F.lit(LANCZOS_G + 0.5)
    return F.lit(0.5 * math.log(2 * math.pi)) + (x + 0.5) * F.log(t) - t + F.log(series)


def upper_gamma_q(a: Column, x: Column) -> Column:
    """Regularized upper incomplete gamma Q(a, x): series below a + 1, continued fraction above."""
    front = F.exp(-x + a * F.log(x) - log_gamma(a))
    # Below a + 1 the term ratio x / (a + n) is under 1/2 once n >= 2x, so 2x + 60 terms
    # bound the remainder far below double precision.
    n_terms = F.least(F.lit(SERIES_TERMS), F.greatest(F.lit(60), F.ceil(2 * x + 60))).cast("int")
    series = F.aggregate(
        F.sequence(F.lit(1), n_terms),
        F.struct((F.lit(1.0) / a).alias("term"), (F.lit(1.0) / a).alias("total")),
        lambda acc, n: F.struct((acc["term"] * x / (a + n)).alias("term"),
                                (acc["total"] + acc["term"] * x / (a + n)).alias("total")),
        lambda acc: acc["total"])
    q_series = F.greatest(F.lit(0.0), F.lit(1.0) - front * series)
    b0 = x + 1.0 - a

    def cf_step(acc, i):
        an = -i * (i - a)
        b = acc["b"] + 2.0
        d = an * acc["d"] + b
        d = F.when(F.abs(d) < TINY, F.lit(TINY)).otherwise(d)
        c = b + an / acc["c"]
        c = F.when(F.abs(c) < TINY, F.lit(TINY)).otherwise(c)
        d = F.lit(1.0) / d
        return F.struct(b.alias("b"), c.alias("c"), d.alias("d"), (acc["h"] * d * c).alias("h"))

    start = F.struct(b0.alias("b"), F.lit(1.0 / TINY).alias("c"), (F.lit(1.0) / b0).alias("d"),
                     (F.lit(1.0) / b0).alias("h"))
    fraction = F.aggregate(F.sequence(F.lit(1), F.lit(FRACTION_TERMS)), start, cf_step, lambda acc: acc["h"])
    q_fraction = F.least(F.lit(1.0), front * fraction)
    return (F.when(a.isNull() | x.isNull(), F.lit(None).cast("double"))
            .when(x <= 0, F.lit(1.0))
            .when(x < a + 1.0, q_series)
            .otherwise(q_fraction))


def chi2_sf(stat: Column, dof: Column) -> Column:
    """Upper tail of the chi-squared distribution with ``dof`` degrees of freedom."""
    return F.when(dof.isNull() | (dof <= 0), F.lit(None).cast("double")).otherwise(
        upper_gamma_q(dof.cast("double") / 2.0, stat.cast("double") / 2.0))


def normal_two_sided_p(z: Column) -> Column:
    """Two-sided standard normal p-value: P(|Z| >= |z|) = Q(1/2, z^2/2)."""
    zz = z.cast("double")
    return F.when(zz.isNull() | F.isnan(zz), F.lit(None).cast("double")).otherwise(
        upper_gamma_q(F.lit(0.5), zz * zz / 2.0))


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a), by series or continued fraction."""
    if x <= 0.0:
        return 1.0
    if math.isinf(x):
        return 0.0
    log_front = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - math.exp(log_front) * total)
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(log_front) * h)


def chi2_sf_values(stat: pd.Series, dof: pd.Series) -> pd.Series:
    out = []
    for s, k in zip(stat, dof):
        if s is None or k is None or pd.isna(s) or pd.isna(k) or k <= 0:
            out.append(None)
        else:
            out.append(_upper_gamma_regularized(float(k) / 2.0, float(s) / 2.0))
    return pd.Series(out, dtype="float64")


def normal_two_sided_values(z: pd.Series) -> pd.Series:
    arr = z.astype("float64").to_numpy()
    res = np.array([math.erfc(abs(v) / math.sqrt(2.0)) if not np.isnan(v) else np.nan for v in arr])
    return pd.Series(res, dtype="float64")
