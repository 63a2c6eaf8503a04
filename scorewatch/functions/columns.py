"""Scalar Column expressions. All run inside the JVM and keep whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scorewatch.spec import DECISION_THRESHOLD, HIGH_RISK, MEDIUM_RISK

_INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c) -> Column:
    """Null, NaN or +-infinity."""
    x = col(c)
    return x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(_INF))


def is_finite(c) -> Column:
    x = col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(_INF))


def is_null_or_nan(c) -> Column:
    x = col(c)
    return x.isNull() | F.isnan(x)


def is_infinite(c) -> Column:
    x = col(c)
    return x.isNotNull() & (F.abs(x) == F.lit(_INF))


def finite_or_null(c) -> Column:
    """The value when finite, else null."""
    x = col(c)
    return F.when(is_finite(x), x.cast("double"))


def round_half_up(c, digits: int) -> Column:
    """Half-up rounding of a double (Spark's ``round`` is half-up)."""
    return F.round(col(c), digits)


def risk_band(prob, high: float = HIGH_RISK, medium: float = MEDIUM_RISK) -> Column:
    """HIGH, MEDIUM or LOW from the unrounded score; null for a null or NaN score."""
    p = col(prob)
    return (F.when(is_null_or_nan(p), F.lit(None).cast("string"))
            .when(p >= high, "HIGH").when(p >= medium, "MEDIUM").otherwise("LOW"))


def hard_prediction(prob, threshold: float = DECISION_THRESHOLD) -> Column:
    """1 if prob >= threshold, 0 below it, null for a null or NaN score."""
    p = col(prob)
    return F.when(is_null_or_nan(p), F.lit(None).cast("int")).otherwise((p >= threshold).cast("int"))


def clip(c, lower: float | None, upper: float | None) -> Column:
    """Clamp to [lower, upper]; null stays null and NaN stays NaN."""
    x = col(c)
    out = x
    if upper is not None:
        out = F.when(x > upper, F.lit(float(upper))).otherwise(out)
    if lower is not None:
        out = F.when(x < lower, F.lit(float(lower))).otherwise(out)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(out)


def utc_micros(ts) -> Column:
    return F.unix_micros(col(ts))


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to the UTC hour."""
    micros = F.floor(F.unix_micros(col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000)
    return F.timestamp_micros(micros.cast("long"))


def utc_week_start(ts) -> Column:
    """Monday of the UTC calendar week (1970-01-01 was a Thursday)."""
    day = F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("long")
    return F.date_from_unix_date((day - F.pmod(day + F.lit(3), F.lit(7))).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_day(ts), "month")


def day_start(day) -> Column:
    """00:00 UTC of a date, as a timestamp."""
    return F.timestamp_micros((F.unix_date(col(day)).cast("long") * F.lit(86_400_000_000)))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return (diff / F.lit(1_000_000)).cast("long")


def safe_div(num, den) -> Column:
    """num/den as double, null when den is 0 or null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def normalized_version(c) -> Column:
    return F.lower(F.trim(col(c)))
