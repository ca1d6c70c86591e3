"""Column expressions.  All of them are built-in Spark functions, so they stay
inside whole-stage code generation; none is a Python UDF.

Floating-point care: Spark orders NaN above every number and treats
``NaN > 0`` as true, and with ANSI mode a division by zero raises.  The
helpers here make "missing" mean null-or-NaN and make divisions total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fxpanel.spec import CONFIDENCE_HIGH, CONFIDENCE_LOW, DECISION_THRESHOLD, RATIO_EPSILON

# Date text accepted by the panel: ISO day, optionally with a midnight time.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True for null and for NaN."""
    c = col(c)
    return c.isNull() | F.isnan(c)


def is_present(c: str | Column) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    return F.nanvl(col(c), F.lit(None).cast("double"))


def calendar_day(text: str | Column) -> Column:
    """Parse panel date text to a DATE.  Text that is not ``YYYY-MM-DD``
    (optionally followed by `` 00:00:00``) or not a real day fails the job
    with an error naming the value."""
    t = col(text)
    parsed = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    ok = t.rlike(DATE_TEXT_PATTERN) & parsed.isNotNull()
    return F.when(t.isNull(), F.lit(None).cast("date")).when(ok, parsed).otherwise(
        F.raise_error(F.concat(F.lit("unreadable panel date: '"), t, F.lit("'"))).cast("date")
    )


def is_bad_date_text(text: str | Column) -> Column:
    """True for non-null date text that ``calendar_day`` would reject."""
    t = col(text)
    parsed = F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")
    return t.isNotNull() & ~(t.rlike(DATE_TEXT_PATTERN) & parsed.isNotNull())


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a TIMESTAMP in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / F.lit(86400)).cast("int"))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``a / (b + 1e-8)``; null when either side is null or the guarded
    denominator is exactly zero, IEEE rules otherwise."""
    return F.try_divide(col(numerator), col(denominator) + F.lit(RATIO_EPSILON))


def difference(a: str | Column, b: str | Column) -> Column:
    return col(a) - col(b)


def threshold_prediction(probability: str | Column, threshold: float = DECISION_THRESHOLD) -> Column:
    """Class 1 exactly when the probability is strictly above the threshold."""
    return F.when(col(probability) > F.lit(threshold), F.lit(1)).when(
        col(probability).isNotNull(), F.lit(0)
    ).cast("int")


def is_confident(
    probability: str | Column, low: float = CONFIDENCE_LOW, high: float = CONFIDENCE_HIGH
) -> Column:
    p = col(probability)
    return (p > F.lit(high)) | (p < F.lit(low))


def positive_direction(value: str | Column) -> Column:
    """1 when the value is strictly positive, else 0 (null counts as not up)."""
    return F.when(col(value) > F.lit(0), F.lit(1)).otherwise(F.lit(0)).cast("int")
