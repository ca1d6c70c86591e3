"""Repair of a raw panel: one spelling per name, one row per series and day, and
returns and rolling columns recomputed from the exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.functions.columns import calendar_day, is_bad_date_text

_FOLDED = ("_currency", "_country")


def trimmed(name: str | Column) -> Column:
    """The name without white space around it."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def folded(name: str | Column) -> Column:
    """The form that all spellings of a name share."""
    return F.lower(trimmed(name))


def is_usable_rate(rate: str = "exchange_rate") -> Column:
    """True for a finite rate above 0."""
    return F.col(rate).isNotNull() & ~F.isnan(rate) & (F.col(rate) > 0) & (F.col(rate) < float("inf"))


def rejection(rate: str = "exchange_rate") -> Column:
    """Why a row cannot be used, reasons separated by commas; '' if it can."""
    return F.concat_ws(
        ",",
        F.when(F.col("currency").isNull(), "no currency"),
        F.when(F.col("country").isNull(), "no country"),
        F.when(F.col("date").isNull() | is_bad_date_text("date"), "bad date"),
        F.when(~is_usable_rate(rate), "bad rate"),
    )


def rows_set_aside(panel: DataFrame) -> DataFrame:
    """The rows that :func:`repair_panel` leaves out, with their ``reason``."""
    return panel.withColumn("reason", rejection()).where(F.col("reason") != "")


def _usual_spelling(rows: DataFrame, name: str) -> DataFrame:
    """The spelling of ``name`` on most days of each series; ties go to the
    first by code point."""
    days = rows.groupBy(*_FOLDED, name).agg(F.count_distinct("date").alias("_days"))
    return days.groupBy(*_FOLDED).agg(F.min(F.struct(-F.col("_days"), F.col(name).alias("_name"))).alias("_best")).select(
        *_FOLDED, F.col("_best._name").alias(name)
    )


def changes_and_averages(rates: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Returns over 1, 7 and 30 rows, the deviation of the last 7 one-day returns
    and the mean of the last 30 rates, null where too few rows exist.  One window
    over each series, which holds one row per day."""
    by_day = Window.partitionBy(*keys).orderBy("date")

    def change(rows: int) -> Column:
        return 100 * (F.col("exchange_rate") / F.lag("exchange_rate", rows).over(by_day) - 1)

    def of_last(rows: int, source: str, value: Column) -> Column:
        last = by_day.rowsBetween(1 - rows, 0)
        return F.when(F.count(source).over(last) == rows, value.over(last))

    return rates.withColumns({f"pct_change_{rows}d": change(rows) for rows in (1, 7, 30)}).withColumns({
        "rolling_7d_vol": of_last(7, "pct_change_1d", F.stddev_samp("pct_change_1d")),
        "rolling_30d_avg": of_last(30, "exchange_rate", F.avg("exchange_rate")),
    })


def repair_panel(panel: DataFrame, with_series: bool = False) -> DataFrame:
    """One row per series and calendar day of the usable rows.  Names that agree
    but for case and outer white space are one series, shown in its usual
    spelling; a day's rate is the mean of its distinct rates.  ``with_series`` adds
    the shared form of the names, ``_currency`` and ``_country``, by which the
    result is partitioned: steps on whole series then need no further shuffle."""
    rows = panel.where(rejection() == "").select(
        folded("currency").alias("_currency"), folded("country").alias("_country"), trimmed("currency").alias("currency"),
        trimmed("country").alias("country"), calendar_day("date").alias("date"), "exchange_rate",
    )
    rates = rows.groupBy(*_FOLDED, "date").agg(F.expr("avg(DISTINCT exchange_rate)").alias("exchange_rate"))
    named = changes_and_averages(rates, _FOLDED)
    for name in ("currency", "country"):
        # Every series has a spelling; as a left join, Spark leaves it out where the name is not asked for.
        named = named.join(_usual_spelling(rows, name), list(_FOLDED), "left")
    return named.select(
        "date", "currency", "country", "exchange_rate", "pct_change_1d", "pct_change_7d", "pct_change_30d",
        "rolling_7d_vol", "rolling_30d_avg", *(_FOLDED if with_series else ()),
    )
