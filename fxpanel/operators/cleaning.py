"""Row filters and column steps that prepare the panel for feature building.

Each function maps a DataFrame to a DataFrame and keeps every column it does
not name, so the steps compose with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.functions.columns import calendar_day, is_missing, is_present
from fxpanel.operators.quantile import Quantile, exact_quantile
from fxpanel.spec import VOLATILITY_QUANTILE


def drop_missing_return(df: DataFrame, column: str = "pct_change_1d") -> DataFrame:
    """Drop rows whose one-day return is null or NaN; infinity is a value."""
    return df.where(is_present(column))


def alias_volatility(
    df: DataFrame, vol7: str = "rolling_7d_vol", avg30: str = "rolling_30d_avg"
) -> DataFrame:
    """``vol_7d`` copies the 7-day volatility and ``vol_30d`` the 30-row
    average rate (a level, kept under that name on purpose)."""
    return df.withColumns({"vol_7d": F.col(vol7), "vol_30d": F.col(avg30)})


def volatility_threshold(df: DataFrame, column: str = "rolling_7d_vol", q: float = VOLATILITY_QUANTILE) -> Quantile:
    """Exact panel-wide quantile of the volatility column (null and NaN skipped)."""
    return exact_quantile(df, column, q)


def volatility_filter(df: DataFrame, threshold: float | None, column: str = "vol_7d") -> DataFrame:
    """Keep rows whose volatility is strictly above the threshold.  Null and
    NaN volatility never pass, and a null threshold keeps nothing."""
    if threshold is None:
        return df.where(F.lit(False))
    return df.where((F.col(column) > F.lit(float(threshold))) & ~F.isnan(column))


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename all at once (never chained); absent source names are ignored."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def parse_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Replace date text by its calendar day; unreadable text fails the job."""
    return df.withColumn(column, calendar_day(column))


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with null in any column or NaN in any floating column.
    Infinity is kept."""
    cols = subset or df.columns
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        if types[c] in ("double", "float"):
            cond = cond & ~is_missing(c)
        else:
            cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def stored_threshold_run(model_runs: DataFrame, preset: str = "pipeline") -> DataFrame:
    """The registry row whose stored threshold applies: the latest trained
    run of the preset that has a threshold.  At most one row."""
    candidates = model_runs.where(
        (F.col("preset") == F.lit(preset)) & is_present("vol_threshold")
    )
    return (
        candidates.orderBy(F.col("trained_at").desc(), F.col("run_id").desc())
        .limit(1)
        .select("run_id", "vol_threshold")
    )


def filter_by_stored_threshold(df: DataFrame, model_runs: DataFrame, preset: str = "pipeline",
                               column: str = "vol_7d") -> DataFrame:
    """Keep rows above the threshold stored with the applicable run, tagged
    with that run's id.  Only the run's two scalars reach the driver; with no
    applicable run the result is empty."""
    row = stored_threshold_run(model_runs, preset).first()
    if row is None:
        kept = df.where(F.lit(False))
        return kept.select(F.lit(None).cast("bigint").alias("run_id"), *df.columns)
    kept = volatility_filter(df, row["vol_threshold"], column)
    return kept.select(F.lit(row["run_id"]).cast("bigint").alias("run_id"), *df.columns)
