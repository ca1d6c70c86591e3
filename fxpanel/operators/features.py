"""Feature tables of the two presets.

Both follow the same order of steps, and that order matters: quiet days are
removed *before* labels and lags are made, so offsets count surviving rows,
and the final completeness filter runs last, so labels and lags may refer to
rows that it drops.

* research preset: date stays text; lags of the one-day return; momenta,
  trend strength and volatility ratio.
* pipeline preset: date becomes a calendar day; short column names; lags of
  the 1-, 7- and 30-day returns; momenta only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from fxpanel.functions.columns import difference, safe_ratio
from fxpanel.operators.cleaning import (
    alias_volatility,
    drop_incomplete_rows,
    drop_missing_return,
    parse_dates,
    rename_columns,
    volatility_filter,
    volatility_threshold,
)
from fxpanel.operators.series import (
    PIPELINE_TIE_ORDER,
    RESEARCH_TIE_ORDER,
    label_and_lags,
    order_columns,
)
from fxpanel.spec import LAGS, PIPELINE_LAGGED, PIPELINE_RENAMES


@dataclass(frozen=True)
class Volatile:
    """Volatile rows together with the threshold that selected them."""

    rows: DataFrame
    threshold: float | None
    n_values: int


def volatile_rows(panel: DataFrame, threshold: float | None = None, compute: bool = True) -> Volatile:
    """Drop missing returns, add the volatility aliases and keep volatile days.

    When ``threshold`` is None and ``compute`` is set, the threshold is the
    exact 0.4 quantile over all cleaned rows; otherwise the given (stored)
    threshold is used."""
    cleaned = alias_volatility(drop_missing_return(panel))
    n = -1
    if threshold is None and compute:
        q = volatility_threshold(cleaned)
        threshold, n = q.value, q.n
    return Volatile(volatility_filter(cleaned, threshold), threshold, n)


def momentum_columns(df: DataFrame, short: bool) -> DataFrame:
    if short:
        return df.withColumns({"mom7": difference("pct7", "pct1"), "mom30": difference("pct30", "pct7")})
    return df.withColumns(
        {
            "momentum_7_1": difference("pct_change_7d", "pct_change_1d"),
            "momentum_30_7": difference("pct_change_30d", "pct_change_7d"),
        }
    )


def ratio_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "trend_strength": safe_ratio("pct_change_7d", "vol_7d"),
            "vol_ratio": safe_ratio("vol_7d", "vol_30d"),
        }
    )


def research_labels_and_lags(volatile: DataFrame) -> DataFrame:
    """Label and ``lag_k`` of the one-day return, in text order of the date."""
    order = order_columns(volatile, "date", RESEARCH_TIE_ORDER)
    return label_and_lags(
        volatile, order, "pct_change_1d", {"pct_change_1d": {k: f"lag_{k}" for k in LAGS}}
    )


def research_features(volatile: DataFrame) -> DataFrame:
    """Research feature table from volatile rows (date as text)."""
    out = research_labels_and_lags(volatile)
    out = momentum_columns(out, short=False)
    out = ratio_columns(out)
    return drop_incomplete_rows(out)


def pipeline_lagged(df: DataFrame, with_label: bool = True) -> DataFrame:
    """Label and the 21 pipeline lags over renamed rows with a DATE column."""
    order = order_columns(df, "date", PIPELINE_TIE_ORDER)
    lagged = {c: {k: f"{c}_lag_{k}" for k in LAGS} for c in PIPELINE_LAGGED}
    return label_and_lags(df, order, "pct1" if with_label else None, lagged)


def pipeline_features_from_volatile(volatile: DataFrame, with_label: bool = True) -> DataFrame:
    """Pipeline feature table from volatile rows whose date is already a day."""
    out = rename_columns(volatile, PIPELINE_RENAMES)
    out = pipeline_lagged(out, with_label)
    out = momentum_columns(out, short=True)
    return drop_incomplete_rows(out)


def pipeline_features(panel: DataFrame, threshold: float | None = None) -> tuple[DataFrame, float | None]:
    """The pipeline feature table of a raw panel and its volatility threshold."""
    dated = parse_dates(panel)
    vol = volatile_rows(dated, threshold)
    return pipeline_features_from_volatile(vol.rows), vol.threshold


def research_feature_table(panel: DataFrame, threshold: float | None = None) -> tuple[DataFrame, float | None]:
    vol = volatile_rows(panel, threshold)
    return research_features(vol.rows), vol.threshold


def timestamps(features: DataFrame) -> DataFrame:
    """Series key and date of every feature row, repeats kept."""
    return features.select("currency", "country", "date")


def feature_names_except(df: DataFrame, excluded=("target", "date", "split")) -> list[str]:
    """Pipeline model inputs: every column but the label, the date and
    helper columns, in column order."""
    return [c for c in df.columns if c not in excluded and not c.startswith("_")]
