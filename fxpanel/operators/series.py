"""Per-series window steps: next-move label, lags and the series order.

A series is the rows sharing ``(currency, country)`` text exactly.  All
per-series columns of one feature table are computed over one shared window,
so Spark plans a single hash exchange by series, one sort and one window.
A series is bounded by the calendar (one row per business day), so the
window never holds more than a few thousand rows per series.

Rows whose currency or country is null belong to no series: their label is
0 and their lags are null.  They bypass the window altogether (a second,
filtered read of the same input), so any number of them -- copies included --
never gathers in one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.functions.columns import positive_direction
from fxpanel.spec import KEYS

# Tie-break order of a series day: return, volatility, then the other measures.
RESEARCH_TIE_ORDER = (
    "pct_change_1d",
    "rolling_7d_vol",
    "pct_change_7d",
    "pct_change_30d",
    "rolling_30d_avg",
    "exchange_rate",
)
PIPELINE_TIE_ORDER = ("pct1", "rolling7", "pct7", "pct30", "rolling30", "exchange_rate")


def order_columns(df: DataFrame, time_col: str, ties: tuple[str, ...], remaining: bool = False) -> list[str]:
    """Order of rows inside a series: the time column, then the tie columns
    that exist, then (if asked) every other column in column order."""
    cols = [time_col] + [c for c in ties if c in df.columns and c != time_col]
    if remaining:
        cols += [c for c in df.columns if c not in cols and c not in KEYS]
    return cols


def ascending(cols: list[str]) -> list[Column]:
    """Ascending, nulls last; Spark already puts NaN after every number."""
    return [F.col(c).asc_nulls_last() for c in cols]


def has_series(keys: tuple[str, ...] = KEYS) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def series_window(order: list[str], keys: tuple[str, ...] = KEYS):
    """Window over each series in the given order."""
    return Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*ascending(order))


def label_and_lags(
    df: DataFrame,
    order: list[str],
    label_source: str | None,
    lagged: dict[str, dict[int, str]],
    label: str = "target",
    keys: tuple[str, ...] = KEYS,
) -> DataFrame:
    """Add the next-move label (1 when the next row's value is > 0, else 0;
    the last row of a series gets 0) and the requested lags, all over one
    window.  ``lagged`` maps a source column to ``{offset: output name}``."""
    w = series_window(order, keys)
    in_series = df.where(has_series(keys))
    no_series = df.where(~has_series(keys))
    windowed, constant = {}, {}
    if label_source is not None:
        nxt = F.lead(F.col(label_source), 1).over(w)
        windowed[label] = positive_direction(nxt)
        constant[label] = F.lit(0).cast("int")
    for source, outputs in lagged.items():
        types = dict(df.dtypes)
        for k, name in outputs.items():
            windowed[name] = F.lag(F.col(source), k).over(w)
            constant[name] = F.lit(None).cast(types[source])
    return in_series.withColumns(windowed).unionByName(no_series.withColumns(constant))


def last_rows_per_series(df: DataFrame, order: list[str], k: int = 14, rank: str = "rank_from_end") -> DataFrame:
    """The last ``k`` rows of each series in ``order``.  A rank filter over a
    window lets Spark keep only k rows per series in each task before the
    shuffle, so the exchange carries at most k rows per series per task."""
    desc = [F.col(c).desc_nulls_first() for c in order]
    w = Window.partitionBy("currency", "country").orderBy(*desc)
    return df.where(has_series()).withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)
