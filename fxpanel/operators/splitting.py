"""Chronological train/test splits.

* Per series: the first ``floor(f * n)`` rows of each series train.  One
  window over the series (bounded by the calendar) gives count and rank.
* Global: the first ``floor(f * n)`` rows of the whole table in date order
  train.  Rows are counted per day (a table bounded by the calendar), a
  running total finds the one day that holds the cut, and only that day's
  rows are ranked -- with distributed range-partitioned positions, never a
  single-partition window over the table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.operators.ordering import global_positions
from fxpanel.operators.series import ascending, order_columns
from fxpanel.spec import KEYS, SPLIT, TRAIN_FRACTION


def train_count(n: int, fraction: float = TRAIN_FRACTION) -> int:
    """``floor(fraction * n)`` in double arithmetic (so 0.8 * 3 gives 2)."""
    return int(math.floor(float(fraction) * float(n)))


def split_per_series(
    df: DataFrame, order: list[str], fraction: float = TRAIN_FRACTION, keys: tuple[str, ...] = KEYS
) -> DataFrame:
    """Add ``split`` = 'train' for the first ``floor(fraction * n)`` rows of each
    series in ``order``, else 'test'."""
    w = Window.partitionBy(*keys).orderBy(*ascending(order))
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    rank = F.row_number().over(w)
    cut = F.floor(F.lit(float(fraction)) * n)
    return df.withColumn(SPLIT, F.when(rank <= cut, F.lit("train")).otherwise(F.lit("test")))


def global_split_order(df: DataFrame) -> list[str]:
    """Date, then country and currency, then the measures, then the rest."""
    first = ["date", "country", "currency", "pct1", "rolling7", "pct7", "pct30", "rolling30", "exchange_rate"]
    cols = [c for c in first if c in df.columns]
    return cols + [c for c in df.columns if c not in cols]


def split_global(df: DataFrame, fraction: float = TRAIN_FRACTION, time_col: str = "date") -> DataFrame:
    """Add ``split``: the first ``floor(fraction * n)`` rows of the table in
    global order train, the rest test.  ``df`` is read several times; pass a
    persisted or checkpointed table."""
    n = df.count()
    cut = train_count(n, fraction)
    per_day = df.groupBy(time_col).agg(F.count(F.lit(1)).alias("_n"))
    running = per_day.select(
        time_col,
        "_n",
        F.sum("_n").over(Window.orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)).alias("_through"),
    )
    boundary = running.where((F.col("_through") - F.col("_n") < F.lit(cut)) & (F.col("_through") >= F.lit(cut))).first()
    if cut == 0 or boundary is None:
        return df.withColumn(SPLIT, F.lit("test"))
    day = boundary[time_col]
    before = int(boundary["_through"] - boundary["_n"])
    others = df.where(F.col(time_col) != F.lit(day)).withColumn(
        SPLIT, F.when(F.col(time_col) < F.lit(day), F.lit("train")).otherwise(F.lit("test"))
    )
    on_day = df.where(F.col(time_col) == F.lit(day))
    ranked = global_positions(on_day, ascending(global_split_order(df)), "_pos")
    on_day = ranked.withColumn(
        SPLIT, F.when(F.col("_pos") <= F.lit(cut - before), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_pos")
    return others.unionByName(on_day)


def research_split_order(df: DataFrame) -> list[str]:
    """Text order of the research preset, then every remaining column."""
    from fxpanel.operators.series import RESEARCH_TIE_ORDER

    return order_columns(df, "date", RESEARCH_TIE_ORDER, remaining=True)
