"""Per-country row counts and the minimum-history filter.

Counts are a grouped aggregate (partial counts per task, then one small
shuffle), and the filter is a left-semi join against the qualifying
countries.  The count table has one row per country; adaptive execution
broadcasts it when its measured size is small and keeps a shuffle join
otherwise, so nothing unbounded is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.spec import COUNTRY, MIN_HISTORY


def country_counts(df: DataFrame, key: str = COUNTRY) -> DataFrame:
    """Rows per country (all its currencies pooled), largest first."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(key).asc())
    )


def min_history_filter(df: DataFrame, k: int = MIN_HISTORY, key: str = COUNTRY) -> DataFrame:
    """Keep rows of countries with at least ``k`` rows; others go whole."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    keep = counts.where(F.col("_n") >= F.lit(int(k))).select(key)
    return df.join(keep, key, "left_semi").select(*df.columns)
