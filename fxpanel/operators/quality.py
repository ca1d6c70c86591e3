"""Data-quality checks on the raw panel, run before it is used.

All checks are grouped aggregates with map-side combining.  Distinct rows
are found by grouping on every column, which in Spark treats NaN as equal to
NaN and null as equal to null -- the comparison the checks ask for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpanel.functions.columns import calendar_day, is_bad_date_text
from fxpanel.spec import MEASURES


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def _named_counts(pairs: list[tuple[str, Column]]) -> Column:
    return F.inline(F.array(*[F.struct(F.lit(name).alias("check"), c.cast("bigint").alias("n")) for name, c in pairs]))


def _distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once, with its multiplicity ``_mult``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_mult"))


def panel_validation(panel: DataFrame) -> DataFrame:
    """One row per named check with the number of rows (or keys) it finds."""
    measures = [m for m in MEASURES if m in panel.columns]
    row_checks = panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("currency").isNull()).alias("null_currency"),
        F.count_if(F.col("country").isNull()).alias("null_country"),
        F.count_if(F.col("pct_change_1d").isNull() | F.isnan("pct_change_1d")).alias("missing_return"),
        F.count_if(_any([F.isnan(m) for m in measures])).alias("nan_values"),
        F.count_if(_any([F.abs(F.col(m)) == F.lit(float("inf")) for m in measures])).alias("infinite_values"),
        F.count_if(is_bad_date_text("date")).alias("bad_date"),
        F.count_if(F.col("country") != F.regexp_replace("country", r"^\s+|\s+$", "")).alias("padded_country"),
    )
    simple = row_checks.select(
        _named_counts(
            [
                (name, F.col(name))
                for name in (
                    "rows",
                    "null_currency",
                    "null_country",
                    "missing_return",
                    "nan_values",
                    "infinite_values",
                    "bad_date",
                    "padded_country",
                )
            ]
        )
    )
    # One pass over the distinct rows serves both row-identity checks: per
    # series-day key, the distinct rows and all rows they stand for.
    distinct = _distinct_rows(panel)
    day = F.when(~is_bad_date_text("date"), calendar_day("date"))
    per_key = distinct.groupBy("currency", "country", day.alias("_day")).agg(
        F.count(F.lit(1)).alias("_distinct"), F.sum("_mult").alias("_rows")
    )
    keyed = F.col("currency").isNotNull() & F.col("country").isNotNull() & F.col("_day").isNotNull()
    identity = per_key.agg(
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.coalesce(F.sum("_distinct"), F.lit(0))).alias("repeated_rows"),
        F.count_if(keyed & (F.col("_distinct") >= 2)).alias("conflicting_keys"),
    ).select(_named_counts([("repeated_rows", F.col("repeated_rows")), ("conflicting_keys", F.col("conflicting_keys"))]))
    return simple.unionByName(identity)


def duplicate_panel_keys(panel: DataFrame) -> DataFrame:
    """Series-day keys held by two or more rows, with the number of rows and
    of distinct rows among them."""
    distinct = _distinct_rows(panel.where(F.col("currency").isNotNull() & F.col("country").isNotNull()))
    per_key = distinct.groupBy("currency", "country", calendar_day("date").alias("date")).agg(
        F.sum("_mult").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_key.where(F.col("n_rows") >= 2)
