"""Exact and approximate quantiles of one column, computed on the cluster.

``percentile`` would gather every distinct value of the column into a single
task, which does not scale.  The exact quantile here instead narrows a
bracket with ``percentile_approx`` sketches (bounded memory, partial
aggregation) until the few values around the wanted ranks fit in a small,
bounded collect.  The result equals linear interpolation between the order
statistics at ``q * (n - 1)``, the definition pandas and DuckDB's
``quantile_cont`` use.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.functions.columns import is_present

# Relative rank accuracy of each sketch pass is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000
# A bracket this small (in rows) is collected and sorted directly.
MAX_BRACKET_ROWS = 50_000
MAX_PASSES = 12


@dataclass(frozen=True)
class Quantile:
    value: float | None
    n: int


def _values(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).alias("v")).where(is_present("v"))


def _bracket_counts(values: DataFrame, lo: float | None, hi: float | None) -> tuple[int, int]:
    below = F.lit(False) if lo is None else F.col("v") < F.lit(lo)
    inside = F.lit(True)
    if lo is not None:
        inside = inside & (F.col("v") >= F.lit(lo))
    if hi is not None:
        inside = inside & (F.col("v") <= F.lit(hi))
    row = values.agg(
        F.count_if(below).alias("below"), F.count_if(inside).alias("inside")
    ).first()
    return int(row["below"]), int(row["inside"])


def _in_bracket(values: DataFrame, lo: float | None, hi: float | None) -> DataFrame:
    out = values
    if lo is not None:
        out = out.where(F.col("v") >= F.lit(lo))
    if hi is not None:
        out = out.where(F.col("v") <= F.lit(hi))
    return out


def order_statistics(df: DataFrame, column: str, ranks: list[int], n: int) -> list[float]:
    """Values at the given 0-based ranks of the column's non-missing values,
    found without sorting the whole column in one place."""
    values = _values(df, column)
    lo_rank, hi_rank = min(ranks), max(ranks)
    lo: float | None = None
    hi: float | None = None
    below, inside = 0, n
    margin = 3.0 / SKETCH_ACCURACY
    for _ in range(MAX_PASSES):
        if inside <= MAX_BRACKET_ROWS:
            break
        sub = _in_bracket(values, lo, hi)
        fa = max(0.0, (lo_rank - below) / inside - margin)
        fb = min(1.0, (hi_rank + 1 - below) / inside + margin)
        row = sub.agg(
            F.percentile_approx("v", [fa, fb], SKETCH_ACCURACY).alias("b"),
        ).first()
        new_lo, new_hi = row["b"][0], row["b"][1]
        if fa == 0.0:
            new_lo = lo
        if fb == 1.0:
            new_hi = hi
        new_below, new_inside = _bracket_counts(values, new_lo, new_hi)
        contains = new_below <= lo_rank and hi_rank < new_below + new_inside
        if not contains:
            # The sketch bound was missed (it should not be); keep the old bracket
            # and widen the margin.
            margin *= 4
            continue
        if new_inside >= inside and new_lo is not None and new_lo == new_hi:
            # Every value in the bracket is the same: all wanted ranks hold it.
            return [float(new_lo)] * len(ranks)
        if new_inside >= inside:
            margin /= 2
            if margin < 1.0 / (SKETCH_ACCURACY * 1000):
                break
        lo, hi, below, inside = new_lo, new_hi, new_below, new_inside
    if inside > MAX_BRACKET_ROWS:
        # Heavy ties keep the bracket large; the values at the wanted ranks are
        # then found by counting, one candidate at a time.
        return [_value_at_rank_by_counting(values, r, lo, hi, below) for r in ranks]
    picked = [r["v"] for r in _in_bracket(values, lo, hi).orderBy("v").collect()]
    return [float(picked[r - below]) for r in ranks]


def _value_at_rank_by_counting(values: DataFrame, rank: int, lo, hi, below: int) -> float:
    sub = _in_bracket(values, lo, hi)
    candidates = sub.groupBy("v").count().orderBy("v")
    # The bracket is large only because few distinct values repeat many times,
    # so the distinct values are few.
    seen = below
    for row in candidates.toLocalIterator():
        seen += int(row["count"])
        if rank < seen:
            return float(row["v"])
    raise RuntimeError("rank outside the bracket")


def exact_quantile(df: DataFrame, column: str, q: float) -> Quantile:
    """Exact ``q`` quantile of the non-null, non-NaN values of ``column``."""
    n = int(_values(df, column).count())
    if n == 0:
        return Quantile(None, 0)
    p = Fraction(str(q)) * (n - 1)
    i = math.floor(p)
    f = float(p - i)
    ranks = [i] if f == 0 or i + 1 >= n else [i, i + 1]
    vals = order_statistics(df, column, ranks, n)
    if len(vals) == 1:
        return Quantile(vals[0], n)
    return Quantile(vals[0] + f * (vals[1] - vals[0]), n)


def approx_quantile(df: DataFrame, column: str, q: float, accuracy: int = SKETCH_ACCURACY) -> Quantile:
    """One-pass sketch estimate: rank error at most ``1 / accuracy`` of n."""
    row = _values(df, column).agg(
        F.count("*").alias("n"), F.percentile_approx("v", q, accuracy).alias("t")
    ).first()
    n = int(row["n"])
    return Quantile(None if n == 0 else float(row["t"]), n)


# Groups up to this size are ranked directly inside one task each.
MAX_DIRECT_GROUP = 50_000


def exact_group_quantiles(df: DataFrame, groups: list[str], column: str, q: float) -> DataFrame:
    """Exact ``q`` quantile of ``column`` per group, as ``(*groups, threshold,
    n_values)``, by the same interpolation as ``exact_quantile``.

    Small groups are ranked directly.  For a large group, a sketch brackets
    the wanted ranks; the rows below the bracket are only counted, and only
    the bracket -- a few thousandths of the group -- is ranked.  Every step
    is a grouped aggregate, a join with the per-group table or a window over
    bracket rows, so no task ever holds a whole large group."""
    values = df.select(*groups, F.col(column).alias("v")).where(is_present("v"))
    margin = 10.0 / SKETCH_ACCURACY
    fq = Fraction(str(q))
    stats = values.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [max(0.0, q - margin), min(1.0, q + margin)], SKETCH_ACCURACY).alias("_b"),
    )
    # rank i = floor(q * (n - 1)) and its fraction, in exact rational arithmetic
    num, den = fq.numerator, fq.denominator
    stats = stats.select(
        *groups,
        "n",
        F.floor(F.lit(num) * (F.col("n") - 1) / F.lit(den)).cast("bigint").alias("_i"),
        (((F.lit(num) * (F.col("n") - 1)) % F.lit(den)) / F.lit(float(den))).alias("_f"),
        F.when(F.col("n") > MAX_DIRECT_GROUP, F.col("_b")[0]).alias("_lo"),
        F.when(F.col("n") > MAX_DIRECT_GROUP, F.col("_b")[1]).alias("_hi"),
    )
    joined = values.join(stats, list(groups), "inner")
    in_bracket = F.col("_lo").isNull() | ((F.col("v") >= F.col("_lo")) & (F.col("v") <= F.col("_hi")))
    below = joined.where(F.col("_lo").isNotNull() & (F.col("v") < F.col("_lo"))).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_below")
    )
    bracket = joined.where(in_bracket)
    w = Window.partitionBy(*groups).orderBy("v")
    ranked = bracket.join(below, list(groups), "left").withColumn("_below", F.coalesce("_below", F.lit(0)))
    ranked = ranked.withColumn("_r", F.row_number().over(w) - 1 + F.col("_below"))
    picked = ranked.where((F.col("_r") == F.col("_i")) | (F.col("_r") == F.col("_i") + 1)).groupBy(*groups).agg(
        F.max(F.when(F.col("_r") == F.col("_i"), F.col("v"))).alias("_v0"),
        F.max(F.when(F.col("_r") == F.col("_i") + 1, F.col("v"))).alias("_v1"),
    )
    out = stats.join(picked, list(groups), "left")
    value = F.col("_v0") + F.col("_f") * (F.coalesce(F.col("_v1"), F.col("_v0")) - F.col("_v0"))
    missed = F.col("_v0").isNull()
    return out.select(
        *groups,
        F.when(missed, F.raise_error(F.lit("quantile bracket missed its rank"))).otherwise(value).cast("double").alias(
            "threshold"
        ),
        F.col("n").alias("n_values"),
    )
