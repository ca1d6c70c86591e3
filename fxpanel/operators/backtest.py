"""What acting on predictions would have earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.functions.columns import is_present, utc_day
from fxpanel.operators.repair import folded
from fxpanel.spec import CONFIDENCE_HIGH, CONFIDENCE_LOW


def next_moves(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """``predictions`` (run_id, date as a day, series, probability) with ``move``, the
    one-day return of the series' first panel row after that day.  Predictions
    without such a row, or where it has no return, are left out.

    Both tables pass through one window per series, latest day first, in which
    every prediction sees the last panel row before it: no join on a range of
    days, and no more memory than one row.  A panel repaired ``with_series`` is
    partitioned by series already, so only the predictions are shuffled."""
    series = {"_currency": folded("currency"), "_country": folded("country")}
    if not set(series) <= set(panel.columns):
        panel = panel.withColumns(series).repartition(*series)
    asked = predictions.withColumns(series).select(*series, "date", "run_id", "probability").repartition(*series)
    asked = asked.select(*series, "date", F.lit(0).alias("_kind"), "run_id", "probability", F.lit(None).cast("struct<move:double>").alias("_row"))
    known = panel.select(
        *series, "date", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("run_id"),
        F.lit(None).cast("double").alias("probability"), F.struct(F.col("pct_change_1d").alias("move")).alias("_row"),
    )
    later = Window.partitionBy(*series).orderBy(F.desc("date"), "_kind").rowsBetween(Window.unboundedPreceding, 0)
    seen = asked.unionByName(known).withColumn("_next", F.last("_row", ignorenulls=True).over(later))
    return seen.where((F.col("_kind") == 0) & is_present("_next.move")).select(
        "run_id", "date", "probability", F.col("_next.move").alias("move")
    )


def earnings(moves: DataFrame) -> DataFrame:
    """Per run and day: positions taken (up above 0.51, down below 0.49), their mean
    return in percent, the value of 1 invested at the start, and how far that lies
    below its highest so far, in percent.  The windows hold one row per day."""
    position = F.when(F.col("probability") > CONFIDENCE_HIGH, 1).when(F.col("probability") < CONFIDENCE_LOW, -1).otherwise(0)
    daily = moves.withColumn("_position", position).groupBy("run_id", "date").agg(
        F.count_if(F.col("_position") != 0).alias("n_positions"),
        F.coalesce(F.avg(F.when(F.col("_position") != 0, F.col("_position") * F.col("move"))), F.lit(0.0)).alias("daily_return"),
    )
    so_far = Window.partitionBy("run_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    valued = daily.withColumn("value", F.product(1 + F.col("daily_return") / 100).over(so_far))
    highest = F.greatest(F.lit(1.0), F.max("value").over(so_far))
    return valued.withColumn("drawdown", 100 * (1 - F.col("value") / highest))


def backtest(predictions: DataFrame, panel: DataFrame) -> DataFrame:
    """Earnings of the current ``predictions`` over a repaired ``panel``; those
    without a probability are left out."""
    asked = predictions.where(is_present("probability")).withColumn("date", utc_day("date"))
    return earnings(next_moves(asked, panel))
