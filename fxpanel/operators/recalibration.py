"""Correction of stored probabilities by how often the move really was up."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.functions.columns import is_present


def older_and_newer(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` that have a probability, with ``older``: true on the
    first half of their run's dates.  Runs with a single date are left out."""
    rows = aligned.where(is_present("probability"))
    run = Window.partitionBy("run_id")  # one row per date
    dates = rows.select("run_id", "date").distinct().select(
        "run_id", "date", (F.row_number().over(run.orderBy("date")) - 1).alias("_place"), F.count("*").over(run).alias("_dates")
    )
    halves = dates.where("_dates > 1").select("run_id", "date", (F.col("_place") < F.floor(F.col("_dates") / 2)).alias("older"))
    return rows.join(halves, ["run_id", "date"])


def fit_correction(older: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of probability nearest to the targets: a straight
    line between neighbouring probabilities, level beyond the outermost.  Rows of one
    probability are one weighted point, so the fit grows with distinct values only."""
    points = older.groupBy("probability").agg(
        F.avg(F.col("target").cast("double")).alias("up_share"), F.count("*").cast("double").alias("weight")
    )
    learner = IsotonicRegression(
        featuresCol="probability", labelCol="up_share", weightCol="weight", predictionCol="calibrated", isotonic=True
    )
    return learner.fit(points)


def squared_errors(corrected: DataFrame) -> DataFrame:
    """Per run the mean squared error of its probabilities before and after."""
    return corrected.groupBy("run_id").agg(
        F.count("*").alias("n"),
        F.avg(F.pow(F.col("probability") - F.col("target"), 2)).alias("error_before"),
        F.avg(F.pow(F.col("calibrated") - F.col("target"), 2)).alias("error_after"),
    )
