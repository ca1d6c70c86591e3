"""Stored predictions: merge re-scored rows, pair them with true labels,
summarise them per day and show them next to the actual panel data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.functions.columns import calendar_day, is_present, nan_to_null, utc_day

PREDICTION_KEY = ("run_id", "currency", "country", "date")


def merge_predictions(df: DataFrame, key: tuple[str, ...] = PREDICTION_KEY) -> DataFrame:
    """Current row per key: the one with the greatest ``scored_at``, as an
    upsert would leave it.  Exact repeats count once.

    A ``max_by`` aggregate keeps memory per key constant and combines
    map-side, so a key re-scored many times never becomes one big group.
    Ties on ``scored_at`` are exact copies by the table's promise; the
    remaining columns break any residual tie deterministically.
    """
    rest = [c for c in df.columns if c not in key]
    ordering = F.struct(
        F.col("scored_at"),
        F.coalesce(F.col("probability"), F.lit(float("-inf"))).alias("_p"),
        F.coalesce(F.col("prediction"), F.lit(-1)).alias("_c"),
    )
    latest = df.groupBy(*key).agg(F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row"))
    return latest.select(*[F.col(c) for c in df.columns if c in key], "_row.*").select(*df.columns)


def upsert_predictions(table: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The prediction table after upserting ``updates`` by key: a key's row
    is replaced when the update was scored later, and new keys are added.
    Upserting the same rows twice leaves the table unchanged."""
    rows = updates if table is None else table.unionByName(updates)
    return merge_predictions(rows)


def align_predictions(predictions: DataFrame, features: DataFrame) -> DataFrame:
    """Pair each prediction with every feature row of the same series and
    UTC calendar day.  An inner equi-join on the series key and day; both
    sides are shuffled on that key (or the smaller one broadcast when the
    adaptive planner measures it small)."""
    p = predictions.where(F.col("prediction").isNotNull()).select(
        "run_id", "currency", "country", utc_day("date").alias("date"), "prediction", "probability"
    )
    f = features.select("currency", "country", "date", "target")
    return p.join(f, ["currency", "country", "date"], "inner").select(
        "run_id", "currency", "country", "date", "prediction", "probability", "target"
    )


def daily_summary(merged: DataFrame) -> DataFrame:
    """Per run and UTC day: counts, up share and mean probability."""
    day = utc_day("date")
    return (
        merged.groupBy("run_id", day.alias("date"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("prediction").isNull()).alias("n_missing"),
            F.count_if(F.col("prediction") == 1).alias("n_up"),
            F.avg(nan_to_null("probability")).alias("mean_probability"),
        )
        .select(
            "run_id",
            "date",
            "n",
            "n_missing",
            "n_up",
            F.try_divide(F.col("n_up").cast("double"), (F.col("n") - F.col("n_missing")).cast("double")).alias(
                "up_share"
            ),
            "mean_probability",
        )
    )


def trailing_window(merged: DataFrame, hours: int = 24) -> tuple[DataFrame, str | None]:
    """Predictions dated at or after the latest predicted date minus the
    lookback, and the first UTC day (ISO text) that window touches.  Only
    the two scalars of one aggregate reach the driver; they become literal
    filters, so the day bound is pushed into the panel scan."""
    lookback = F.expr(f"INTERVAL {int(hours)} HOURS")
    row = (
        merged.agg(F.max("date").alias("m"))
        .select("m", F.date_format(utc_day(F.col("m") - lookback), "yyyy-MM-dd").alias("first_day"))
        .first()
    )
    if row is None or row["m"] is None:
        return merged.where(F.lit(False)), None
    return merged.where(F.col("date") >= F.lit(row["m"]) - lookback), row["first_day"]


def monitor(recent: DataFrame, panel: DataFrame, first_day: str | None = None) -> DataFrame:
    """Recent predictions next to the panel's actual one-day return of the
    same series and UTC day; predictions without actual data keep nulls.
    ``first_day`` (ISO text) prunes panel rows before the window: ISO date
    text orders like the day it names, so the bound reaches the scan."""
    if first_day is not None:
        panel = panel.where(F.col("date") >= F.lit(first_day))
    p = recent.select(
        "run_id", utc_day("date").alias("date"), "currency", "country", "prediction", "probability"
    )
    actual = panel.where(F.col("currency").isNotNull() & F.col("country").isNotNull()).select(
        "currency",
        "country",
        calendar_day("date").alias("date"),
        nan_to_null("pct_change_1d").alias("actual_pct_change_1d"),
    )
    joined = p.join(actual, ["currency", "country", "date"], "left")
    return joined.select(
        "run_id",
        "date",
        "currency",
        "country",
        "prediction",
        "probability",
        "actual_pct_change_1d",
        F.when(F.col("actual_pct_change_1d") > 0, F.lit(1))
        .when(is_present("actual_pct_change_1d"), F.lit(0))
        .cast("int")
        .alias("actual_up"),
    )

