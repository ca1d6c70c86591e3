"""Whether one stored run predicts better than another, and how their settings
differ."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.session import ship_package

_ROW = ("currency", "country", "date")


def compare_runs(aligned: DataFrame) -> DataFrame:
    """Per two runs of ``aligned`` (stored predictions with their true labels) that
    predict some same row: the accuracy of both on those rows, and the standard error
    of the difference when the moves of one day count as one observation.

    Each run brings one row per series and day to the join, with the number of labels
    that it met there; a day's sums are all that is left after it."""
    met = aligned.groupBy("run_id", *_ROW).agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("target")).alias("right")
    )
    a = met.select(*_ROW, F.col("run_id").alias("run_a"), "n", F.col("right").alias("right_a"))
    b = met.select(*_ROW, F.col("run_id").alias("run_b"), F.col("right").alias("right_b"))
    days = a.join(b, list(_ROW)).where(F.col("run_a") < F.col("run_b")).groupBy("run_a", "run_b", "date").agg(
        *(F.sum(c).cast("double").alias(c) for c in ("n", "right_a", "right_b"))
    )
    totals = days.groupBy("run_a", "run_b").agg(
        *(F.sum(c).alias(f"all_{c}") for c in ("n", "right_a", "right_b")), F.count("*").alias("days")
    )
    # A day's surplus over the mean difference, times all_n: whole numbers, so equal days give exactly 0.
    surplus = (F.col("right_b") - F.col("right_a")) * F.col("all_n") - F.col("n") * (F.col("all_right_b") - F.col("all_right_a"))
    spread = days.join(totals, ["run_a", "run_b"]).groupBy("run_a", "run_b").agg(
        F.first("all_n").alias("n"), F.first("all_right_a").alias("right_a"), F.first("all_right_b").alias("right_b"),
        F.first("days").alias("days"), F.sqrt(F.sum(F.pow(surplus / F.col("all_n"), 2))).alias("spread"),
    )
    compared = spread.select(
        "run_a", "run_b", F.col("n").cast("bigint").alias("n"), (F.col("right_a") / F.col("n")).alias("accuracy_a"),
        (F.col("right_b") / F.col("n")).alias("accuracy_b"),
        F.when(F.col("days") > 1, F.col("spread") / F.col("n")).alias("std_error"),
    ).withColumn("difference", F.col("accuracy_b") - F.col("accuracy_a"))
    beyond_chance = F.coalesce(F.abs("difference") > 1.96 * F.col("std_error"), F.lit(False))
    return compared.select(
        "run_a", "run_b", "n", "accuracy_a", "accuracy_b", "difference", "std_error", beyond_chance.alias("significant")
    )


def _settings(text: str | None) -> dict:
    """The named values of a JSON object; none for other texts.  Numbers are tagged
    decimals: 1 equals 1.0, but neither "1" nor true."""

    def number(digits: str) -> tuple[str, Decimal]:
        return "number", Decimal(digits)

    try:
        found = json.loads(text or "", parse_int=number, parse_float=number)
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def changed_settings(a: str | None, b: str | None) -> list[str]:
    """Names whose values differ between two JSON objects, in order; a name that is
    absent has the value null."""
    first, second = _settings(a), _settings(b)
    return sorted(name for name in first.keys() | second.keys() if first.get(name) != second.get(name))


def with_changed_settings(pairs: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Add ``changed_settings`` of ``run_a`` and ``run_b``, by the registry of runs."""
    ship_package(pairs.sparkSession)
    for run in ("a", "b"):
        settings = model_runs.select(F.col("run_id").alias(f"run_{run}"), F.col("params").alias(f"_{run}"))
        pairs = pairs.join(settings, f"run_{run}", "left")
    changed = F.udf(changed_settings, "array<string>")("_a", "_b")
    return pairs.select(
        "run_a", "run_b", *(c for c in pairs.columns if c not in ("run_a", "run_b", "_a", "_b")), changed.alias("changed_settings")
    )
