"""Keeping a stored feature table current when new observations arrive.

New rows of a series change only its end: labels of the last day before them and
everything from their first day on.  So only those rows are computed again,
once as they were and once with the new rows, and compared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.operators.features import pipeline_features_from_volatile, volatile_rows
from fxpanel.operators.series import RESEARCH_TIE_ORDER, has_series, last_rows_per_series, order_columns
from fxpanel.spec import KEYS, LAGS


def feature_changes(panel: DataFrame, batch: DataFrame, threshold: float | None) -> DataFrame:
    """The rows that ``batch`` removes from and adds to the feature table of
    ``panel``, as ``change`` ('removed' or 'added') and the table's columns.  Both
    inputs have the panel's measures and ``date`` as a day.  Repeats count: a row
    that the new table holds twice more than the old one is added twice."""
    new = volatile_rows(batch, threshold, compute=False).rows.where(has_series())
    old = volatile_rows(panel, threshold, compute=False).rows
    columns = [*old.columns, "_open"]
    # Labels can change from the last day before the batch on.
    first = new.groupBy(*KEYS).agg(F.min("date").alias("_first"))
    before = F.when(F.col("date") < F.col("_first"), F.col("date"))
    start = old.join(first, list(KEYS)).groupBy(*KEYS).agg(F.coalesce(F.max(before), F.min("_first")).alias("_start"))
    old = old.join(start, list(KEYS)).withColumn("_open", F.col("date") >= F.col("_start"))
    order = order_columns(old, "date", RESEARCH_TIE_ORDER)
    lagged = last_rows_per_series(old.where(~F.col("_open")), order, max(LAGS), "_back")
    old = lagged.select(*columns).unionByName(old.where("_open").select(*columns))
    new = old.unionByName(new.withColumn("_open", F.lit(True)), allowMissingColumns=True)

    def features(rows: DataFrame, sign: int) -> DataFrame:
        table = pipeline_features_from_volatile(rows.select(*columns))
        return table.where("_open").drop("_open").withColumn("_sign", F.lit(sign))

    both = features(new, 1).unionByName(features(old, -1))
    of_table = both.columns[:-1]
    net = both.groupBy(*of_table).agg(F.sum("_sign").alias("_net")).where(F.col("_net") != 0)
    change = F.when(F.col("_net") > 0, "added").otherwise("removed")
    times = F.explode(F.sequence(F.lit(1), F.abs("_net")))
    return net.select(change.alias("change"), *of_table, times.alias("_time")).drop("_time")


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` without the removed and with the added rows.  Only rows of a series
    and day from which something is removed are compared; the rest pass through."""
    removed = changes.where("change = 'removed'").select(*table.columns)
    days = [*KEYS, "date"]
    touched = removed.select(*days).distinct()
    left = table.join(touched, days, "left_semi").select(*table.columns).exceptAll(removed)
    rest = table.join(touched, days, "left_anti").select(*table.columns)
    return rest.unionByName(left).unionByName(changes.where("change = 'added'").select(*table.columns))
