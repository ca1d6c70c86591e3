"""Whether new rows still look like the rows that a model was trained on."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxpanel.operators.quantile import SKETCH_ACCURACY
from fxpanel.session import materialize

#: A share of rows counts as at least this much, so that empty bins have a logarithm.
LEAST_SHARE = 0.0001
#: Features whose index is above this have drifted.
DRIFTED = 0.2


def tenths(df: DataFrame, columns: list[str], return_counts: bool = False):
    """For each column the smallest values with at least 1 to 9 tenths of the rows at or
    below them, without repeats.  ``df`` has no null or NaN there.

    With ``return_counts``, a second dictionary tells how many rows of each column lie up
    to its first cut, from each cut to the next, and above the last.

    One pass of sketches brackets all cuts.  A second one counts the rows; only values
    inside a bracket, a few thousandths of all, are told apart and put in order.  Both
    see a row per column and value, so that each column's sketches are merged apart."""
    values = df.select(*(F.col(c).cast("double").alias(c) for c in columns)).unpivot([], columns, "feature", "value")
    margin = 3 / SKETCH_ACCURACY
    around = [share for k in range(1, 10) for share in (k / 10 - margin, k / 10 + margin)]
    ends = F.percentile_approx("value", around, SKETCH_ACCURACY).alias("ends")
    sketch = materialize(values.groupBy("feature").agg(ends, F.count("*").alias("n")), "tenths-sketch")
    n = sketch.first()["n"]

    # A value's bracket is the first that does not end below it; the value counts on its own if it lies inside.
    lows, highs = ([F.get("ends", F.lit(2 * k + end)) for k in range(9)] for end in (0, 1))
    bracket = F.coalesce(sum(((high < F.col("value")).cast("int") for high in highs), F.lit(0)), F.lit(0))
    begun = sum(((low <= F.col("value")).cast("int") for low in lows), F.lit(0))
    placed = values.join(F.broadcast(sketch), "feature").select("feature", bracket.alias("bracket"), begun.alias("begun"), "value")
    inside = F.when(F.col("begun") > F.col("bracket"), F.col("value")).alias("value")
    counts = materialize(placed.groupBy("feature", "bracket", inside).count().where("bracket < 9"), "tenths-counts")
    totals = counts.groupBy("feature", "bracket").agg(F.sum("count").alias("_size"))
    earlier = Window.partitionBy("feature").orderBy("bracket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("feature", "bracket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy("feature", "bracket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_to", F.sum("count").over(so_far)).join(F.broadcast(totals), ["feature", "bracket"])
    ranked = ranked.withColumn("upto", F.col("_before") + F.col("_to"))
    # The k-th cut is where the running count reaches k tenths of n.
    reached, before = (F.least(F.floor(10 * rows / n), F.lit(9)) for rows in (F.col("upto"), F.col("upto") - F.col("count")))
    upto: dict[str, dict[float, int]] = {c: {} for c in columns}
    for feature, value, rows in ranked.where(reached > before).select("feature", "value", "upto").collect():
        if value is None:
            raise RuntimeError(f"the sketch of {feature} missed a cut")
        upto[feature][value] = rows
    cuts = {c: sorted(upto[c]) for c in columns}
    if not return_counts:
        return cuts
    return cuts, {c: [end - start for start, end in pairwise([0, *sorted(upto[c].values()), n])] for c in columns}


def population_stability(old: DataFrame, new: DataFrame, features: list[str]) -> DataFrame:
    """Per feature the population stability index of ``new`` against ``old`` and whether
    it has drifted.  Numbers fall into the tenths of the old rows, every text is a bin.
    Empty if either side is; both are read more than once."""
    numeric = [] if old.isEmpty() else [f for f in features if isinstance(old.schema[f].dataType, T.NumericType)]
    cuts, counts = ({}, {}) if not numeric else tenths(old, numeric, return_counts=True)

    def binned(feature: str) -> Column:
        bin_ = F.col(feature).cast("string")
        if feature in cuts:
            value = F.col(feature).cast("double")
            bin_ = F.size(F.filter(F.array(*map(F.lit, cuts[feature])), lambda cut: cut < value)).cast("string")
        return F.struct(F.lit(features.index(feature) + 1).alias("position"), F.lit(feature).alias("feature"), bin_.alias("bin"))

    def shares(rows: DataFrame, names: list[str], n: int, side: str) -> DataFrame:
        bins = rows.select(F.explode(F.array(*map(binned, names))).alias("_")).select("_.*")
        return bins.groupBy("position", "feature", "bin").agg((F.count("*") / max(n, 1)).alias(side))

    # Finding the tenths has counted the old rows in every bin of a number.
    n_old = sum(counts[numeric[0]]) if counts else old.count()
    known = [(features.index(f) + 1, f, str(i), rows / n_old) for f in counts for i, rows in enumerate(counts[f]) if rows]
    before = old.sparkSession.createDataFrame(known, "position int, feature string, bin string, old double")
    if others := [f for f in features if f not in counts]:
        before = before.unionByName(shares(old, others, n_old, "old"))
    both = before.join(shares(new, features, new.count(), "new"), ["position", "feature", "bin"], "full")
    before, after = (F.greatest(F.coalesce(side, F.lit(0.0)), F.lit(LEAST_SHARE)) for side in ("old", "new"))
    index = both.groupBy("position", "feature").agg(
        F.sum((after - before) * F.ln(after / before)).alias("psi"), F.count("old").alias("_old"), F.count("new").alias("_new")
    )
    return index.where("_old > 0 AND _new > 0").select("position", "feature", "psi", (F.col("psi") > DRIFTED).alias("drifted"))
