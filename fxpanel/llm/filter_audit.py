"""How much each quality filter removes, in every order the filters can run in.

A filter that runs late finds less to remove, so its worth shows only over all
orders.  Documents are reduced to the set of filters they fail.  The orders of
k filters are ranked from 0 to k! - 1 as words are in a dictionary.  All orders
that begin alike are then neighbours, so a set is removed at a given step over a
few intervals of ranks: its count is added where an interval begins, taken away
where it ends, and a running total gives the removals of every order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.session import materialize

#: A: fewer than 200 words.  B: under half of the words are distinct.  C: more
#: than 3% of the characters are capitals A-Z.  D: a sign of markup or code.
#: E: the same text as a document with a smaller id.
FILTERS = "ABCDE"

SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("n", "good", "toxic")


def first_rank(start: tuple[int, ...], size: int) -> int:
    """Rank of the first order of ``size`` filters that begins with ``start``:
    at each place, the orders passed over are those with a smaller unused filter."""
    return sum(
        (f - sum(used < f for used in start[:place])) * factorial(size - 1 - place) for place, f in enumerate(start)
    )


def removal_intervals(size: int) -> Iterator[tuple[int, int, int, int]]:
    """(failing, step, first, end): documents whose failed filters are the bits
    of ``failing`` go at ``step`` in the orders of rank ``first`` to ``end`` - 1."""
    for step in range(1, size + 1):
        for start in permutations(range(size), step):
            first = first_rank(start, size)
            for failing in range(1, 1 << size):
                if [f for f in start if failing >> f & 1] == [start[-1]]:
                    yield failing, step, first, first + factorial(size - step)


def _bits(conditions: list[Column]) -> Column:
    return sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))


def failed_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Documents by part and set of failed filters: part, failing (bit i for
    filter i), and the counts n, good (quality 1) and toxic.  Few rows.

    Every text is read once.  Copies are counted without gathering them: the
    document with the smallest id of each text stands for the one that is no copy."""
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    of_text = _bits([
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ])
    marks = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    rows = documents.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), of_text.alias("failing"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    rows = materialize(rows.withColumn("n", F.lit(1)), "filter-audit")
    firsts = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failing", *COUNTS)).alias("row")).select("row.*")
    copy = 1 << FILTERS.index("E")
    moved = firsts.select("part", (F.col("failing") + copy).alias("failing"), *((-F.col(c)).alias(c) for c in COUNTS))
    copies = rows.select("part", (F.col("failing") + copy).alias("failing"), *COUNTS)
    counted = firsts.select("part", "failing", *COUNTS).unionByName(copies).unionByName(moved)
    return counted.groupBy("part", "failing").agg(*(F.sum(c).alias(c) for c in COUNTS))


def audit_orders(failures: DataFrame, filters: str = FILTERS) -> DataFrame:
    """One row per part, order of ``filters`` and step, zeros included, from
    rows of part, failing, n, good and toxic.  See :func:`audit_filters`."""
    spark = failures.sparkSession
    size = len(filters)
    orders = ["".join(order) for order in permutations(filters)]
    failures = materialize(failures, "filter-failures")
    intervals = spark.createDataFrame(removal_intervals(size), "failing int, step int, first int, end int")
    removed = failures.join(F.broadcast(intervals), "failing")
    changes = [
        removed.select("part", "step", F.col(at).alias("rank"), *((sign * F.col(c)).alias(c) for c in COUNTS))
        for at, sign in (("first", 1), ("end", -1))
    ]
    steps = F.explode(F.sequence(F.lit(1), F.lit(size))).alias("step")
    places = failures.select("part").distinct().select("part", steps)
    zeros = [F.lit(0).cast("bigint").alias(c) for c in COUNTS]
    places = places.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("rank"), *zeros)
    changes = places.unionByName(changes[0]).unionByName(changes[1]).groupBy("part", "step", "rank")
    running = Window.partitionBy("part", "step").orderBy("rank")
    here = changes.agg(*(F.sum(c).alias(c) for c in COUNTS)).select(
        "part", "step", "rank",
        *(F.sum(c).over(running).alias(name) for c, name in zip(COUNTS, ("removed", "good_lost", "toxic_lost"))),
    )
    names = spark.createDataFrame(list(enumerate(orders)), "rank int, filter_order string")
    here = here.join(F.broadcast(names), "rank").withColumn("filter", F.expr("substring(filter_order, step, 1)"))

    bits = F.explode(F.array(*(F.struct(F.lit(f).alias("filter"), F.lit(1 << i).alias("bit")) for i, f in enumerate(filters))))
    each = failures.select("part", "failing", "n", bits.alias("f")).select("part", "failing", "n", "f.*")
    alone = each.groupBy("part", "filter").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("failing").bitwiseAND(F.col("bit")) > 0, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("failing") == F.col("bit"), F.col("n")).otherwise(0)).alias("unique_fails"),
    )
    so_far = Window.partitionBy("part", "rank").orderBy("step")
    return here.join(alone, ["part", "filter"]).select(
        "part", "filter_order", "step",
        (F.col("total") - F.sum("removed").over(so_far)).alias("kept"),
        "removed",
        (F.col("fails") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """One row per value of ``part``, order of the five filters and step, zeros
    included: documents kept after the step, removed at it, redundant (failing
    its filter, but removed before), unique_fails (failing no other filter),
    good_lost and toxic_lost (removed here, by label), and shapley (removed by
    the step's filter, summed over all orders).

    A null text is empty and a null part is the part ''.  Of rows that repeat an
    id and its text one counts as the first, the others as copies; a null id
    counts as the smallest.  Of several labels of an id, a 1 wins.  No documents
    give no rows."""
    return audit_orders(failed_filters(documents, labels, part))
