"""Connected components of an edge table, without leaving Spark.

Alternates two contractions until nothing changes.  *Large star* links every
larger neighbour of a node to the smallest node it can see; *small star* does
the same for the smaller neighbours.  The graph ends as one star per component
whose centre is the smallest node.  Each step is one grouped minimum, which
combines before its shuffle, and one join on the node, which adaptive
execution splits when a node has very many neighbours."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.session import materialize


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """One contraction; ``edges`` holds (node, other) with node > other."""
    if large:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    else:
        both = edges
    lowest = both.groupBy("node").agg(F.min("other").alias("low"))
    lowest = lowest.withColumn("low", F.least("node", "low"))
    linked = both.join(lowest, "node")
    if large:
        moved = linked.where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    else:
        moved = linked.select(
            F.explode(F.array("node", "other")).alias("node"), F.col("low").alias("other")
        )
    return moved.where("node > other").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that occurs in ``edges`` (columns
    node, other; any direction) and is not itself the smallest of its
    component.  No edges give no rows.  Every round is written to the shared
    checkpoint folder, so a lost executor never replays earlier rounds."""
    edges = edges.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")
    )
    edges = materialize(edges.distinct(), "links")
    state = None
    while True:
        # A forest of stars has one edge per node and no centre with an edge of its own.
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found[0] == 0 or found == state:
            return edges.select("node", F.col("other").alias("component"))
        state = found
        edges = materialize(_star(_star(edges, large=True), large=False), "links")


def local_labels(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and the given edges, the smallest node that each
    can reach."""
    label = np.arange(size)
    while len(left):
        a, b = label[left], label[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            further = label[label]
            if np.array_equal(further, label):
                break
            label = further
    return label


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut a stream of batches sorted by ``keys`` into tables that never split
    a group of equal keys."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if held and any(held[-1][key][-1] != table[key][0] for key in keys):
            yield pa.concat_tables(held)
            held = []
        changed = np.zeros(len(table) - 1, bool)
        for key in keys:
            values = table[key].to_numpy()
            changed |= values[1:] != values[:-1]
        if changed.any():
            last = int(changed.nonzero()[0][-1]) + 1
            yield pa.concat_tables([*held, table.slice(0, last)])
            held, table = [], table.slice(last)
        held.append(table)
    if held:
        yield pa.concat_tables(held)
