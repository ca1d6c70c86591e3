"""Near-duplicate vectors by an exact subspace join.

Unit vectors of cosine c are sqrt(2 - 2c) apart.  All vectors are rotated and
split into blocks of few dimensions.  Two vectors in reach cannot exceed their
share of the squared distance in every block, so each block is searched on its
own with that share: vectors meet in cells along the block's first axis, are
compared in the block, and what remains is verified on the whole vectors.  A
pair counts only in its first block within the share, and so only once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.llm.components import local_labels, smallest_reachable, whole_groups
from fxpanel.session import materialize, ship_package

#: Dimensions of a block.
BLOCK_DIMS = 16

#: Rows of a cell that one task compares; larger cells are split.
CELL_ROWS = 16_384

#: Rows on either side of one comparison.
ROWS_AT_ONCE = 1_024

#: Slack for rounding in the search; the verification has none.
SLACK = 1e-5

MEETING = ["size", "block", "cell", "split"]


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no block is favoured by the data."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def _unit_rows(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps tiny and huge vectors in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def block_shares(size: int, cosine: float) -> np.ndarray:
    """Share of each block in the squared distance of vectors of this cosine."""
    starts = np.arange(0, size, BLOCK_DIMS)
    return (2 - 2 * cosine) * np.minimum(BLOCK_DIMS, size - starts) / size + SLACK


def _place(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Each vector once per block, with the cell of its first coordinate."""
    for batch in batches:
        sizes = np.array([len(v) for v in batch["vector"]])
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            turned = _unit_rows(part["vector"], size) @ rotation(size)
            for block, share in enumerate(block_shares(size, cosine)):
                # Wider than any distance within the share, so that it spans one border at most.
                cells = np.floor(turned[:, block * BLOCK_DIMS] / (np.sqrt(share) + SLACK)).astype(np.int64)
                columns = [part["id"], part["vector"], *(pa.array(np.full(len(part), x)) for x in (size, block)), pa.array(cells)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "size", "block", "home"])


def tiles(along: np.ndarray, residents: int, reach: float) -> Iterator[tuple[slice, slice]]:
    """Sets of rows to compare.  The first ``residents`` rows have their home in the
    cell, the others in the one below; ``along`` is ascending in both.  Rows of the
    cell below are left to their own cell, so only residents have the first place."""
    for start in range(0, residents, ROWS_AT_ONCE):
        end = min(start + ROWS_AT_ONCE, residents)
        low, high = along[start] - reach, along[end - 1] + reach
        upto = np.searchsorted(along[:residents], high, side="right")
        first = residents + np.searchsorted(along[residents:], low)
        last = residents + np.searchsorted(along[residents:], high, side="right")
        for one, other in ((start, upto), (first, last)):
            for at in range(int(one), int(other), ROWS_AT_ONCE):
                yield slice(start, end), slice(at, min(at + ROWS_AT_ONCE, int(other)))


def compare_cell(table: pa.Table, cosine: float) -> pa.RecordBatch:
    """All links that count in one cell: for each linked vector the number of
    its links and the smallest id that it reaches here."""
    size, block, cell, split = (table[key][0].as_py() for key in MEETING)
    ids, home, own = (table[name].to_numpy() for name in ("id", "home", "own"))
    unit = _unit_rows(table["vector"], size)
    turned = unit @ rotation(size)
    starts = np.arange(0, size, BLOCK_DIMS)
    shares = block_shares(size, cosine)
    # Along the block's second axis the rows are in order, so each set of rows
    # is compared with those within reach only.
    axis = min(starts[block] + 1, size - 1)
    order = np.lexsort((turned[:, axis], home != cell))
    residents = int((home == cell).sum())
    ids, own, unit, turned = (part[order] for part in (ids, own, unit, turned))
    here = turned[:, starts[block] : starts[block] + BLOCK_DIMS]
    norms, ones = (here**2).sum(axis=1, keepdims=True), np.ones((len(ids), 1))
    # One product of these gives all squared distances in the block.
    one_side = np.hstack([-2 * here, norms, ones]).astype(np.float32)
    other_side = np.hstack([here, ones, norms]).astype(np.float32)
    links = np.zeros(len(ids), np.int64)
    label = np.arange(len(ids))
    for some, others in tiles(turned[:, axis], residents, np.sqrt(shares[block]) + SLACK):
        apart = one_side[some] @ other_side[others].T
        left, right = np.divmod(np.flatnonzero(apart.ravel() <= shares[block] + SLACK), apart.shape[1])
        left, right = left + some.start, right + others.start
        keep = left < right
        keep &= (own[left] != own[right]) == (split[0] != split[1])
        left, right = left[keep], right[keep]
        for at in range(0, len(left), 100_000):
            a, b = left[at : at + 100_000], right[at : at + 100_000]
            close = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
            a, b = a[close], b[close]
            within = np.add.reduceat((turned[a] - turned[b]) ** 2, starts, axis=1) <= shares
            first = within.argmax(axis=1) == block
            a, b = a[first], b[first]
            links += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            moved = np.flatnonzero(label != np.arange(len(ids)))
            label = local_labels(len(ids), np.r_[a, moved], np.r_[b, label[moved]])
    lowest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(lowest, label, ids)
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[found]), pa.array(links[found]), pa.array(lowest[label[found]])], ["node", "links", "other"]
    )


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links (the
    other vectors of at least this cosine), component_id (the smallest vec_id
    that links reach, itself included) and kept, whether that is its own.
    Vectors that are null, empty or zero, that hold a null, NaN or infinite
    component, or whose id is null link with nothing, nor do vectors of
    different lengths.  Ids must be unique."""
    ship_package(vectors.sparkSession)
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.where("vec_id is not null").where(finite & F.exists(value, lambda x: x != 0))
    usable = usable.select(F.col("vec_id").cast("bigint").alias("id"), value.alias("vector"))
    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = usable.mapInArrow(
        lambda batches: _place(batches, cosine),
        f"id bigint, vector {kind}, size bigint, block bigint, home bigint",
    )
    # Neighbours along the axis lie in the same cell or the next, so each vector
    # goes to both; a pair meets for good in the higher of its two home cells.
    cells = F.explode(F.array(F.col("home"), F.col("home") + 1)).alias("cell")
    counts = placed.select("size", "block", cells).groupBy("size", "block", "cell").count()
    counts = counts.withColumn("splits", F.ceil(F.col("count") / CELL_ROWS)).drop("count")
    counts = materialize(counts, "vector-cells")
    dealt = placed.select("*", cells).join(F.broadcast(counts), ["size", "block", "cell"])
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("id"), F.col("splits")))
    others = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("splits") - 1),
        lambda other: F.array(F.least("own", other), F.greatest("own", other)),
    )
    dealt = dealt.withColumn("split", F.explode(others)).withColumn("task", F.xxhash64(*MEETING))
    met = dealt.drop("splits").repartition("task").sortWithinPartitions("task")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["task"]):
            ends = np.flatnonzero(np.diff(table["task"].to_numpy())) + 1
            for start, end in zip([0, *ends.tolist()], [*ends.tolist(), len(table)]):
                yield compare_cell(table.slice(start, end - start), cosine)

    found = materialize(met.mapInArrow(compare, "node bigint, links bigint, other bigint"), "vector-links")
    counted = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = smallest_reachable(found.select("node", "other"))
    classes = classes.withColumnRenamed("node", "member")
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(counted, F.col("vec_id") == F.col("node"), "left")
        .join(classes, F.col("vec_id") == F.col("member"), "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
        )
    )
