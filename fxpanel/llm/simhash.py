"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few differing bits are found by a generalised pigeonhole
search.  The 64 bits are dealt into partitions, bits that go together into the
same one.  Each partition gets its own distance threshold so that any two
fingerprints in reach agree within the threshold of at least one partition.
Dynamic programming picks the thresholds that give the fewest estimated
candidates; the candidates are then verified on all bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.llm.components import local_labels, smallest_reachable, whole_groups
from fxpanel.llm.tables import row_key
from fxpanel.session import materialize, ship_package

BITS = 64

#: Shingle hashes whose bits are counted at once; bounds memory for long texts.
HASHES_AT_ONCE = 65_536

#: Each fingerprint is compared with the others of a block of this size to
#: estimate how many candidates a partition would give.
ESTIMATE_BLOCK = 512

#: Cost of one shuffled probe in candidate comparisons.
PROBE_COST = 100.0

#: Members of one bucket that a task compares; larger buckets are split.
BUCKET_ROWS = 20_000

#: Links that a task holds before it contracts them.
LINKS_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles: a bit is set if more than half of the
    shingle hashes (XXH64, seed 42, repeats counted) have it.  Words are
    separated by ASCII white space and A-Z count as lower case.  A text with
    fewer words is one shingle; one without words has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.r_[0, ends[:-1] + 1].tolist()
    last = ends[shingle - 1 :].tolist() or [len(joined)]
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(last), HASHES_AT_ONCE):
        spans = zip(starts[at : at + HASHES_AT_ONCE], last[at : at + HASHES_AT_ONCE])
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], 42) for a, b in spans])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(last)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint as signed long) for each row."""
    ship_package(documents.sparkSession)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), shingle) for text in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"]
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(compute, f"doc_id {kind}, fingerprint bigint")


def _bit_table(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.astype(">i8").view(np.uint8).reshape(-1, 8), axis=1).astype(np.float64)


def _summed(distinct: DataFrame, measure, width: int) -> np.ndarray:
    """Sum over all tasks of an array of ``width`` numbers that ``measure``
    computes from each batch of fingerprints."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width)
        for batch in batches:
            total += measure(batch["fingerprint"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["i", "value"])

    rows = distinct.select("fingerprint").mapInArrow(sums, "i bigint, value double")
    result = np.zeros(width)
    for row in rows.groupBy("i").sum("value").collect():
        result[row[0]] = row[1]
    return result


def deal_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Bits 0..63 (0 is the highest) in ``parts`` groups of near equal size.
    A group grows by the bit that correlates most with its members."""
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = (BITS - sum(map(len, groups))) // (parts - part)
        rest = sorted(free)
        group = [rest[int(np.argmax(together[np.ix_(rest, rest)].sum(axis=1)))]]
        free.discard(group[0])
        while len(group) < size:
            rest = sorted(free)
            group.append(rest[int(np.argmax(together[np.ix_(rest, group)].sum(axis=1)))])
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allot_thresholds(costs: np.ndarray, distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds for partitions: ``costs[i, t + 1]`` is the cost of
    threshold t in partition i, where -1 leaves the partition out.  Two
    fingerprints in reach share a partition within its threshold when all
    (t + 1) add up to distance + 1."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for row in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for step in range(min(len(row), distance + 2 - total)):
                offer = (cost + row[step], [*chosen, step - 1])
                if total + step not in reached or offer[0] < reached[total + step][0]:
                    reached[total + step] = offer
        best = reached
    return best[distance + 1]


def plan_search(distinct: DataFrame, count: int, distance: int) -> list[tuple[int, list[int]]]:
    """(mask, masks to flip) of every partition that is searched."""
    both = _summed(distinct, lambda v: (_bit_table(v).T @ _bit_table(v)).ravel(), BITS * BITS).reshape(BITS, BITS)
    share = np.diag(both) / count
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    together = np.abs(both / count - np.outer(share, share)) / np.outer(spread, spread)
    choices = [deal_bits(together, parts) for parts in range(2, distance + 2)]
    groups = [group for choice in choices for group in choice]
    masks = np.array([sum(1 << (BITS - 1 - bit) for bit in group) for group in groups], np.uint64)

    def near(values: np.ndarray) -> np.ndarray:
        """Pairs by partition and distance, and all pairs compared."""
        found = np.zeros((len(masks) + 1, distance + 1))
        for at in range(0, len(values), ESTIMATE_BLOCK):
            block = values[at : at + ESTIMATE_BLOCK].view(np.uint64)
            apart = (block[:, None] ^ block)[np.triu_indices(len(block), 1)]
            found[-1, 0] += len(apart)
            for i, mask in enumerate(masks):
                found[i] += np.bincount(np.bitwise_count(apart & mask), minlength=BITS + 1)[: distance + 1]
        return found.ravel()

    pairs = _summed(distinct, near, (len(masks) + 1) * (distance + 1)).reshape(-1, distance + 1)
    scale = count * (count - 1) / 2 / max(1.0, pairs[-1, 0])
    plans, at = [], 0
    for choice in choices:
        costs = np.zeros((len(choice), distance + 2))
        for i, group in enumerate(choice):
            probes = np.cumsum([_choose(len(group), t) for t in range(distance + 1)])
            costs[i, 1:] = PROBE_COST * count * probes + scale * np.cumsum(pairs[at + i])
        plans.append((*allot_thresholds(costs, distance), at, choice))
        at += len(choice)
    _, thresholds, at, choice = min(plans, key=lambda plan: plan[0])
    return [
        (int(masks[at + i]), [sum(1 << (BITS - 1 - b) for b in flips) for t in range(limit + 1) for flips in combinations(group, t)])
        for i, (group, limit) in enumerate(zip(choice, thresholds))
        if limit >= 0
    ]


def _choose(n: int, k: int) -> int:
    result = 1
    for i in range(k):
        result = result * (n - i) // (i + 1)
    return result


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def link_bucket_members(table: pa.Table, distance: int) -> pa.RecordBatch:
    """Verify all pairs within the buckets of a table sorted by bucket.  Returns
    for each linked member the smallest id that its links reach here."""
    ids = table["id"].to_numpy()
    values = table["fingerprint"].to_numpy().view(np.uint64)
    bucket = np.cumsum(np.r_[True, np.any([np.diff(table[k].to_numpy()) != 0 for k in ("part", "key", "split")], axis=0)])
    ends = np.searchsorted(bucket, bucket, side="right")
    nodes, member = np.unique(ids, return_inverse=True)
    left, right, held = [], [], 0
    here = np.arange(len(ids))
    shift = 1
    while len(here := here[here + shift < ends[here]]):
        close = np.bitwise_count(values[here] ^ values[here + shift]) <= distance
        left.append(member[here[close]])
        right.append(member[here[close] + shift])
        held += int(close.sum())
        if held > LINKS_AT_ONCE:
            label = local_labels(len(nodes), np.concatenate(left), np.concatenate(right))
            moved = np.flatnonzero(label != np.arange(len(nodes)))
            left, right, held = [moved], [label[moved]], len(moved)
        shift += 1
    label = np.arange(len(nodes))
    if held:
        label = local_labels(len(nodes), np.concatenate(left), np.concatenate(right))
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[label[moved]])], ["node", "other"])


def near_duplicate_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links (node, other) between ids of ``distinct`` (id, fingerprint) that
    connect all fingerprints within ``distance`` bits of each other."""
    count = distinct.count()
    if count < 2:
        return distinct.selectExpr("id as node", "id as other").limit(0)
    probes = F.array(
        *(
            F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(_signed(mask))).bitwiseXOR(F.lit(_signed(flip))).alias("key"))
            for i, (mask, flips) in enumerate(plan_search(distinct, count, distance))
            for flip in flips
        )
    )
    probed = distinct.select("id", "fingerprint", F.explode(probes).alias("probe")).select("id", "fingerprint", "probe.*")

    # A bucket of more than BUCKET_ROWS members is dealt into splits, and every
    # pair of splits is compared by a task of its own.
    large = probed.groupBy("part", "key").count().where(F.col("count") > BUCKET_ROWS)
    large = large.withColumn("splits", F.ceil(F.col("count") / BUCKET_ROWS).cast("int")).drop("count")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("splits")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("splits") - 1),
        lambda other: F.least(own, other) * F.col("splits") + F.greatest(own, other),
    )
    dealt = probed.join(F.broadcast(large), ["part", "key"], "left").withColumn(
        "split", F.explode(F.when(F.col("splits").isNull(), F.array(F.lit(0))).otherwise(pairs))
    )
    bucketed = dealt.select("part", "key", "split", "id", "fingerprint").repartition("part", "key", "split")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["part", "key", "split"]):
            yield link_bucket_members(table, distance)

    return bucketed.sortWithinPartitions("part", "key", "split").mapInArrow(link, "node bigint, other bigint")


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row per row of ``documents``: doc_id, fingerprint (signed long) and
    component_id, the smallest doc_id that links of at most ``distance``
    differing bits reach from it, itself included.  Null, empty and blank
    texts have fingerprint 0 and link like any other.  Rows with a null
    doc_id take the component of their fingerprint, which is null if no other
    row has it."""
    prints = materialize(fingerprints(documents, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").cast("bigint").alias("id"))
    distinct = materialize(distinct, "distinct-fingerprints")
    linked = smallest_reachable(near_duplicate_links(distinct.where("id is not null"), distance))
    classes = distinct.join(linked, distinct["id"] == linked["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first_of_groups(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``documents`` with one document of each group of :func:`near_duplicates`:
    that with the smallest doc_id.  Rows that repeat both id and text are kept
    once.  Rows with a null id are not compared by fingerprint and stay."""
    found = near_duplicates(documents, shingle, distance)
    dropped = found.where("doc_id <> component_id").select("doc_id").distinct()
    kept = documents.join(dropped, "doc_id", "left_anti").withColumn("__key", row_key())
    return kept.dropDuplicates(["__key"]).select(*documents.columns)
