"""Packing of tokenized documents into training sequences of one length.

Each task packs its documents in bounded chunks.  Documents longer than a
sequence are cut first and nothing is dropped.  The pieces go, longest first,
to the open sequence with the least room that still fits them (best fit
decreasing); a segment tree over the room left finds it in log n steps."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from fxpanel.session import ship_package

#: Split pattern of the byte-level vocabularies, for the tiktoken library.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Tokens that a task packs together; bounds its memory.
TOKENS_AT_ONCE = 8_000_000

PACKED_SCHEMA = (
    "ids binary, n_tokens int, segment_ends array<int>, doc_ids array<bigint>, first_positions array<int>"
)


def best_fit_decreasing(sizes: np.ndarray, room: int) -> np.ndarray:
    """The bin of each item, for items of 1 to ``room`` and bins of ``room``.

    Bins with equal room are interchangeable, so the tree's leaves are amounts
    of room, not bins: a leaf holds how many open bins have that much, and the
    search goes to the first non-empty leaf from the item's size on."""
    leaves = 1 << room.bit_length()
    tree = [0] * (2 * leaves)
    bins_with: list[list[int]] = [[] for _ in range(room + 1)]

    def change(left: int, by: int) -> None:
        node = leaves + left
        while node:
            tree[node] += by
            node >>= 1

    def least_room(size: int) -> int:
        """The least room of at least ``size`` in any open bin, or 0."""
        node = leaves + size
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return 0
            node += 1
        while node < leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - leaves

    chosen = np.empty(len(sizes), np.int64)
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        left = least_room(size)
        if left:
            place = bins_with[left].pop()
            change(left, -1)
        else:
            place, left = opened, room
            opened += 1
        chosen[item] = place
        if left > size:
            bins_with[left - size].append(place)
            change(left - size, 1)
    return chosen


def pack(ids: list[np.ndarray], doc_ids: list[int | None], length: int, padding: int) -> pa.RecordBatch:
    """Pack the token ids of some documents; see :func:`pack_documents`."""
    pieces = [
        (doc, start, min(start + length, len(tokens)))
        for doc, tokens in enumerate(ids)
        for start in range(0, len(tokens), length)
    ]
    place = best_fit_decreasing(np.array([end - start for _, start, end in pieces], np.int64), length)
    rows: list[list[tuple[int, int, int]]] = [[] for _ in range(int(place.max(initial=-1)) + 1)]
    for piece, row in zip(pieces, place.tolist()):
        rows[row].append(piece)
    matrix = np.full((len(rows), length), padding, "<u4")
    ends, docs, firsts = [], [], []
    for line, row in zip(matrix, rows):
        filled, own = 0, []
        for doc, start, end in row:
            line[filled : filled + end - start] = ids[doc][start:end]
            filled += end - start
            own.append(filled)
        ends.append(own)
        docs.append([doc_ids[doc] for doc, _, _ in row])
        firsts.append([start for _, start, _ in row])
    return pa.RecordBatch.from_arrays(
        [
            pa.array([line.tobytes() for line in matrix], pa.binary()),
            pa.array([own[-1] for own in ends], pa.int32()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array(docs, pa.list_(pa.int64())),
            pa.array(firsts, pa.list_(pa.int32())),
        ],
        ["ids", "n_tokens", "segment_ends", "doc_ids", "first_positions"],
    )


def pack_documents(documents: DataFrame, ranks_path: str, length: int = 2048) -> DataFrame:
    """Tokenize ``documents`` and pack them into sequences of ``length`` ids.

    One row per sequence: ids, exactly ``length`` little-endian unsigned 32-bit
    integers, padded at the end with the first id beyond the vocabulary;
    n_tokens without padding; and per segment segment_ends (cumulative lengths),
    doc_ids, and first_positions, the offset of the segment in its document.
    Positions restart at every segment; a first position above 0 marks the
    continuation of an overlong document.  The integer columns of all rows
    together give back every token of every document once.  Null and empty
    texts have no tokens and so no segment; repeated rows are packed each."""
    spark = documents.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    shared = spark.sparkContext.broadcast(ranks)
    padding = max(ranks.values()) + 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        held: list[np.ndarray] = []
        owners: list[int | None] = []
        tokens = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = coder.encode_to_numpy(text.as_py() or "", disallowed_special=())
                held.append(ids)
                owners.append(doc_id.as_py())
                tokens += len(ids)
                if tokens >= TOKENS_AT_ONCE:
                    yield pack(held, owners, length, padding)
                    held, owners, tokens = [], [], 0
        if tokens:
            yield pack(held, owners, length, padding)

    return documents.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(pack_batches, PACKED_SCHEMA)
