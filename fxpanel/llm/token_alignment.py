"""Which tokens of two vocabularies cover the same text, and how common each
pairing is in the corpus.

Counting pairs needs every document, and every document needs the counts.  The
pair records therefore travel once there and once back, in bounded pieces:

1. A task aligns a slice of texts and writes a *run*: for every pair of token ids
   the number of documents that link it, sorted by the first vocabulary's id
   and split by that id's remainder over buckets, compressed with zstd.
2. One task per bucket merges its part of all runs through a heap.  Equal pairs
   meet and are counted.  As pairs come in order of the first vocabulary's id,
   the highest count of an id is known as soon as its last pair has passed, and
   each run gets the counts of its pairs back while the merge goes on.
3. Each run adds up the answers over the words of its documents.

A run holds a pair once, however many documents link it, so no bucket grows with
the documents that share a frequent token."""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxpanel.llm.bpe import Vocabulary, slices
from fxpanel.session import materialize, ship_package

#: Text bytes of a run, or one text.
RUN_BYTES = 8_000_000

#: Pairs of a run that are unpacked at once while buckets are merged.
FRAME_PAIRS = 4096

#: Ids of either vocabulary are below this.
ID_LIMIT = 1 << 20

SUMS = ("n_a", "n_b", "n_groups", "n_links")
_DOCUMENT = "struct<doc_id: {kind}, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups: string>"
_LONE_SPACE = regex.compile(r"(?<=\S)(?= \S)")


def pack(*arrays: np.ndarray) -> bytes:
    """Whole-number arrays of one length as a zstd frame."""
    return zstandard.compress(np.stack(arrays).astype(np.int64).T.tobytes("F"), 3)


def unpack(frame: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(frame), np.int64).reshape(columns, -1)


class PieceVocabulary:
    """A sentencepiece model, and the text bytes of each of its ids."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [self._text(i) for i in range(self.processor.get_piece_size())]

    def _text(self, i: int) -> bytes:
        piece = self.processor.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.processor.is_byte(i) else piece.replace("▁", " ").encode()


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of consecutive runs of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class AlignedWords:
    """Distinct words, each with the space before it, aligned in both vocabularies.

    No token crosses a single space between two visible characters, so words are
    aligned on their own.  ``pairs`` are the linked ids of all words, one entry
    per link; ``sums`` the tokens, groups and links of each word; ``bad`` marks
    words that the second vocabulary changes."""

    def __init__(self, words: list[str], first: Vocabulary, second: PieceVocabulary):
        spaced = [" " + word for word in words]
        b_lists = second.processor.encode(words, num_threads=1)
        self.bad = np.array(
            [b"".join(map(second.bytes.__getitem__, ids)) != word.encode() for ids, word in zip(b_lists, spaced)], bool
        )
        if self.bad.any():  # any text in their place; their documents have no tokens
            spaced = [" " if bad else word for bad, word in zip(self.bad, spaced)]
            space = second.processor.piece_to_id("▁")
            b_lists = [[space] if bad else ids for bad, ids in zip(self.bad, b_lists)]
        a, a_in = first.encode_pieces(spaced)
        b_in = np.array([len(ids) for ids in b_lists], np.int64)
        b = np.fromiter((i for ids in b_lists for i in ids), np.int64, b_in.sum())
        a_sizes = np.zeros(first.size, np.int64)
        a_sizes[list(first.tokens.values())] = [len(token) for token in first.tokens]
        a_end, b_end = np.cumsum(a_sizes[a]), np.cumsum(np.array([len(t) for t in second.bytes])[b])
        a_cut, b_cut = np.isin(a_end, b_end), np.isin(b_end, a_end)
        a_group, b_group = np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut
        a_of, b_of = np.bincount(a_group), np.bincount(b_group)
        group_word = np.repeat(np.arange(len(words)), a_in)[a_cut]

        reach = b_of[a_group]
        linked = b[np.repeat((np.cumsum(b_of) - b_of)[a_group], reach) + _within(reach)]
        self.pairs = np.repeat(a, reach) * ID_LIMIT + linked
        links = np.bincount(group_word, a_of * b_of, len(words)).astype(np.int64)
        self.sums = np.stack([a_in, b_in, np.bincount(group_word, minlength=len(words)), links], axis=1)

        # The words' groups as text: ids by commas, | between the sides, ; after a group.
        ids = np.array([str(i) for i in range(max(first.size, len(second.bytes)))], object)
        place = np.r_[2 * a_group, 2 * b_group + 1]
        ends = np.r_[np.where(a_cut, "|", ","), np.where(b_cut, ";", ",")].astype(object)
        order = np.argsort(place, kind="stable")
        tokens = (np.r_[ids[a], ids[b]] + ends)[order]
        starts = np.r_[0, np.cumsum(a_in + b_in)].tolist()
        tokens = tokens.tolist()
        self.groups = ["".join(tokens[i:j]) for i, j in zip(starts, starts[1:])]


def cut_words(text: str) -> list[str]:
    """The independent pieces of `` text``, each without the space before it."""
    words = text.split(" ")
    return words if words == text.split() else [piece[1:] for piece in _LONE_SPACE.split(" " + text)]


def _align(texts: pa.Array, first: Vocabulary, second: PieceVocabulary, buckets: int) -> dict:
    """The run of ``texts``: its documents' sums, their words, the pairs of each
    word, and the pairs with their document counts by bucket."""
    index: dict[str, int] = {}
    codes = []
    for text in texts:
        words = cut_words(text.as_py()) if text.as_py() else []
        codes.append(np.array([index.setdefault(word, len(index)) for word in words], np.int64))
    aligned = AlignedWords(list(index), first, second)
    codes = [c if not aligned.bad[c].any() else c[:0] for c in codes]
    sums = np.array([aligned.sums[c].sum(axis=0) for c in codes]).reshape(-1, len(SUMS))
    groups = ["".join(map(aligned.groups.__getitem__, c.tolist()))[:-1] for c in codes]

    # Pairs in the order in which the buckets are merged and answered.
    bucket = (aligned.pairs // ID_LIMIT) % buckets
    keys, place = np.unique(np.stack([bucket, aligned.pairs]), axis=1, return_inverse=True) if len(bucket) else (
        np.empty((2, 0), np.int64), bucket)
    place = place.ravel()
    links = aligned.sums[:, 3]
    starts = np.cumsum(links) - links
    in_documents = np.zeros(keys.shape[1], np.int64)
    words_of = []
    for c in codes:
        word, times = np.unique(c, return_counts=True)
        words_of.append((word, times))
        reach = links[word]
        in_documents[np.unique(place[np.repeat(starts[word], reach) + _within(reach)])] += 1
    used = in_documents > 0
    edges = np.searchsorted(keys[0], np.arange(buckets + 1))
    parts = []
    for i, j in zip(edges, edges[1:]):
        chosen = np.flatnonzero(used[i:j]) + i
        pairs, counts = keys[1, chosen], in_documents[chosen]
        parts.append([pack(pairs[k : k + FRAME_PAIRS], counts[k : k + FRAME_PAIRS]) for k in range(0, len(pairs), FRAME_PAIRS)])
    word = np.concatenate([w for w, _ in words_of])
    times = np.concatenate([t for _, t in words_of])
    place = np.where(used[place], (np.cumsum(used) - 1)[place], -1)
    return {
        "sums": sums, "groups": groups, "parts": parts, "words": pack(word, times),
        "words_in": pack(np.array([len(w) for w, _ in words_of])), "links": pack(links), "places": pack(place),
    }


def _counted(frames: list[bytes], run: int) -> Iterator[tuple[int, int, int]]:
    for frame in frames:
        pairs, counts = unpack(frame, 2)
        yield from zip(pairs.tolist(), counts.tolist(), [run] * len(pairs))


def merge_runs(runs: dict[int, list[bytes]]) -> Iterator[tuple[int, int, bytes]]:
    """Counts every pair over all ``runs`` and answers each run in the order of its
    own pairs: (run, number of the answer, frame of counts and best flags).  A
    pair is best if none of the same first id has a higher count."""
    answers: dict[int, list[tuple[int, bool]]] = {run: [] for run in runs}
    sent = dict.fromkeys(runs, 0)

    def send(run: int) -> tuple[int, int, bytes]:
        sent[run] += 1
        return run, sent[run], pack(*np.array(answers[run], np.int64).T)

    merged = heapq.merge(*(_counted(frames, run) for run, frames in runs.items()))
    for _, of_id in groupby(merged, key=lambda row: row[0] // ID_LIMIT):
        totals = []
        for _, same in groupby(of_id, key=lambda row: row[0]):
            members = list(same)
            totals.append((sum(n for _, n, _ in members), [run for _, _, run in members]))
        most = max(total for total, _ in totals)
        for total, members in totals:
            for run in members:
                answers[run].append((total, total == most))
                if len(answers[run]) == FRAME_PAIRS:
                    yield send(run)
                    answers[run] = []
    yield from (send(run) for run in runs if answers[run])


def _sums_back(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Best links and summed counts of each document of a run."""
    frames = [frame["frame"] for frame in sorted(row["answers"] or [], key=lambda f: (f["bucket"], f["number"]))]
    answers = np.concatenate([unpack(frame, 2) for frame in frames], axis=1) if frames else np.zeros((2, 0), np.int64)
    (links,), (place,), (words_in,) = (unpack(row[name], 1) for name in ("links", "places", "words_in"))
    word, times = unpack(row["words"], 2)
    found = np.c_[answers, np.zeros(2, np.int64)][:, place]  # -1: of words in no document that has tokens
    totals = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(found, axis=1)], axis=1)
    ends = np.cumsum(links)
    of_word = totals[:, ends] - totals[:, ends - links]
    running = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(of_word[:, word] * times, axis=1)], axis=1)
    ends = np.cumsum(words_in)
    count_sum, n_best = running[:, ends] - running[:, ends - words_in]
    return n_best, count_sum


def align_tokens(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """One row per row of ``documents``: doc_id, the tokens n_a and n_b of a space
    and the text in both vocabularies, n_groups (stretches between the places
    where both end a token), n_links (pairs of tokens that share a stretch), n_best
    (links whose pair no pair of the same first id exceeds), count_sum (over the
    links, the documents that link the pair), and groups_sha256, the digest of
    ``a1,a2|b1;a3|b2,b3``.

    ``byte_level`` is a model of the tokenizers library, ``pieces`` one of
    sentencepiece, both read by the driver.  Special tokens in a text are plain
    text.  A text that is null or empty, or that the second vocabulary does not
    give back unchanged, has no tokens: all numbers are 0 and the digest is ''.
    Repeated rows count as documents of their own."""
    spark = documents.sparkSession
    ship_package(spark)
    with open(pieces, "rb") as file:
        shared = spark.sparkContext.broadcast((Vocabulary.from_json(byte_level), file.read()))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    field = documents.schema["doc_id"]
    kind = field.dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = shared.value[0], PieceVocabulary(shared.value[1])
        numbers = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in slices(batch, limit=RUN_BYTES):
                run = _align(part["text"], first, second, buckets)
                digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in run["groups"]]
                columns = [part["doc_id"], *(pa.array(c, pa.int64()) for c in run["sums"].T), pa.array(digests, pa.string())]
                rows = pa.StructArray.from_arrays(columns, ["doc_id", *SUMS, "groups"])
                whole = [next(numbers)], [run["parts"]], [run["words"]], [run["words_in"]], [run["links"]], [run["places"]]
                types = pa.int64(), pa.list_(pa.list_(pa.binary())), *[pa.binary()] * 4
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, whole, types), pa.ListArray.from_arrays([0, len(rows)], rows)],
                    ["run", "parts", "words", "words_in", "links", "places", "documents"],
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task may hold several buckets; each is merged on its own.
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket, parts in groupby(rows, key=lambda row: row["bucket"]):
            for run, number, frame in merge_runs({row["run"]: row["frames"] for row in parts}):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run]), pa.array([bucket], pa.int32()), pa.array([number], pa.int32()), pa.array([frame])],
                    ["run", "bucket", "number", "frame"],
                )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                n_best, count_sum = _sums_back(one.drop_columns(["documents"]).to_pylist()[0])
                found = dict(zip(names, one["documents"].flatten().flatten()))
                found |= {"n_best": pa.array(n_best, pa.int64()), "count_sum": pa.array(count_sum, pa.int64())}
                yield pa.RecordBatch.from_arrays([found[name] for name in result.names], result.names)

    names = ["doc_id", *SUMS, "groups_sha256"]
    result = T.StructType([
        T.StructField("doc_id", field.dataType),
        *(T.StructField(name, T.LongType()) for name in (*SUMS, "n_best", "count_sum")),
        T.StructField("groups_sha256", T.StringType()),
    ])
    runs = materialize(
        documents.select("doc_id", "text").mapInArrow(
            align,
            "run bigint, parts array<array<binary>>, words binary, words_in binary, links binary, places binary, "
            f"documents array<{_DOCUMENT.format(kind=kind)}>",
        ),
        "token-pairs",
    )
    parts = runs.select("run", F.posexplode("parts").alias("bucket", "frames")).where(F.size("frames") > 0)
    answers = parts.repartition(buckets, "bucket").sortWithinPartitions("bucket", "run").mapInArrow(
        merge, "run bigint, bucket int, number int, frame binary"
    )
    answers = answers.groupBy("run").agg(F.collect_list(F.struct("bucket", "number", "frame")).alias("answers"))
    return runs.drop("parts").join(answers, "run", "left").mapInArrow(finish, result)
