"""Byte-level BPE encoding of documents, and decoding back to their bytes.

Encoding folds the ranked merges over the byte arrays of the distinct words of
a batch (see :mod:`fxpanel.llm.bpe`).  Decoding is a Spark higher-order
function: it looks every id up in a literal array of binary pieces and joins
them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpanel.llm.bpe import Vocabulary, slices
from fxpanel.session import ship_package


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per row of ``documents``: doc_id, ids (array<int>; empty for a
    null or empty text) and ids_sha256, the digest of the ids as little-endian
    unsigned 32-bit integers, which tells whether two runs agree."""
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids, counts = shared.value.encode(part["text"])
                ids, ends = ids.astype("<i4"), np.r_[0, np.cumsum(counts)]
                digests = [hashlib.sha256(ids[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], lists, pa.array(digests, pa.string())], ["doc_id", "ids", "ids_sha256"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        encode_batches, f"doc_id {kind}, ids array<int>, ids_sha256 string"
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """The bytes that an array of token ids stands for; no ids give no bytes."""
    pieces = [""] * vocabulary.size
    for token, i in vocabulary.tokens.items():
        pieces[i] = token.hex()
    table = F.split(F.lit(",".join(pieces)), ",")  # folds into one literal array
    return F.unhex(F.array_join(F.transform(ids, lambda i: F.get(table, i)), ""))
