"""Token counts of documents without writing out their tokens.

Most words of a text are one token.  Which vocabulary strings stay whole is
proven once, when the vocabulary is read, by running the merges on each of
them; words of the text that match such a string count as one, and only the
rest goes through the merges (see :mod:`fxpanel.llm.bpe`)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.llm.bpe import Vocabulary, slices
from fxpanel.session import ship_package

#: String that the vocabulary encodes as one token wherever it occurs.
END_OF_TEXT = "<|endoftext|>"


def count_texts(vocabulary: Vocabulary, texts: pa.Array) -> np.ndarray:
    """Tokens of each text; a null text has none.  The text is cut at the
    special string, which is one token itself."""
    if not pc.any(pc.match_substring(texts, END_OF_TEXT)).as_py():
        return vocabulary.count(texts)
    parts = pc.split_pattern(texts.fill_null(""), END_OF_TEXT)
    sizes = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    total = np.r_[0, np.cumsum(vocabulary.count(parts.flatten()))]
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes] + sizes - 1


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """One row per row of ``documents``, in no particular order: doc_id,
    n_bytes (UTF-8), n_tokens, and over_limit, whether it has more than
    ``limit`` tokens.  Null and empty texts have none; a null id stays null.
    ``vocabulary_path`` is a byte-level BPE model of the tokenizers library,
    read by the driver."""
    spark = documents.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(Vocabulary.from_json(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
                counts = count_texts(vocabulary.value, part["text"])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], sizes, pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = documents.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes bigint, n_tokens bigint"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
