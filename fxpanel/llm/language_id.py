"""Language of whole documents: multinomial naive Bayes over hashed character
n-grams.

Learning counts the n-grams of every labelled text per language.  The counts fill
one matrix of languages by :data:`BUCKETS`, whatever the number of documents, so
it can be sent to every task; a document's score is the sum of its n-grams'
columns."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.llm.bpe import slices
from fxpanel.session import ship_package

#: Columns of the matrix.  It takes half a megabyte per language.
BUCKETS = 1 << 16

#: Characters of an n-gram; word ends count as one character.
LENGTHS = (1, 2, 3, 4)

#: Added to every count, so an n-gram unseen in a language is only unlikely there.
SMOOTHING = 0.5

#: Result for texts without a letter.
UNDETERMINED = "und"

#: Text bytes whose n-grams are held at once.
BYTES_AT_ONCE = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """Log probability of each bucket by language, and of each language."""

    languages: list[str]
    buckets: np.ndarray
    priors: np.ndarray


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram of lower-case letters, and the text it is in.
    N-grams stay within a word and may take in its ends; whatever is no letter
    separates words."""
    texts = pc.utf8_lower(texts.fill_null(""))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    joined = "\n" + "\n".join(texts.to_pylist()) + "\n"
    chars = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    text = np.r_[0, np.repeat(np.arange(len(sizes)), sizes + 1)]
    letter = _letters()[chars]
    kept = letter | np.r_[True, letter[:-1]]
    chars, text = np.where(letter, chars, 0)[kept].astype(np.uint64), text[kept]
    buckets, owners = [], []
    for length in LENGTHS:
        windows = len(chars) - length + 1
        if windows <= 0:
            continue
        inside = chars[:windows] > 0 if length == 1 else np.ones(windows, bool)
        mixed = np.full(windows, length, np.uint64)
        for place in range(length):
            mixed = (mixed ^ chars[place : place + windows]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            if 0 < place < length - 1:
                inside &= chars[place : place + windows] > 0
        buckets.append((mixed[inside] >> np.uint64(20)) % np.uint64(BUCKETS))
        owners.append(text[min(1, length - 1) :][:windows][inside])
    return np.concatenate(buckets).astype(np.int64), np.concatenate(owners)


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """The model of the texts and languages in ``labelled`` (text, lang).  All
    rows count; those without text or language teach nothing."""
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=BYTES_AT_ONCE):
                langs = part["lang"].dictionary_encode()
                language = langs.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                bucket, text = hashed_ngrams(part["text"])
                # Column BUCKETS counts the documents.
                cell = np.r_[language[text] * (BUCKETS + 1) + bucket, language * (BUCKETS + 1) + BUCKETS]
                cell, n = np.unique(cell, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [langs.dictionary.take(pa.array(cell // (BUCKETS + 1))), pa.array(cell % (BUCKETS + 1), pa.int32()),
                     pa.array(n, pa.int64())],
                    ["lang", "bucket", "n"],
                )

    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counted = rows.select("text", F.col("lang").cast("string").alias("lang")).mapInArrow(
        count, "lang string, bucket int, n bigint"
    )
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    counts = np.zeros((len(languages), BUCKETS + 1))
    place = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    counts[place, table["bucket"].to_numpy()] = table["n"].to_numpy()
    seen = counts[:, :BUCKETS] + SMOOTHING
    return LanguageModel(
        languages,
        np.log(seen / seen.sum(axis=1, keepdims=True)).astype(np.float32),
        np.log(counts[:, BUCKETS] / max(counts[:, BUCKETS].sum(), 1)),
    )


def score_texts(model: LanguageModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's likeliest language and that language's probability;
    -1 and 0 for texts without a letter, or if no language was learned."""
    bucket, text = hashed_ngrams(texts)
    if not model.languages:
        return np.full(len(texts), -1), np.zeros(len(texts))
    scores = np.stack([
        np.bincount(text, row[bucket], len(texts)) + prior for row, prior in zip(model.buckets, model.priors)
    ])
    best = scores.argmax(axis=0)
    share = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
    known = np.bincount(text, minlength=len(texts)) > 0
    return np.where(known, best, -1), np.where(known, share, 0.0)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``documents``: doc_id, lang_pred and score, the
    probability of that language among those learned.  A text that is null or
    has no letter, and every text under a model without languages, gets
    :data:`UNDETERMINED` and 0.  Reads no column but doc_id and text."""
    spark = documents.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*shared.value.languages, UNDETERMINED], pa.string())
        for batch in batches:
            for part in slices(batch, limit=BYTES_AT_ONCE):
                best, share = score_texts(shared.value, part["text"])
                found = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], found, pa.array(share)], ["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
