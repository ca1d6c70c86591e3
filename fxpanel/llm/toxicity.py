"""Toxic documents, found by their highest-scoring passages.

Every word scores its log odds of toxic against clean labelled documents.  A
mixture of two Dirichlet priors keeps words without clear evidence near zero.
Each word also costs a little, so that only passages dense in toxic words add
up.  One linear scan finds all maximal passages of a text.  Extreme-value
statistics tell how many passages of that height chance puts into clean text of
the same length.  That evidence, added up over the passages and calibrated on
the labelled documents, is the document's score; passages that chance hardly
explains are reported."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.llm.bpe import slices
from fxpanel.session import materialize, ship_package

#: Most labelled documents that the model learns from.
LEARNED_DOCUMENTS = 20_000

#: Share of words that are expected to lean to either label, and the weight of
#: the prior on how far they lean, in documents.
LEANING, PRIOR_DOCUMENTS = 0.01, 2.0

#: What each word costs a passage.
DRIFT = 0.2

#: Passages are significant if clean text of the document's length has fewer
#: than this many of their height.
SIGNIFICANT = 0.01

#: Bytes of text whose words are held at once.
BYTES_AT_ONCE = 1 << 20

WORD = re.compile(r"[^\W\d_]+")

PASSAGES = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("height", pa.float64())]))


@dataclass(frozen=True)
class ToxicityModel:
    """``scores`` are the log odds of ``words``.  ``decay`` is the rate at which
    chance passages thin out with height; ``slope`` and ``offset`` turn evidence
    into a probability."""

    words: pa.Array = field(default_factory=lambda: pa.array([], pa.string()))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0))
    decay: float = 1.0
    slope: float = 0.0
    offset: float = -20.0


def passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring passages as (first word, word after the last, height).

    Runs of words above zero are taken in order.  A run joins the nearest
    earlier passage that starts lower in the running total and ends lower too,
    with all between; ``below`` points to the next passage that starts lower,
    which keeps the scan linear."""
    totals = np.r_[0.0, np.cumsum(scores)]
    edges = np.flatnonzero(np.diff(np.r_[False, scores > 0, False]))
    first: list[int] = []
    last: list[int] = []
    low: list[float] = []
    high: list[float] = []
    below: list[int] = []
    runs = zip(edges[::2].tolist(), edges[1::2].tolist(), totals[edges[::2]].tolist(), totals[edges[1::2]].tolist())
    for start, end, base, total in runs:
        while True:
            k = len(low) - 1
            while k >= 0 and low[k] >= base:
                k = below[k]
            if k < 0 or high[k] >= total:
                break
            start, base = first[k], low[k]
            for column in (first, last, low, high, below):
                del column[k:]
        for column, value in ((first, start), (last, end), (low, base), (high, total), (below, k)):
            column.append(value)
    return [(a, b, top - bottom) for a, b, bottom, top in zip(first, last, low, high)]


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts one after the other in lower case, and how many
    each text has."""
    found = [WORD.findall(text or "") for text in texts.to_pylist()]
    words = pa.array([word for row in found for word in row], pa.string())
    return pc.utf8_lower(words), np.array([len(row) for row in found], np.int64)


def _evidence(heights: np.ndarray, size: int, decay: float) -> float:
    """How little chance explains passages in a text of ``size`` words: for each,
    the log of one plus the inverse of the number of such passages that clean
    text of this length would have.  The sum is on a log scale, so no single
    document dominates the calibration."""
    return float(np.log1p(np.logaddexp(0.0, decay * heights - np.log(max(size, 1))).sum()))


def _word_counts(learned: DataFrame) -> DataFrame:
    """(word, toxic, clean, used): texts of either label that have the word, and
    how often clean texts use it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=BYTES_AT_ONCE):
                words, sizes = _words(part["text"])
                coded = words.dictionary_encode()
                code, kinds = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
                toxic = part["toxic"].to_numpy() > 0
                owner = np.repeat(np.arange(len(sizes)), sizes)
                text, word = np.divmod(np.unique(owner * kinds + code), max(kinds, 1))
                columns = (word[toxic[text]], word[~toxic[text]], code[~toxic[owner]])
                counts = [pa.array(np.bincount(column, minlength=kinds)) for column in columns]
                yield pa.RecordBatch.from_arrays([coded.dictionary, *counts], ["word", "toxic", "clean", "used"])

    counted = learned.mapInArrow(count, "word string, toxic bigint, clean bigint, used bigint")
    return counted.groupBy("word").agg(*(F.sum(name).alias(name) for name in ("toxic", "clean", "used")))


def _log_rising(counts: np.ndarray, start: float) -> np.ndarray:
    """Log of start * (start + 1) * ..., with as many factors as each count."""
    factors = np.log(start + np.arange(counts.max(initial=0)))
    return np.r_[0.0, np.cumsum(factors)][counts]


def _log_odds(toxic: np.ndarray, clean: np.ndarray, share: float) -> np.ndarray:
    """Log odds of toxic for words that so many texts of either label have,
    against the odds of ``share``, less the cost of a word.  Most words are split
    between the labels like all others; the rest have a split of their own, with
    a Dirichlet prior around ``share``.  The counts tell how likely each is."""
    ours, theirs = PRIOR_DOCUMENTS * share, PRIOR_DOCUMENTS * (1 - share)
    own = _log_rising(toxic, ours) + _log_rising(clean, theirs) - _log_rising(toxic + clean, PRIOR_DOCUMENTS)
    common = toxic * np.log(share) + clean * np.log(1 - share)
    leaning = np.exp(-np.logaddexp(0.0, common - own + np.log((1 - LEANING) / LEANING)))
    split = leaning * (toxic + ours) / (toxic + clean + PRIOR_DOCUMENTS) + (1 - leaning) * share
    return np.log(split / (1 - split)) - np.log(share / (1 - share)) - DRIFT


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """Rate at which the heights of chance passages thin out: the positive
    solution of E[exp(rate * score)] = 1 for a word of clean text."""
    low, high = 1e-6, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = (shares * np.exp(np.minimum(rate * scores, 600))).sum()
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def _calibrate(found: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small ridge."""
    inputs = np.stack([found, np.ones(len(found))], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (toxic - chance) - 1e-3 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(bend, slope), -2, 2)
    return max(0.0, float(weights[0])), float(weights[1])


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the texts of ``documents`` that ``labels`` (doc_id, toxic)
    marks, at most ``LEARNED_DOCUMENTS`` of them.  Equal texts count once.
    Labels that are null or have no document are ignored; without texts of both
    labels nothing scores.  For the calibration each text is scored without its
    own counts, as a text that the model has not seen."""
    spark = documents.sparkSession
    ship_package(spark)
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNED_DOCUMENTS)
    )
    learned = (
        documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .groupBy("text").agg(F.max("toxic").cast("int").alias("toxic"))
    )
    learned = materialize(learned, "toxicity-texts")
    counts = _word_counts(learned).toArrow()
    toxic, clean, used = (counts[name].to_numpy() for name in ("toxic", "clean", "used"))
    if not toxic.sum() or not clean.sum():
        return ToxicityModel()
    words = counts["word"].combine_chunks()
    share = toxic.sum() / (toxic.sum() + clean.sum())
    scores = _log_odds(toxic, clean, share)
    decay = _decay(scores, used / used.sum())
    unseen = [_log_odds(toxic, np.maximum(clean - 1, 0), share), _log_odds(np.maximum(toxic - 1, 0), clean, share)]
    shared = spark.sparkContext.broadcast((words, unseen, decay))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, unseen, decay = shared.value
        for batch in batches:
            for part in slices(batch, limit=BYTES_AT_ONCE):
                found = []
                for toxic, scores in zip(part["toxic"].to_pylist(), _scored(part["text"], words, *unseen)):
                    own = scores[int(toxic > 0)]
                    heights = np.array([height for *_, height in passages(own)])
                    found.append(_evidence(heights, len(own), decay))
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(found, pa.float64())], ["toxic", "evidence"])

    seen = learned.select("toxic", "text").mapInArrow(measure, "toxic int, evidence double").toPandas()
    curve = _calibrate(seen["evidence"].to_numpy(), (seen["toxic"] > 0).to_numpy(float))
    return ToxicityModel(words, scores, decay, *curve)


def _scored(texts: pa.Array, known: pa.Array, *scores: np.ndarray) -> Iterator[list[np.ndarray]]:
    """For each text the scores of its words, once for each table of scores."""
    words, sizes = _words(texts)
    at = pc.index_in(words, known).fill_null(len(known)).to_numpy(zero_copy_only=False)
    tables = [np.append(table, -DRIFT)[at] for table in scores]
    ends = np.cumsum(sizes).tolist()
    for start, end in zip([0, *ends], ends):
        yield [table[start:end] for table in tables]


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per row of ``documents``: doc_id; score, the probability that it
    is toxic; and passages, the significant toxic ones in text order as (start,
    end, height), in code points with the end exclusive.  Null and empty texts
    have no passage and get the score of a text without toxic words."""
    kind = documents.schema["doc_id"].dataType.simpleString()
    shared = _share(documents, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=BYTES_AT_ONCE):
                chances, found = _judge(part["text"], shared.value)
                spans = [_spans(text, own) for text, own in zip(part["text"], found)]
                columns = [part["doc_id"], pa.array(chances), pa.array(spans, PASSAGES)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "passages"])

    return documents.select("doc_id", "text").mapInArrow(
        score,
        f"doc_id {kind}, score double, passages array<struct<start: bigint, end: bigint, height: double>>",
    )


def _share(documents: DataFrame, model: ToxicityModel):
    spark = documents.sparkSession
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def _judge(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
    """The score and the significant passages, in words, of each text."""
    evidence, significant = [], []
    for (scores,) in _scored(texts, model.words, model.scores):
        found = passages(scores)
        least = np.log(max(len(scores), 1) / SIGNIFICANT) / model.decay
        evidence.append(_evidence(np.array([height for *_, height in found]), len(scores), model.decay))
        significant.append([passage for passage in found if passage[2] > least])
    return 1 / (1 + np.exp(-(model.slope * np.array(evidence, float) + model.offset))), significant


def _spans(text: pa.Scalar, found: list[tuple[int, int, float]]) -> list[dict]:
    """Passages given in words, as spans of the text."""
    if not found:
        return []
    words = [match.span() for match in WORD.finditer(text.as_py())]
    return [{"start": words[a][0], "end": words[b - 1][1], "height": height} for a, b, height in found]


def remove_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.7) -> DataFrame:
    """``documents`` without those that score ``limit`` or more."""
    shared = _share(documents, model)
    names = documents.columns

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The column is found by place, since other columns may differ from it only in case.
            texts = pa.RecordBatch.from_arrays([batch.column(names.index("text"))], ["text"])
            chances = [_judge(part["text"], shared.value)[0] for part in slices(texts, limit=BYTES_AT_ONCE)]
            if chances:
                yield batch.filter(pa.array(np.concatenate(chances) < limit))

    return documents.mapInArrow(keep, documents.schema)
