"""Document likelihoods under a small gated recurrent language model.

The model reads frequent words as ids and all others as one rare word, whose
spelling then gets its smoothed share of the corpus counts, so every text has a
proper probability.  Counts cover all learned documents and are joined where
they are too many to send along.  The output softmax is factored: first the
word's class, then the word within it.  Training is truncated backpropagation
through time over all learned documents: in each pass every task trains on its
own texts from the shared weights, and the results are averaged.  Scoring
carries the state from one window to the next until a document ends."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.llm.bpe import slices
from fxpanel.llm.tables import row_key
from fxpanel.session import materialize, ship_package

#: Word classes and words per class; two ids are the end and the rare word.
CLASSES, CLASS_WORDS = 32, 32
END, RARE = 0, 1
MODEL_WORDS = CLASSES * CLASS_WORDS - 2

#: Units of the recurrent state.
UNITS = 24

#: Most frequent words whose counts every task holds; the rest is joined.
HELD_COUNTS = 100_000

#: Steps per window, passes over the texts, step size.
WINDOW, PASSES, RATE = 32, 3, 0.015

#: Most texts that are read side by side, and the updates that even a short
#: stream of texts gets by reading fewer.
TRAINING_LANES, LEAST_UPDATES = 512, 64

#: Tasks that add up the weights of all others, so the driver reads only as many.
ADDING_TASKS = 8

#: Texts scored side by side.
SCORING_LANES = 2_048

#: Bytes of text whose words are held at once.
BYTES_AT_ONCE = 8 << 20

LOG10 = np.log(10.0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    """Along the last axis, in place.  Halving finds the maximum of short rows
    several times faster than a reduction does."""
    most = x
    while most.shape[1] > 1:
        half = most.shape[1] // 2
        rest = most[:, 2 * half :]
        most = np.maximum(most[:, :half], most[:, half : 2 * half])
        if rest.shape[1]:
            most[:, :1] = np.maximum(most[:, :1], rest)
    x -= most
    x -= np.log(np.exp(x) @ np.ones((x.shape[1], 1), x.dtype))
    return x


class RecurrentModel:
    """A gated recurrent unit over word ids with a class-factored output."""

    def __init__(self, shares: np.ndarray):
        """``shares``: how often each id occurs, for the first output biases."""
        draw = np.random.default_rng(11)
        size = CLASSES * CLASS_WORDS
        shares = np.log(np.maximum(shares, 1e-7)).reshape(CLASSES, CLASS_WORDS)
        total = np.log(np.exp(shares).sum(axis=1))
        self.weights = {
            "input": draw.normal(0, 0.1, (size, 3 * UNITS)),  # update gate, reset gate, candidate
            "state": draw.normal(0, UNITS**-0.5, (UNITS, 3 * UNITS)),
            "class": draw.normal(0, 0.01, (UNITS, CLASSES)),
            "class_bias": total,
            "word": draw.normal(0, 0.01, (CLASSES, UNITS, CLASS_WORDS)),
            "word_bias": shares - total[:, None],
        }
        self.weights = {name: value.astype(np.float32) for name, value in self.weights.items()}

    def step(self, ids: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and the gates that led to it."""
        given, own = self.weights["input"][ids], state @ self.weights["state"]
        gates = _sigmoid(given[:, : 2 * UNITS] + own[:, : 2 * UNITS])
        update, reset = gates[:, :UNITS], gates[:, UNITS:]
        candidate = np.tanh(given[:, 2 * UNITS :] + reset * own[:, 2 * UNITS :])
        return candidate + update * (state - candidate), update, reset, candidate, own[:, 2 * UNITS :]

    def log_probability(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each id after the given state."""
        group, word = np.divmod(ids, CLASS_WORDS)
        rows = np.arange(len(ids))
        result = _log_softmax(states @ self.weights["class"] + self.weights["class_bias"])[rows, group]
        for g in range(CLASSES):
            own = np.flatnonzero(group == g)
            if len(own):
                scores = states[own] @ self.weights["word"][g] + self.weights["word_bias"][g]
                result[own] += _log_softmax(scores)[np.arange(len(own)), word[own]]
        return result

    def _gradients(self, ids: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window (steps x lanes)."""
        w = self.weights
        grads = {name: np.zeros_like(value) for name, value in w.items()}
        states, memory = [state], []
        for now in ids:
            after, *gates = self.step(now, states[-1])
            after = np.where((now == END)[:, None], np.float32(0), after)  # each text starts afresh
            memory.append(gates)
            states.append(after)
        flat, before = ids.ravel(), np.concatenate(states[:-1])
        group, word = np.divmod(flat, CLASS_WORDS)
        scores = np.exp(_log_softmax(before @ w["class"] + w["class_bias"]))
        scores[np.arange(len(flat)), group] -= 1
        scores /= len(flat)
        grads["class"], grads["class_bias"] = before.T @ scores, scores.sum(axis=0)
        back = scores @ w["class"].T
        by_class = np.argsort(group.astype(np.uint8), kind="stable")  # so each class is one slice
        sorted_before, sorted_word = before[by_class], word[by_class]
        within = np.empty_like(sorted_before)
        ends = np.cumsum(np.bincount(group, minlength=CLASSES)).tolist()
        for g, (start, end) in enumerate(zip([0, *ends], ends)):
            if start < end:
                own = sorted_before[start:end]
                scores = np.exp(_log_softmax(own @ w["word"][g] + w["word_bias"][g]))
                scores[np.arange(end - start), sorted_word[start:end]] -= 1
                scores /= len(flat)
                grads["word"][g], grads["word_bias"][g] = own.T @ scores, scores.sum(axis=0)
                np.matmul(scores, w["word"][g].T, out=within[start:end])
        back[by_class] += within
        back = back.reshape(*ids.shape, UNITS)
        update, reset, candidate, own = (np.stack(part) for part in zip(*memory))
        # How candidate, gates and the candidate's part of the state move with the next
        # state: the first three are those of the input weights, the last of the state's.
        moves = np.empty((*ids.shape, 4, UNITS), state.dtype)
        kept = 1 - update
        np.multiply(kept, 1 - candidate * candidate, out=moves[:, :, 0])
        np.multiply(before.reshape(update.shape) - candidate, update * kept, out=moves[:, :, 1])
        np.multiply(moves[:, :, 0], reset, out=moves[:, :, 3])
        np.multiply(moves[:, :, 3], own * (1 - reset), out=moves[:, :, 2])
        later = np.zeros_like(state)
        weights = np.ascontiguousarray(w["state"].T)
        goes_on = (ids != END).astype(state.dtype)[:, :, None]
        for t in range(len(ids) - 1, -1, -1):
            later *= goes_on[t]
            moves[t] *= later[:, None]
            later *= update[t]
            later += moves[t].reshape(-1, 4 * UNITS)[:, UNITS:] @ weights
            later += back[t]
        moves = moves.reshape(-1, 4 * UNITS)
        grads["state"] = before.T @ moves[:, UNITS:]
        order = np.argsort(flat, kind="stable")
        found, first = np.unique(flat[order], return_index=True)
        grads["input"][found] = np.roll(np.add.reduceat(moves[:, : 3 * UNITS][order], first), -UNITS, axis=1)
        return grads, states[-1]

    def train(self, streams: Iterable[np.ndarray]) -> int:
        """One pass over streams of ids, in which each text ends with ``END``,
        with Adam steps.  Returns the number of ids."""
        mean = {name: np.zeros_like(value) for name, value in self.weights.items()}
        square = {name: np.zeros_like(value) for name, value in self.weights.items()}
        count = total = 0
        for stream in streams:
            if not len(stream):
                continue
            total += len(stream)
            lanes = min(TRAINING_LANES, max(1, len(stream) // (WINDOW * LEAST_UPDATES)))
            steps = -(-len(stream) // lanes)
            ids = np.resize(stream, lanes * steps).reshape(lanes, steps).T  # the first ids fill up the last lane
            state = np.zeros((lanes, UNITS), np.float32)
            for start in range(0, steps, WINDOW):
                grads, state = self._gradients(ids[start : start + WINDOW], state)
                count += 1
                norm = np.sqrt(sum(float(np.vdot(g, g)) for g in grads.values()))
                for name, grad in grads.items():
                    grad /= max(1.0, norm)
                    mean[name] += np.float32(0.1) * (grad - mean[name])
                    square[name] += np.float32(0.01) * (grad**2 - square[name])
                    size = np.sqrt(square[name] / np.float32(1 - 0.99**count)) + np.float32(1e-8)
                    self.weights[name] -= np.float32(RATE / (1 - 0.9**count)) * mean[name] / size
        return total

    def score(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each whole text; ``ids`` holds the texts
        one after the other.  Texts of similar length run side by side."""
        result = np.zeros(len(sizes))
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        for at in range(0, len(order), SCORING_LANES):
            lanes = order[at : at + SCORING_LANES]
            state = np.zeros((len(lanes), UNITS), np.float32)
            for first in range(0, int(sizes[lanes[0]]), WINDOW):
                seen, read, owner = [], [], []
                for t in range(first, first + WINDOW):
                    active = int(np.searchsorted(-sizes[lanes], -t, side="left"))  # texts longer than t
                    if not active:
                        break
                    state = state[:active]
                    now = ids[starts[lanes[:active]] + t]
                    seen.append(state)
                    read.append(now)
                    owner.append(lanes[:active])
                    state = self.step(now, state)[0]
                owner = np.concatenate(owner)
                logs = self.log_probability(np.concatenate(seen), np.concatenate(read))
                result += np.bincount(owner, logs, minlength=len(sizes))
        return result


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts one after the other, and how many each text has.
    ASCII white space separates words, and A-Z count as lower case."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten()
    real = pc.not_equal(words, "")
    ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    total = np.r_[0, np.cumsum(real.to_numpy(zero_copy_only=False))]
    return words.filter(real), np.diff(np.r_[0, total[ends]])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in runs of rows whose words fit in memory together."""
    for batch in batches:
        yield from slices(batch, limit=BYTES_AT_ONCE)


def count_words(documents: DataFrame) -> DataFrame:
    """(word, count) over all texts, summed within each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            found = words_of(batch["text"])[0].value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "count"])

    counted = documents.select("text").mapInArrow(count, "word string, count bigint")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def _train(documents: DataFrame, frequent: pa.Array, shares: np.ndarray) -> RecurrentModel:
    """A model trained on all documents.  Each pass is one job whose tasks start
    from the same weights; their results count by the ids they have read."""
    spark = documents.sparkSession
    words_shared = spark.sparkContext.broadcast(frequent)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            words, sizes = words_of(batch["text"])
            at = pc.index_in(words, words_shared.value).fill_null(-1).to_numpy(zero_copy_only=False)
            ids = np.insert(np.where(at < 0, RARE, at + 2), np.cumsum(sizes), END).astype(np.int16)
            offsets = np.r_[0, np.cumsum(sizes + 1)].astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))], ["ids"])

    texts = materialize(documents.select("text").mapInArrow(read, "ids array<smallint>"), "training-ids")
    model = RecurrentModel(shares)
    for _ in range(PASSES):
        shared = spark.sparkContext.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own = deepcopy(shared.value)  # other tasks of this worker read the broadcast too
            total = own.train(batch["ids"].flatten().to_numpy().astype(np.int64) for batch in batches)
            if total:
                flat = np.concatenate([value.ravel() for value in own.weights.values()]).astype(np.float64)
                yield _weighted(total, total * flat)

        trained = texts.mapInArrow(train, "total bigint, weights binary")
        sums = trained.repartition(ADDING_TASKS).mapInArrow(_add, trained.schema).collect()
        mean = sum(np.frombuffer(row.weights) for row in sums) / sum(row.total for row in sums)
        ends = np.cumsum([value.size for value in model.weights.values()])
        for (name, value), part in zip(model.weights.items(), np.split(mean, ends[:-1])):
            model.weights[name] = part.reshape(value.shape).astype(np.float32)
    return model


def _weighted(total: int, weights: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total]), pa.array([weights.tobytes()])], ["total", "weights"])


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of both columns of a task's rows."""
    total, weights = 0, 0.0
    for batch in batches:
        for count, part in zip(batch["total"], batch["weights"]):
            total, weights = total + count.as_py(), weights + np.frombuffer(part.as_buffer())
    if total:
        yield _weighted(total, weights)


def score_documents(documents: DataFrame, learned: DataFrame) -> DataFrame:
    """Log10 likelihoods of all ``documents``, with counts and a model from
    ``learned``.  One row per distinct (doc_id, text): doc_id, n_tokens (words
    and the end), n_known (tokens that ``learned`` has), train_tokens,
    base_score (by add-one counts) and score (by the recurrent model).  Null
    and empty texts are just an end.  ``learned`` may be empty."""
    spark = documents.sparkSession
    ship_package(spark)
    counts = materialize(count_words(learned), "word-counts")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("count"), F.lit(0))).first()
    ends = learned.count()
    tokens, kinds = total + ends, distinct + (ends > 0)
    base_total = np.log10(tokens + kinds + 1)

    top = counts.orderBy(F.desc("count"), "word").limit(HELD_COUNTS).toArrow()
    held, held_counts = top["word"].combine_chunks(), top["count"].to_numpy().astype(np.float64)
    frequent = held.slice(0, MODEL_WORDS)
    common = held_counts[:MODEL_WORDS]
    rare_total = total - common.sum() + distinct - len(common) + 1  # add-one counts of all other words
    shares = np.zeros(CLASSES * CLASS_WORDS)
    shares[: 2 + len(common)] = np.r_[ends + 1, rare_total, common]
    model = _train(learned, frequent, shares / shares.sum()) if ends else RecurrentModel(shares / shares.sum())
    shared = spark.sparkContext.broadcast((model, held, held_counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held, held_counts = shared.value
        logs = np.log10(held_counts + 1)
        for batch in _parts(batches):
            words, sizes = words_of(batch["text"])
            at = pc.index_in(words, held).fill_null(-1).to_numpy(zero_copy_only=False)
            ids = np.where((at < 0) | (at >= MODEL_WORDS), RARE, at + 2)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            found = np.where(at < 0, 0.0, logs[at]) if len(logs) else np.zeros(len(at))

            def sums(values: np.ndarray, owner: np.ndarray = owner, texts: int = len(sizes)) -> np.ndarray:
                return np.bincount(owner, values, minlength=texts)

            rare = ids == RARE
            texts = np.insert(ids, np.cumsum(sizes), END)
            network = model.score(texts, sizes + 1) / LOG10
            rest = words.filter(pa.array(at < 0))
            offsets = np.r_[0, np.cumsum(sums(at < 0))].astype(np.int32)
            columns = {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "n_tokens": pa.array(sizes + 1, pa.int64()),
                "known": pa.array(sums(at >= 0).astype(np.int64)),
                "found": pa.array(sums(found)),
                "network": pa.array(network + sums(np.where(rare, found, 0.0)) - sums(rare) * np.log10(rare_total)),
                "rest": pa.ListArray.from_arrays(pa.array(offsets), rest),
            }
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", row_key().alias("key"), "text").mapInArrow(
        score,
        f"doc_id {kind}, key bigint, n_tokens bigint, known bigint, found double, network double, rest array<string>",
    )
    scored = materialize(scored, "network-scores")
    # Rows that repeat id and text count once, so their other words do as well.
    rest = scored.select("key", F.explode("rest").alias("word")).groupBy("word", "key").agg(F.count("*").alias("n"))
    rest = (
        rest.join(counts, "word")
        .groupBy("key")
        .agg(F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("count") + 1)).alias("more_found"))
    )
    copies = scored.groupBy("key").agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in ("doc_id", "n_tokens", "known", "found", "network")),
    )
    more = F.coalesce(F.col("more_found") / F.col("copies"), F.lit(0.0))
    end_known, end_log = (1, float(np.log10(ends + 1))) if ends else (0, 0.0)
    return copies.join(rest, "key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce(F.col("more_known") / F.col("copies"), F.lit(0)) + end_known)
        .cast("bigint").alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (F.col("found") + more + end_log - F.col("n_tokens") * float(base_total)).alias("base_score"),
        (F.col("network") + more).alias("score"),
    )
