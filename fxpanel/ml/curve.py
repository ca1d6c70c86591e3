"""Accuracy after every boosting round, and early stopping on that curve.

A boosted model's margin after r rounds is ``sum(w_i * tree_i(x))`` over the
first r trees, and its probability of an up move is above 0.5 exactly when
that margin is positive.  Each task adds tree after tree to the margins of its
rows and emits only per-round counts of correct rows, which Spark sums across
tasks.  The work is one pass over the rows, and the only thing shipped to tasks
is the model itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanel.ml.boosting import level_trees, row_matrix
from fxpanel.ml.training import DirectionModel
from fxpanel.session import ship_package


def accuracy_curve(
    spark: SparkSession, model: DirectionModel, rows: DataFrame, group: str, label: str = "target"
) -> DataFrame:
    """Per ``group`` value and round r = 1..T: rows, and rows whose
    prediction from the first r trees equals the label."""
    trees, width = level_trees(model.classifier), model.classifier.numFeatures
    df = rows.select(F.col(group).cast("string").alias("_group"), F.col(label).cast("int").alias("_label"), *model.features)
    df = PipelineModel(model.pipeline.stages[:-1]).transform(df)
    df = df.select("_group", "_label", vector_to_array("features").alias("_features"))

    def per_round(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["_group"].dictionary_encode(null_encoding="encode")
            place, names = groups.indices.to_numpy(), groups.dictionary
            vectors, up = row_matrix(batch["_features"], width), batch["_label"].to_numpy(zero_copy_only=False)
            margin, correct = np.zeros(len(up)), []
            for tree in trees:
                margin += tree.margins(vectors)
                correct.append(np.bincount(place[(margin > 0) == up], minlength=len(names)))
            rounds = np.arange(1, len(trees) + 1, dtype=np.int32)
            sizes = np.bincount(place, minlength=len(names))
            yield pa.RecordBatch.from_arrays(
                [
                    names.take(pa.array(np.tile(np.arange(len(names)), len(trees)))),
                    pa.array(np.repeat(rounds, len(names))),
                    pa.array(np.tile(sizes, len(trees))),
                    pa.array(np.concatenate(correct)),
                ],
                ["_group", "round", "n", "correct"],
            )

    ship_package(spark)
    counts = df.mapInArrow(per_round, "_group string, round int, n bigint, correct bigint")
    return counts.groupBy("_group", "round").agg(F.sum("n").alias("n"), F.sum("correct").alias("correct"))


def train_eval_curve(spark: SparkSession, model: DirectionModel, rows: DataFrame, split: str = "split") -> DataFrame:
    """``(round, train_accuracy, eval_accuracy)`` for every round."""
    counts = accuracy_curve(spark, model, rows, split)
    acc = F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double"))
    wide = counts.groupBy("round").agg(
        F.max(F.when(F.col("_group") == "train", acc)).alias("train_accuracy"),
        F.max(F.when(F.col("_group") == "test", acc)).alias("eval_accuracy"),
    )
    return wide.select(F.col("round").cast("int"), "train_accuracy", "eval_accuracy")


@dataclass(frozen=True)
class StoppingPoint:
    best_iteration: int
    best_eval_accuracy: float
    rounds_run: int
    stopped: bool


def stopping_point(eval_accuracy: list[float], patience: int, max_rounds: int) -> StoppingPoint:
    """Apply the patience rule to a curve (index 0 is round 1).  ``stopped``
    is False when the curve ended before the rule or the cap decided."""
    best_r, best = 0, -1.0
    for r, acc in enumerate(eval_accuracy, start=1):
        if acc > best:
            best_r, best = r, acc
        if r - best_r >= patience or r >= max_rounds:
            return StoppingPoint(best_r, best, r, True)
    return StoppingPoint(best_r, best, len(eval_accuracy), False)
