"""Evaluation of scored rows: accuracy, confident accuracy, per-class report
and confusion matrix.  Every report is one global aggregate of conditional
counts (partial aggregation in each task, one tiny final merge) followed by
arithmetic on that single row, so the cost is one pass over the scores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpanel.functions.columns import is_confident


def confidence_filter(df: DataFrame, probability: str = "probability") -> DataFrame:
    """Keep rows with probability strictly above 0.51 or below 0.49."""
    return df.where(is_confident(probability))


def _correct(label: str, prediction: str) -> Column:
    return (F.col(label) == F.col(prediction)).cast("int")


def accuracy(df: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """One row ``(accuracy, n)``; accuracy is null when there are no rows."""
    return df.agg(
        F.try_divide(F.sum(_correct(label, prediction)).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "accuracy"
        ),
        F.count(F.lit(1)).alias("n"),
    )


def rounded_accuracy(df: DataFrame, label: str = "target", prediction: str = "prediction", digits: int = 4) -> DataFrame:
    """Accuracy rounded half-to-even, as printed reports show it."""
    acc = accuracy(df, label, prediction)
    return acc.select(F.bround("accuracy", digits).alias("accuracy"), "n")


def _cells(df: DataFrame, label: str, prediction: str) -> DataFrame:
    a, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((a == 0) & (p == 0)).alias("tn"),
        F.count_if((a == 0) & (p == 1)).alias("fp"),
        F.count_if((a == 1) & (p == 0)).alias("fn"),
        F.count_if((a == 1) & (p == 1)).alias("tp"),
    )


def confusion_matrix(df: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """All four (actual, predicted) cells, 0 = DOWN and 1 = UP, zeros kept."""
    cells = _cells(df, label, prediction)
    return cells.select(
        F.inline(
            F.array(
                F.struct(F.lit("DOWN").alias("actual"), F.lit("DOWN").alias("predicted"), F.col("tn").alias("n")),
                F.struct(F.lit("DOWN").alias("actual"), F.lit("UP").alias("predicted"), F.col("fp").alias("n")),
                F.struct(F.lit("UP").alias("actual"), F.lit("DOWN").alias("predicted"), F.col("fn").alias("n")),
                F.struct(F.lit("UP").alias("actual"), F.lit("UP").alias("predicted"), F.col("tp").alias("n")),
            )
        )
    )


def _div(a: Column, b: Column) -> Column:
    """a / b with 0 / 0 (and x / 0) giving 0, as report tools do."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(df: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision,
    recall, f1 and support."""
    c = _cells(df, label, prediction)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    total = tn + fp + fn + tp
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    f0 = _div(2 * p0 * r0, p0 + r0)
    f1 = _div(2 * p1 * r1, p1 + r1)
    s0, s1 = tn + fp, fn + tp
    acc = _div(tn + tp, total)
    w0, w1 = _div(s0, total), _div(s1, total)

    def row(name, precision, recall, f1score, support):
        return F.struct(
            F.lit(name).alias("label"),
            precision.cast("double").alias("precision"),
            recall.cast("double").alias("recall"),
            f1score.cast("double").alias("f1"),
            support.cast("bigint").alias("support"),
        )

    return c.select(
        F.inline(
            F.array(
                row("0", p0, r0, f0, s0),
                row("1", p1, r1, f1, s1),
                row("accuracy", F.lit(None), F.lit(None), acc, total),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
                row("weighted avg", p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, total),
            )
        )
    )


def accuracy_summary(df: DataFrame, group: list[str], label: str = "target", prediction: str = "prediction",
                     probability: str = "probability") -> DataFrame:
    """Per group: n, accuracy, confident_n and confident accuracy."""
    correct = F.col(label) == F.col(prediction)
    conf = is_confident(probability)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.count_if(correct).cast("double"), F.count(F.lit(1)).cast("double")).alias("accuracy"),
        F.count_if(conf).alias("confident_n"),
        F.try_divide(F.count_if(correct & conf).cast("double"), F.count_if(conf).cast("double")).alias(
            "confident_accuracy"
        ),
    )
