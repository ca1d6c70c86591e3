"""Saving, loading and reusing trained direction models.

A model is saved as an MLlib ``PipelineModel`` folder under ``path/name``
plus a one-line JSON side file with the feature names, model type,
volatility threshold and training parameters, so a reloaded model scores
new rows with no other input.  All writes go through Spark's own writers,
so the folder may live on any file system the cluster shares.

``cached_fit`` keys a model by a fingerprint of its training rows and
parameters and reuses a model already trained on exactly those rows: a
scoring job loads what the training job saved instead of fitting again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanel.ml.training import DirectionModel
from fxpanel.session import model_root

META = "fxpanel_meta"
# Version of the model pipeline layout; part of every fingerprint, so a
# change of stages never reuses a model saved by an older layout.
LAYOUT_VERSION = 5


def save_model(spark: SparkSession, model: DirectionModel, path: str, name: str) -> str:
    """Save under ``path/name``, creating folders and replacing a model of
    the same name."""
    full = f"{path.rstrip('/')}/{name}"
    model.pipeline.write().overwrite().save(full)
    meta = {
        "features": model.features,
        "model_type": model.model_type,
        "threshold": model.threshold,
        "params": model.params,
    }
    spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode("overwrite").text(
        f"{full}/{META}"
    )
    return full


def load_model(spark: SparkSession, path: str, name: str | None = None) -> DirectionModel:
    full = path.rstrip("/") if name is None else f"{path.rstrip('/')}/{name}"
    pipeline = PipelineModel.load(full)
    meta = json.loads(spark.read.text(f"{full}/{META}").first()["value"])
    return DirectionModel(pipeline, meta["features"], meta["model_type"], meta["threshold"], meta["params"])


def fingerprint(df: DataFrame, extra: dict) -> str:
    """Order-independent digest of the rows plus the training settings:
    row count and the sum of 64-bit row hashes, one aggregate pass."""
    cols = [F.col(c) for c in sorted(df.columns)]
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h"),
    ).first()
    text = json.dumps(
        {"n": row["n"], "h": str(row["h"]), "layout": LAYOUT_VERSION, **extra}, sort_keys=True, default=str
    )
    return hashlib.sha256(text.encode()).hexdigest()[:24]


def cached_fit(
    spark: SparkSession,
    train: DataFrame,
    settings: dict,
    fit: Callable[[], DirectionModel],
    name: str = "model",
) -> DirectionModel:
    """Load the model trained on these rows with these settings, or fit,
    save and return it.  The side file is written last, so a model without one
    was never finished; any other failure to load is raised."""
    key = fingerprint(train, settings)
    folder = f"{model_root(spark)}/{key}"
    try:
        spark.read.text(f"{folder}/{name}/{META}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        model = fit()
        save_model(spark, model, folder, name)
        return model
    return load_model(spark, folder, name)


def put_in_service(spark: SparkSession, path: str, model_path: str) -> None:
    """Make the saved model at ``model_path`` the one that :func:`load_in_service`
    finds under ``path``.  The switch is one appended row, so a reader sees either
    the former model or the new one, and earlier ones stay for going back."""
    number = _releases(spark, path).agg(F.max("number")).first()[0] or 0
    row = spark.createDataFrame([(number + 1, model_path)], _RELEASE)
    row.coalesce(1).write.mode("append").json(f"{path}/releases")


def load_in_service(spark: SparkSession, path: str) -> DirectionModel:
    """The model last put in service under ``path``."""
    return load_model(spark, _releases(spark, path).orderBy(F.desc("number")).first()["model_path"])


_RELEASE = "number bigint, model_path string"


def _releases(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_RELEASE).json(f"{path}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _RELEASE)
