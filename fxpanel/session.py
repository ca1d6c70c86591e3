"""Where a job may write: the shared checkpoint folder of the cluster.

Jobs never pick a machine-local folder.  They read ``spark.checkpoint.dir``
from the session and create their own uniquely named sub-folders below it.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


LOCAL_FALLBACK = "fxpanel-checkpoint"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    A session in local mode without one (a laptop or a test) gets a stable
    folder in the system temporary directory; on a cluster a missing setting
    is an error, because executors cannot share a machine-local folder."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends its own uuid folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if spark.sparkContext.master.startswith("local"):
        return os.path.join(tempfile.gettempdir(), LOCAL_FALLBACK)
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def ensure_checkpointing(spark: SparkSession) -> str:
    """Make sure ``SparkContext.checkpoint`` works (used by ``checkpoint()``
    and by long MLlib fits) and return the shared folder."""
    base = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder for one job run's outputs."""
    base = ensure_checkpointing(spark)
    return f"{base}/fxpanel-runs/{purpose}-{uuid.uuid4().hex[:12]}"


def model_root(spark: SparkSession) -> str:
    """Folder holding trained models, one sub-folder per training input."""
    return f"{ensure_checkpointing(spark)}/fxpanel-models"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, as ``--py-files``
    would: zip it once per application and add it with ``addPyFile``, which
    Spark distributes to every executor."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import shutil

    root = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="fxpanel-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "fxpanel"), "zip", os.path.dirname(root), "fxpanel")
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def materialize(df, purpose: str):
    """Write a DataFrame that later steps read more than once to the shared
    checkpoint folder and return the written table.  This cuts its lineage,
    so a lost executor never recomputes the windows behind it, and each
    later read is a plain scan."""
    spark = df.sparkSession
    path = f"{new_run_folder(spark, purpose)}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
