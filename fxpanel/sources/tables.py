"""Readers for the panel, the scoring batch, the live feed, stored predictions
and the model registry.  Every reader declares its schema, so Parquet
readers prune columns and push filters to the scan, and a file whose key
columns are missing or mistyped fails before any row is produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fxpanel.functions.columns import nan_to_null
from fxpanel.spec import MEASURES

_D = T.DoubleType()
_S = T.StringType()

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("date", _S),
        T.StructField("currency", _S),
        T.StructField("country", _S),
    ]
    + [T.StructField(m, _D) for m in MEASURES]
)

BATCH_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("currency", _S),
        T.StructField("country", _S),
    ]
    + [T.StructField(m, _D) for m in MEASURES]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("currency", _S),
        T.StructField("country", _S),
    ]
    + [T.StructField(m, _D) for m in MEASURES]
    + [T.StructField("received_at", T.TimestampType())]
)

PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("currency", _S),
        T.StructField("country", _S),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("probability", _D),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model_name", _S),
        T.StructField("model_type", _S),
        T.StructField("preset", _S),
        T.StructField("trained_at", T.TimestampType()),
        T.StructField("vol_threshold", _D),
        T.StructField("train_fraction", _D),
        T.StructField("features", T.ArrayType(_S)),
        T.StructField("params", _S),
        T.StructField("notes", _S),
    ]
)

# Columns that a file must carry with exactly the declared type.
PANEL_REQUIRED = ("date", "currency", "country", "pct_change_1d")
BATCH_REQUIRED = ("date", "currency", "country", "pct_change_1d")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(actual: T.StructType, declared: T.StructType, required: tuple[str, ...], what: str) -> None:
    """Raise ``ValueError`` naming the first required column that is absent
    or has another type than declared."""
    fields = {f.name: f.dataType for f in actual.fields}
    wanted = {f.name: f.dataType for f in declared.fields}
    for name in required:
        if name not in fields:
            raise ValueError(f"{what}: required column '{name}' is missing")
        if fields[name] != wanted[name]:
            raise ValueError(
                f"{what}: column '{name}' has type {fields[name].simpleString()}, "
                f"expected {wanted[name].simpleString()}"
            )


def _with_extra(
    spark: SparkSession, path: str, declared: T.StructType, required: tuple[str, ...], what: str
) -> T.StructType:
    """The declared schema followed by the file's further columns, once the
    file's own schema (a footer, no rows) has the required ones."""
    found = spark.read.parquet(path).schema
    check_schema(found, declared, required, f"{what} {path}")
    return T.StructType([*declared.fields, *(f for f in found.fields if f.name not in declared.names)])


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema (no inference, no footer merge)."""
    return spark.read.schema(schema).parquet(path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The raw panel: text date, text keys, six double measures, and any
    further columns of the file as they are.  A file without the key columns or
    the one-day return fails before any row is read."""
    return spark.read.schema(_with_extra(spark, path, PANEL_SCHEMA, PANEL_REQUIRED, "panel")).parquet(path)


def read_raw_batch(spark: SparkSession, path: str) -> DataFrame:
    """The batch as stored, its columns checked as in :func:`read_batch`."""
    return spark.read.schema(_with_extra(spark, path, BATCH_SCHEMA, BATCH_REQUIRED, "batch")).parquet(path)


def read_batch(spark: SparkSession, path: str) -> DataFrame:
    """The batch of new observations to score.

    The file's own schema is checked first (a footer read, no rows), so a
    missing or mistyped key column fails before any scoring.  Declared
    measures are read as doubles with NaN turned into null; columns beyond
    the declared ones pass through unchanged.
    """
    df = read_raw_batch(spark, path)
    return df.select(
        "date",
        "currency",
        "country",
        *[nan_to_null(m).alias(m) for m in MEASURES],
        *df.columns[len(BATCH_SCHEMA.names) :],
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, FEED_SCHEMA)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, PREDICTIONS_SCHEMA)


def read_model_runs(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, MODEL_RUNS_SCHEMA)


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel(spark, table_path(data_dir, "fx_panel"))


def batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batch(spark, table_path(data_dir, "fx_batch"))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "fx_feed"))


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_predictions(spark, table_path(data_dir, "fx_predictions"))


def model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_runs(spark, table_path(data_dir, "model_runs"))


def with_null_measures(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every measure column present."""
    return df.withColumns({m: nan_to_null(m) for m in MEASURES if m in df.columns})

