"""Reading the corpus tables and the columns that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """Content-based key of a document row.  Rows that repeat both the id and
    the text share it, so operators that group by it return them once."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def hash_bucket(doc_id: Column, buckets: int) -> Column:
    """crc32 of the id's decimal text modulo ``buckets``; -1 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % buckets, F.lit(-1))
