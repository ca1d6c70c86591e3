"""Prepares a text corpus for training: drops toxic documents, keeps one of
each group of near duplicates, drops documents that hold benchmark passages,
redacts personal data and encodes what is left.

Every stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last return the columns of ``docs``.  ``run`` writes each stage to the
shared checkpoint folder, so a lost executor never repeats an earlier stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanel.llm import byte_pairs, decontamination, personal_data, simhash, toxicity
from fxpanel.llm.bpe import Vocabulary
from fxpanel.llm.queries import tokenizer_file
from fxpanel.llm.tables import read_table
from fxpanel.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.7, by a model learned from the labels."""
    return toxicity.remove_toxic(docs, toxicity.learn_toxicity(docs, read_table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group whose SimHash
    fingerprints link at four bits or fewer."""
    return simhash.keep_first_of_groups(docs, shingle=4, distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, folder, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    redacted = personal_data.redact_personal_data(docs)
    if "n_chars" in docs.columns:
        redacted = redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and a digest of the bytes they decode to."""
    vocabulary = Vocabulary.from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode(docs, vocabulary)
    return encoded.withColumn("decoded_sha256", F.sha2(byte_pairs.decode(F.col("ids"), vocabulary), 256))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("personal_data", redact),
    ("byte_pair_encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
