"""Corpus queries: each applies one operator to whole tables of a folder and
returns one row per document with countable columns and digests."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanel.llm import (
    byte_pairs,
    decontamination,
    embedding_links,
    filter_audit,
    language_id,
    language_model,
    packing,
    personal_data,
    secret_spans,
    simhash,
    token_alignment,
    token_counts,
    toxicity,
)
from fxpanel.llm.bpe import Vocabulary
from fxpanel.llm.tables import hash_bucket, read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _span_text(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def _kind_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: spans by kind, their count and a digest."""
    kinds = ("email", "ip", "card", "phone")
    found = personal_data.find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(_kind_count(spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_span_text(base), 256).alias("base_sha256"),
        _span_text(spans).alias("spans"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed sequences of 2,048 token ids."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return packing.pack_documents(read_table(spark, folder, "documents"), ranks)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    vocabulary = Vocabulary.from_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode(read_table(spark, folder, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2(byte_pairs.decode(F.col("ids"), vocabulary), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json")
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: spans by start, their count and a digest."""
    kinds = [rule[0] for rule in secret_spans.RULES]
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return secret_spans.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(_kind_count(spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(_span_text(base), 256).alias("base_sha256"),
        _span_text(spans).alias("spans"),
    )


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, and those that benchmark items share with it."""
    found = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        F.col("n_hit").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document and its toxic passages, learned from two thirds
    of the labels."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = hash_bucket(F.col("doc_id"), 3) == 1
    scored = toxicity.score_toxicity(documents, toxicity.learn_toxicity(documents, labels.where(~held_out)))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
        F.array_join(F.transform("passages", lambda p: F.concat_ws(":", p["start"], p["end"])), ",").alias("passages"),
    )


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and group of every vector at a cosine of 0.95 or more."""
    return embedding_links.link_vectors(read_table(spark, folder, "embeddings"), 0.95)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 likelihood of every document under a recurrent language model and
    under plain word counts, both learned from six sevenths of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = hash_bucket(F.col("doc_id"), 7) == 2
    scored = language_model.score_documents(documents, documents.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover each document."""
    return token_alignment.align_tokens(
        read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the documents."""
    documents = read_table(spark, folder, "documents")
    held_out = hash_bucket(F.col("doc_id"), 4) == 2
    found = language_id.identify_languages(documents, language_id.learn_languages(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, in all 120 orders."""
    return filter_audit.audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
