"""Tokenizer operators against the libraries whose vocabularies they read."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fxpanel.llm import byte_pairs, packing, token_counts
from fxpanel.llm.bpe import Vocabulary

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up texts with odd spaces, scripts and repeats.
ODD = [None, "", " ", "  two  spaces ", "a\n\n b\t", "don't we'll", "é漢字 😀\x00", "<|endoftext|> x<|endoftext|>", "ab" * 400, "same", "same"]


def _texts() -> list[str | None]:
    draw = random.Random(5)
    letters = "aab b  \n\t'st 12é漢\x1c\xa0 😀."
    return ODD + ["".join(draw.choice(letters) for _ in range(draw.randint(0, 30))) for _ in range(2000)]


@pytest.fixture(scope="module")
def coder():
    ranks = Vocabulary.from_ranks(RANKS).tokens
    return tiktoken.Encoding("test", pat_str=packing.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_and_decoding(spark, coder):
    vocabulary, texts = Vocabulary.from_ranks(RANKS), _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    encoded = byte_pairs.encode(docs, vocabulary)
    for row in encoded.withColumn("bytes", byte_pairs.decode(F.col("ids"), vocabulary)).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == coder.encode_ordinary(text)
        assert bytes(row.bytes) == text.encode()
        assert row.ids_sha256 == hashlib.sha256(np.array(row.ids, "<u4")).hexdigest()


def test_pipeline_decodes_what_it_encodes(spark):
    texts = ["Plain words, é and 漢字", "", "  two  spaces\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = corpus_pipeline.encode(spark, docs, "").orderBy("doc_id").collect()
    assert [row.decoded_sha256 for row in rows] == [hashlib.sha256(text.encode()).hexdigest() for text in texts]


def test_counts_match_the_library():
    library, texts = Tokenizer.from_file(MODEL), _texts()
    counts = token_counts.count_texts(Vocabulary.from_json(MODEL), pa.array(texts))
    assert counts.tolist() == [len(library.encode(text or "", add_special_tokens=False).ids) for text in texts]


def test_count_limit_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c"), (None, "a")], "doc_id bigint, text string")
    rows = {row.doc_id: row for row in token_counts.count_tokens(docs, MODEL, limit=2).collect()}
    assert (rows[1].n_tokens, rows[1].n_bytes, rows[1].over_limit) == (3, 5, True)
    assert rows[None].over_limit is False
    assert token_counts.count_tokens(docs.limit(0), MODEL).count() == 0


def test_best_fit_decreasing_against_plain_search():
    draw = random.Random(2)
    for _ in range(200):
        room = draw.choice([5, 8, 31])
        sizes = np.array([draw.randint(1, room) for _ in range(draw.randint(0, 50))], int)
        left: list[int] = []
        for size in sorted(sizes.tolist(), reverse=True):
            fits = [b for b, free in enumerate(left) if free >= size]
            if fits:
                left[min(fits, key=lambda b: left[b])] -= size
            else:
                left.append(room - size)
        place = packing.best_fit_decreasing(sizes, room)
        filled = np.bincount(place, sizes, minlength=len(left)) if len(sizes) else np.zeros(0)
        assert sorted(room - filled) == sorted(left)


def test_packing_loses_nothing(spark, coder):
    texts = [*_texts()[:300], "long text " * 500]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").withColumn("ids", F.lit(0))
    found: dict[int, dict[int, list[int]]] = {}
    for row in packing.pack_documents(docs, RANKS, length=64).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == 64 and row.segment_ends[-1] == row.n_tokens
        starts = [0, *row.segment_ends[:-1]]
        for start, end, doc, first in zip(starts, row.segment_ends, row.doc_ids, row.first_positions):
            found.setdefault(doc, {})[first] = ids[start:end]
    for doc, text in enumerate(texts):
        parts = found.get(doc, {})
        assert [i for first in sorted(parts) for i in parts[first]] == coder.encode_ordinary(text or "")
