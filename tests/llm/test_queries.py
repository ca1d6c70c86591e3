"""Full rows of the corpus queries on small tables, against plain Python."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from tokenizers import Tokenizer

from fxpanel.llm import queries

#: Made-up pieces that random texts are joined from.  None is a real credential or address.
PIECES = [
    "a", "Bc", "é", "😀", " ", " ", " ", "\n", "-", ".", "@", "+", "(", ")", ",", "1", "23", "4567", "0", "300",
    "x.y@site.example", "10.0.0.255", "4111 1111 1111 1111", "5500-0000-0000-0004", "+44 (20) 7946-0958", "password",
    "API_key", "Token", ": ", "=", '"', "'", "hunter2hunter2", "AKIA", "AKIAABCDEFGH1234", "deadbeef", "0123456789abcdef",
]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", _lower(text))


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(21)
    made = ["".join(draw.choices(PIECES, k=draw.randint(1, 40))) for _ in range(250)]
    return [*made, made[0], None, "", " \n"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{root}/documents.parquet")
    return root


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name, columns in (
        ("documents", "doc_id bigint, text string, lang string, source string, n_chars bigint"),
        ("labels", "doc_id bigint, quality int, toxic int"),
        ("benchmark", "item_id bigint, text string"),
    ):
        spark.createDataFrame([], columns).write.parquet(f"{root}/{name}.parquet")
    return root


def _rows(found):
    rows = found.collect()
    by_id = {row.doc_id: row for row in rows}
    assert len(by_id) == len(rows)
    return by_id


def _luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def test_personal_data_rows(spark, texts, folder):
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m[0])) <= 19 and _luhn(_digits(m[0]))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m[0])) <= 15),
    }
    found, total = _rows(queries.personal_data_spans(spark, folder)), Counter()
    for doc, text in enumerate(texts):
        spans = []
        for kind, (pattern, valid) in kinds.items():
            own = [m for m in re.finditer(pattern, text or "") if valid(m)]
            assert found[doc][f"n_{kind}"] == len(own), (kind, text)
            total[kind] += len(own)
            spans += [f"{kind}:{m.start()}:{m.end()}" for m in own]
        assert found[doc].base_sha256 == _sha(",".join(spans))
        assert set(spans) <= set(found[doc].spans.split(","))
    assert min(total[kind] for kind in kinds) > 5


def test_secret_rows(spark, texts, folder):
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    kinds = {
        "assign": (assign, lambda m: len(m[2]) >= 8),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
        "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 32),
    }
    found, total = _rows(queries.document_secrets(spark, folder)), Counter()
    for doc, text in enumerate(texts):
        spans = []
        for order, (kind, (pattern, valid)) in enumerate(kinds.items()):
            own = [m for m in re.finditer(pattern, text or "") if valid(m)]
            assert found[doc][f"n_{kind}"] == len(own), (kind, text)
            total[kind] += len(own)
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in own]
        assert found[doc].base_sha256 == _sha(",".join(span for *_, span in sorted(spans)))
    assert total["assign"] > 5 and total["access"] > 5


def test_fingerprint_rows(spark, texts, folder):
    found = _rows(queries.fingerprint_groups(spark, folder))
    for doc, text in enumerate(texts):
        words = _words(text)
        shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
        bits = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert found[doc].fingerprint == f"{bits:016x}"
    assert found[250].component_id == found[0].component_id == 0
    assert found[251].component_id == found[252].component_id == found[253].component_id


def test_likelihood_rows(spark, texts, folder):
    held_out = [zlib.crc32(str(doc).encode()) % 7 == 2 for doc in range(len(texts))]
    tokens = [[*_words(text), None] for text in texts]  # None is the end
    counts = Counter(token for own, out in zip(tokens, held_out) if not out for token in own)
    size = sum(counts.values())
    found = _rows(queries.document_likelihoods(spark, folder))
    for doc, own in enumerate(tokens):
        row = found[doc]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held_out[doc], len(own), size)
        assert row.n_known == sum(counts[token] > 0 for token in own)
        plain = sum(math.log10((counts[token] + 1) / (size + len(counts) + 1)) for token in own)
        assert row.base_score == pytest.approx(plain)
        assert math.isfinite(row.score) and row.score < 0


def test_token_rows(spark, texts, folder):
    counter = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    coder = tiktoken.Encoding("plain", pat_str=split, mergeable_ranks=ranks, special_tokens={})
    encoded, counted = _rows(queries.byte_pair_round_trip(spark, folder)), _rows(queries.document_token_counts(spark, folder))
    for doc, text in enumerate(texts):
        ids = coder.encode_ordinary(text or "")
        assert encoded[doc].n_tokens == len(ids)
        assert encoded[doc].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert encoded[doc].decoded_sha256 == _sha(text or "")
        assert counted[doc].n_tokens == len(counter.encode(text or "", add_special_tokens=False).ids)
        assert counted[doc].n_bytes == len((text or "").encode())


@pytest.mark.parametrize(
    "query",
    [
        queries.contaminated_documents, queries.personal_data_spans, queries.packed_sequences, queries.toxic_documents,
        queries.document_likelihoods, queries.byte_pair_round_trip, queries.fingerprint_groups, queries.document_secrets,
        queries.document_token_counts, queries.document_languages,
    ],
)
def test_empty_tables(spark, empty, query):
    assert query(spark, empty).collect() == []
