"""Token alignment, language identification and the filter audit against plain
Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import permutations

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fxpanel.llm import filter_audit, language_id, token_alignment
from fxpanel.llm.bpe import byte_letters
from fxpanel.llm.filter_audit import audit_filters, audit_orders
from fxpanel.llm.language_id import identify_languages, learn_languages
from fxpanel.llm.token_alignment import align_tokens

# Made up for the tests.
TEXTS = [
    None, "", " ", "  ", "a", "Hello  world", " leading", "trailing ", "tab\there\n\nnew  lines \n", "a ▁ b", "▁",
    "<|endoftext|> and </s> <s>", "naïve café 東京 🙂 x́", "don't 12345 3.14", "x" * 300, "same words same words same",
    "same words same words same", " odd spaces   here", "a\x00b", "ﬁ ligature",
]
DOCUMENTS = "doc_id bigint, text string, lang string, n_links string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    first = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    found = []
    for text in texts:
        groups = []
        if text:
            a = [(i, len(first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
            assert all(c in byte_of for i, _ in a for c in first.id_to_token(i))
            b = []
            for i in second.encode(text):
                piece = second.id_to_piece(i)
                b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
            if b"".join(piece for _, piece in b) == (" " + text).encode():
                sides = {0: {}, 1: {}}
                for side, tokens in ((0, a), (1, [(i, len(piece)) for i, piece in b])):
                    end = 0
                    for i, size in tokens:
                        end += size
                        sides[side][end] = i
                shared = sorted(sides[0].keys() & sides[1].keys())
                for start, end in zip([0, *shared], shared):
                    groups.append([[i for at, i in sides[s].items() if start < at <= end] for s in (0, 1)])
        found.append(groups)
    links = [[(i, j) for a, b in groups for i in a for j in b] for groups in found]
    counts = Counter(pair for of_text in links for pair in set(of_text))
    highest = {}
    for (i, _), n in counts.items():
        highest[i] = max(highest.get(i, 0), n)
    rows = []
    for groups, pairs in zip(found, links):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        rows.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(pairs),
            sum(counts[p] == highest[p[0]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        ))
    return rows


def align(documents):
    return align_tokens(documents, tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model"))


def test_alignment_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "RUN_BYTES", 60)
    monkeypatch.setattr(token_alignment, "FRAME_PAIRS", 3)
    rng = random.Random(3)
    words = ["tion", "the", "Straße", "été", "re-use", "unhappily", "zq", "1,000", "a"]
    texts = TEXTS + [" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(40)]
    rows = [(i, text, None, "x") for i, text in enumerate(texts)]
    found = align(spark.createDataFrame(rows, DOCUMENTS).repartition(5)).collect()
    assert [tuple(row)[1:] for row in sorted(found, key=lambda r: r.doc_id)] == plain_alignment(texts)


def test_alignment_of_small_frames_merges_in_order():
    pairs = [[(5, 2), (9, 1)], [(5, 3), (7, 1), (9, 4)], []]
    runs = {i: [token_alignment.pack(*zip(*run))] if run else [] for i, run in enumerate(pairs)}
    answers = {run: token_alignment.unpack(frame, 2).T.tolist() for run, _, frame in token_alignment.merge_runs(runs)}
    assert answers == {0: [[5, 1], [5, 1]], 1: [[5, 1], [1, 0], [5, 1]]}


def test_alignment_of_no_documents(spark):
    found = align(spark.createDataFrame([], DOCUMENTS))
    assert found.collect() == [] and found.columns[-1] == "groups_sha256"


def test_languages_on_held_out_texts(spark):
    rng = random.Random(4)
    letters = {"xx": "aeioubdg", "yy": "aeioukpt", "zz": "абвгдежз"}

    def text(lang: str, words: int) -> str:
        return " ".join("".join(rng.choices(letters[lang], k=rng.randrange(2, 9))) for _ in range(words))

    learned = [(i, text(lang, 60), lang, "") for i in range(30) for lang in letters]
    learned += [(None, None, "xx", ""), (7, "aaa", None, ""), (8, "", "yy", "")]
    model = learn_languages(spark.createDataFrame(learned, DOCUMENTS))
    assert model.languages == ["xx", "yy", "zz"]
    new = [(i, text(lang, 12).title(), lang, "") for i in range(40) for lang in letters]
    found = identify_languages(spark.createDataFrame(new, DOCUMENTS), model).collect()
    assert sum(row.lang_pred == lang for row, (_, _, lang, _) in zip(found, new)) >= 0.98 * len(new)
    assert all(0 < row.score <= 1 for row in found)
    odd = spark.createDataFrame([(1, None, None, ""), (None, "", "xx", ""), (3, "12 ?! 🙂\n", "xx", ""), (4, "б", "xx", "")], DOCUMENTS)
    assert [tuple(r)[:2] for r in identify_languages(odd, model).collect()] == [(1, "und"), (None, "und"), (3, "und"), (4, "zz")]


def test_long_text_keeps_its_language(spark, monkeypatch):
    monkeypatch.setattr(language_id, "BYTES_AT_ONCE", 100)
    model = learn_languages(spark.createDataFrame([(1, "bad dab", "xx", ""), (2, "kit tik", "yy", "")], DOCUMENTS))
    rows = [(1, "bad " * 20_000 + "kit", None, ""), (2, "kit", None, ""), (3, "tik " * 50, None, "")]
    found = identify_languages(spark.createDataFrame(rows, DOCUMENTS), model).collect()
    assert [r.lang_pred for r in found] == ["xx", "yy", "yy"]


def test_no_learned_language(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    model = learn_languages(empty)
    assert identify_languages(empty, model).collect() == []
    assert [r.lang_pred for r in identify_languages(spark.createDataFrame([(1, "text", "xx", "")], DOCUMENTS), model).collect()] == ["und"]


def plain_audit(failures: dict[tuple[str, int], tuple[int, int, int]], filters: str) -> set[tuple]:
    found = set()
    for part in {part for part, _ in failures}:
        sets = {failing: counts for (of, failing), counts in failures.items() if of == part}
        removed = {}
        for order in permutations(filters):
            gone = {failing: next((f for f in order if failing >> filters.index(f) & 1), None) for failing in sets}
            for f in order:
                removed[order, f] = [sum(c[k] for failing, c in sets.items() if gone[failing] == f) for k in range(3)]
        for order in permutations(filters):
            kept = sum(c[0] for c in sets.values())
            for step, f in enumerate(order, 1):
                bit = 1 << filters.index(f)
                here = removed[order, f]
                kept -= here[0]
                fails = sum(c[0] for failing, c in sets.items() if failing & bit)
                found.add((
                    part, "".join(order), step, kept, here[0], fails - here[0], sets.get(bit, [0])[0], here[1], here[2],
                    sum(removed[other, f][0] for other in permutations(filters)),
                ))
    return found


def test_orders_equal_one_run_per_order(spark):
    rng = random.Random(5)
    failures = {(part, failing): (n := rng.randrange(9), rng.randrange(n + 1), rng.randrange(n + 1))
                for part in ("", "xx") for failing in rng.sample(range(32), 20)}
    rows = spark.createDataFrame([(*key, *counts) for key, counts in failures.items()],
                                 "part string, failing int, n bigint, good bigint, toxic bigint")
    found = audit_orders(rows).collect()
    assert len(found) == 1200 and {tuple(row) for row in found} == plain_audit(failures, "ABCDE")


def test_ranks_follow_the_alphabet():
    orders = list(permutations(range(4)))
    for start in [(2,), (1, 3), (3, 0, 2), (0, 1, 2, 3)]:
        assert filter_audit.first_rank(start, 4) == min(i for i, o in enumerate(orders) if o[: len(start)] == start)


def test_filters_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(200))
    rows = [
        (5, None, "xx", ""), (3, "", None, ""), (9, long, "xx", ""), (2, long, "xx", ""), (7, "a a a a a", "xx", ""),
        (8, "$ " + long, "xx", ""), (6, "ABC " + long.upper(), "", ""), (1, "a\u000ba\ta a a", "xx", ""),
    ]
    labels = spark.createDataFrame([(9, 1, 0), (9, None, 1), (3, 1, None), (50, 1, 1)], "doc_id bigint, quality int, toxic int")

    def failing(text: str) -> int:
        words = [w for w in text.translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
        tests = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), any(c in "#$%&*|" for c in text))
        return sum(test << i for i, test in enumerate(tests))

    expected = {}
    for doc, text, lang, _ in rows:
        copy = any((other or "") == (text or "") and smaller < doc for smaller, other, _, _ in rows)
        key = lang or "", failing(text or "") + 16 * copy
        good, toxic = int(doc in (9, 3)), int(doc == 9)
        expected[key] = tuple(x + y for x, y in zip(expected.get(key, (0, 0, 0)), (1, good, toxic)))
    found = audit_filters(spark.createDataFrame(rows, DOCUMENTS), labels)
    assert {tuple(row) for row in found.collect()} == plain_audit(expected, "ABCDE")


def test_audit_of_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], DOCUMENTS), labels).collect() == []


@pytest.mark.parametrize("size", [1, 3])
def test_every_order_removes_a_failing_document_once(size):
    steps = {}
    for failing, _, first, end in filter_audit.removal_intervals(size):
        for rank in range(first, end):
            steps[failing, rank] = steps.get((failing, rank), 0) + 1
    assert set(steps.values()) == {1} and len(steps) == ((1 << size) - 1) * len(list(permutations(range(size))))
