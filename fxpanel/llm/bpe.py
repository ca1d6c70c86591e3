"""Byte-pair encoding of whole Arrow columns, shared by the tokenizer operators.

Texts are cut at single spaces, and every distinct piece of a batch is encoded
once.  No pre-token of the split pattern crosses a space that stands alone
between two visible characters, so the pieces are independent.  The ranked
merges run over all distinct words of the batch together: each round merges,
in every word, the leftmost pair of the lowest rank."""

from __future__ import annotations

import base64
import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: Split pattern of the byte-level vocabularies.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Text bytes that are encoded together; bounds a task's memory.
BYTES_AT_ONCE = 16_000_000

#: Words of more bytes are merged one by one through a heap.
LONG_WORD = 100

NO_RANK = np.iinfo(np.int32).max
_SPLIT = regex.compile(SPLIT_PATTERN)
_LONE_SPACE = regex.compile(r"(?<=\S)(?= \S)")


class Vocabulary:
    """Tokens by id, the merges between ids, and the strings that may skip the
    merges because they are one token as they stand."""

    def __init__(self, tokens: dict[bytes, int], merges: dict[tuple[int, int], tuple[int, int]]):
        """``merges``: (left id, right id) to (rank, id of the joined token)."""
        self.tokens = tokens
        self.size = max(tokens.values()) + 1
        self.byte_ids = np.array([tokens[bytes([b])] for b in range(256)], np.int64)
        self.merges = merges
        pairs = np.array([left * self.size + right for left, right in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs = pairs[order]
        self.ranks, self.joined = np.array(list(merges.values()), np.int64)[order].T
        self.whole: dict[bytes, int] = {}

    @classmethod
    def from_ranks(cls, path: str) -> Vocabulary:
        """A ``.tiktoken`` file: one base64 token and its rank a line.  Any two
        tokens merge whose concatenation is a token, and a word that is a token
        is never taken apart."""
        with open(path, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        merges = {
            (tokens[token[:cut]], tokens[token[cut:]]): (rank, rank)
            for token, rank in tokens.items()
            for cut in range(1, len(token))
            if token[:cut] in tokens and token[cut:] in tokens
        }
        vocabulary = cls(tokens, merges)
        vocabulary.whole = tokens
        return vocabulary

    @classmethod
    def from_json(cls, path: str) -> Vocabulary:
        """A byte-level BPE model of the ``tokenizers`` library, with its own
        list of merges.  A vocabulary string skips the merges only where they
        are proven here to lead to that one token."""
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        plain = {char: byte for byte, char in enumerate(byte_letters())}
        special = [token for token in model["vocab"] if any(char not in plain for char in token)]
        if special:
            raise ValueError(f"not a byte-level vocabulary: {special[:3]}")
        tokens = {bytes(plain[c] for c in token): i for token, i in model["vocab"].items()}
        ids = model["vocab"]
        listed = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(listed)}
        vocabulary = cls(tokens, merges)
        strings = list(tokens)
        _, counts = vocabulary.merge_words(strings)
        vocabulary.whole = {s: tokens[s] for s, n in zip(strings, counts) if n == 1}
        return vocabulary

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.ranks[at], NO_RANK), self.joined[at]

    def merge_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` one after the other, and how many each has."""
        long = {i: self._merge_long(word) for i, word in enumerate(words) if len(word) > LONG_WORD}
        sizes = np.array([0 if i in long else len(word) for i, word in enumerate(words)], np.int64)
        flat = b"".join(word for i, word in enumerate(words) if i not in long) if long else b"".join(words)
        ids = self.byte_ids[np.frombuffer(flat, np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        done = [(np.array(ids, np.int64), np.full(len(ids), i)) for i, ids in long.items()]
        rank = np.full(len(ids), NO_RANK, np.int64)
        if len(ids) > 1:
            rank[:-1] = np.where(word[1:] == word[:-1], self._rank(ids[:-1], ids[1:])[0], NO_RANK)
        while len(ids):
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.minimum.reduceat((rank << 32) | np.arange(len(ids)), first)
            open_word = (best >> 32) < NO_RANK
            at = best[open_word] & 0xFFFFFFFF
            _, ids[at] = self._rank(ids[at], ids[at + 1])
            keep = np.repeat(open_word, np.diff(np.r_[first, len(ids)]))
            if not keep.all():
                done.append((ids[~keep], word[~keep]))
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            ids, word, rank = ids[keep], word[keep], rank[keep]
            for here in (at, at[at > 0] - 1):
                after = np.minimum(here + 1, max(len(ids) - 1, 0))
                joins = (after > here) & (word[after] == word[here])
                rank[here] = np.where(joins, self._rank(ids[here], ids[after])[0], NO_RANK)
        if not done:
            return np.empty(0, np.int64), np.zeros(len(words), np.int64)
        ids, word = (np.concatenate(part) for part in zip(*done))
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for one word of any length in n log n."""
        ids: list[int] = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            if i >= 0 and j < len(ids) and (found := self.merges.get((ids[i], ids[j]))):
                heapq.heappush(heap, (found[0], i, ids[i], ids[j]))

        for i in range(len(ids) - 1):
            offer(i, i + 1)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue  # one of the two was merged meanwhile
            ids[i], ids[j] = self.merges[left, right][1], -1
            after[i] = after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            offer(before[i], i)
            offer(i, after[i])
        return [i for i in ids if i >= 0]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has.
        A null text has none."""
        piece, pieces_in, strings = split_pieces(texts)
        ids, counts = self.encode_pieces(strings)
        starts = np.cumsum(counts) - counts
        sizes = counts[piece]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return ids[np.repeat(starts[piece], sizes) + inside], _sums(sizes, pieces_in)

    def count(self, texts: pa.Array) -> np.ndarray:
        """How many tokens each text has."""
        piece, pieces_in, strings = split_pieces(texts)
        return _sums(self.encode_pieces(strings)[1][piece], pieces_in)

    def encode_pieces(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces, as :func:`split_pieces` cuts them, and their numbers."""
        seen: dict[str, int] = {}
        used, words_in = [], []
        for string in strings:
            if string.isalpha() or string[1:].isalpha() and string[0] == " ":
                words_in.append(1)
                used.append(seen.setdefault(string, len(seen)))
            else:
                found = _SPLIT.findall(string)
                words_in.append(len(found))
                used += [seen.setdefault(word, len(seen)) for word in found]
        words = [word.encode() for word in seen]
        whole = np.array([self.whole.get(word, -1) for word in words], np.int64)
        rest = np.flatnonzero(whole < 0)
        merged, merged_counts = self.merge_words([words[i] for i in rest])
        counts = np.ones(len(words), np.int64)
        counts[rest] = merged_counts
        ids = np.repeat(whole, counts)
        ids[ids < 0] = merged
        starts = np.cumsum(counts) - counts
        word = np.array(used, np.int64)
        sizes = counts[word]
        inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return ids[np.repeat(starts[word], sizes) + inside], _sums(sizes, np.array(words_in, np.int64))


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte:
    visible Latin-1 characters stand for themselves, the others take the
    letters from U+0100 on, in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(rest)) for b in range(256)]


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``; runs may be empty."""
    total = np.r_[0, np.cumsum(values)]
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def split_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Independent pieces of all texts: the index of each into the distinct
    strings, the number in each text, and the distinct strings."""
    texts = texts.fill_null("")
    lists = pc.split_pattern(texts, " ")
    words = lists.flatten().dictionary_encode()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = words.dictionary.to_pylist()
    index = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    code = 2 * index + 1
    code[starts] -= 1  # the first word of a text has no space before it
    bare = pc.utf8_trim_whitespace(words.dictionary)
    touching = pc.or_(pc.equal(bare, ""), pc.not_equal(bare, words.dictionary)).to_numpy(zero_copy_only=False)
    used = np.zeros(2 * len(distinct), bool)
    odd = np.flatnonzero(_sums(touching[index], sizes) > 0)
    if len(odd):  # more than one white-space character in a row: cut those texts with care
        cut = {int(i): _LONE_SPACE.split(texts[int(i)].as_py()) for i in odd}
        extra: dict[str, int] = {}
        parts, sizes = np.split(code, starts[1:]), sizes.copy()
        for i, strings in cut.items():
            parts[i] = np.array([2 * len(distinct) + extra.setdefault(s, len(extra)) for s in strings])
            sizes[i] = len(strings)
        code = np.concatenate(parts)
        used = np.zeros(2 * len(distinct) + len(extra), bool)
    used[code] = True
    names = [
        " " + distinct[c // 2] if c % 2 else distinct[c // 2]
        for c in np.flatnonzero(used[: 2 * len(distinct)]).tolist()
    ]
    if len(odd):
        names += extra
    return (np.cumsum(used) - 1)[code], sizes, names


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of at most ``limit`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(batch):
        bound = limit + (ends[start - 1] if start else 0)
        stop = max(start + 1, int(np.searchsorted(ends, bound, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
