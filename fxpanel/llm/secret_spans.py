"""Secrets in texts: rules find the well-known forms, and automata inferred
from what the rules found score every other token by its format.

The values found by the rules are labelled credentials.  Their character
classes form a prefix tree, whose statistically compatible states are merged
(Hoeffding bound) into a small probabilistic automaton.  Tokens that several
documents use, as keys rarely are, and words too short for a credential give a
second automaton, that of ordinary text.  A token is reported when the first
explains it better than the second, by more than it does for ordinary tokens.
Trees, probabilities and that limit are counted over all values of all texts."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxpanel.session import materialize, ship_package

#: Rule kinds in order, with the pattern, the group that is the secret, and its least length.
RULES = (
    (
        "assign",
        re.compile(
            r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))", re.ASCII
        ),
        1, 8,
    ),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)

#: Tokens, and the least length of those that are scored by their format when no
#: rule covers them: that of the shortest credential that a rule accepts.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]+")
LEAST_CHARS = min(rule[3] for rule in RULES)

#: Size of an automaton: the most frequent steps of its prefix tree, and that tree's
#: depth.  Strings that leave the tree go on as new ones would.
STEPS, DEPTH = 1_000, 100

#: Share of ordinary tokens that may pass for secrets.
FALSE_SHARE = 0.001

#: Gains are rounded up to this fraction of a bit before they are counted.
GAIN_SCALE = 1_000

#: Confidence of the test that keeps two states apart.
MERGE_ALPHA = 0.05

#: Least bits per character by which the credential automaton must win.
LEAST_GAIN = 0.5

#: Probability of a step that an automaton has never seen.
UNSEEN = 1e-3

#: Most tokens, and most formats, whose outcome a task remembers.
REMEMBERED = 200_000

SPANS = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"
SPAN_LIST = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])
)
_CLASSES = str.maketrans(
    {c: k for k, chars in (
        ("0", "0123456789"), ("a", "abcdef"), ("g", "ghijklmnopqrstuvwxyz"),
        ("A", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("+", "+/_=.-"),
    ) for c in chars}
)


@dataclass(eq=False)
class State:
    """How often strings reached the state, ended there, and went on by symbol."""

    visits: int = 0
    ends: int = 0
    steps: dict[str, int] = field(default_factory=dict)
    next: dict[str, State] = field(default_factory=dict)


def _differ(hits: int, of: int, other_hits: int, other_of: int) -> bool:
    bound = math.sqrt(0.5 * math.log(2 / MERGE_ALPHA)) * (1 / math.sqrt(of) + 1 / math.sqrt(other_of))
    return abs(hits / of - other_hits / other_of) > bound


def _compatible(a: State, b: State) -> bool:
    pairs = [(a, b)]  # no recursion, as examples can be long
    while pairs:
        a, b = pairs.pop()
        if _differ(a.ends, a.visits, b.ends, b.visits):
            return False
        symbols = a.steps.keys() | b.steps.keys()
        if any(_differ(a.steps.get(s, 0), a.visits, b.steps.get(s, 0), b.visits) for s in symbols):
            return False
        pairs.extend((a.next[s], b.next[s]) for s in a.next.keys() & b.next.keys())
    return True


def _fold(into: State, tree: State) -> None:
    """Add the counts of a subtree to the states that its strings reach."""
    pairs = [(into, tree)]
    while pairs:
        into, tree = pairs.pop()
        into.visits += tree.visits
        into.ends += tree.ends
        for symbol, count in tree.steps.items():
            into.steps[symbol] = into.steps.get(symbol, 0) + count
        for symbol, state in tree.next.items():
            if symbol in into.next:
                pairs.append((into.next[symbol], state))
            else:
                into.next[symbol] = state


def infer_automaton(examples: Iterable[str]) -> State:
    """A probabilistic automaton over character classes; returns its start."""
    start = State()
    for example in examples:
        state = start
        for symbol in example.translate(_CLASSES):
            state.visits += 1
            state.steps[symbol] = state.steps.get(symbol, 0) + 1
            state = state.next.setdefault(symbol, State())
        state.visits += 1
        state.ends += 1
    return merge_states(start)


def merge_states(start: State) -> State:
    """Merge the compatible states of a prefix tree, the most visited first."""
    settled = [start]
    ids = {id(start)}
    open_steps = [(start, symbol) for symbol in start.next]
    while open_steps:
        parent, symbol = max(open_steps, key=lambda step: step[0].next[step[1]].visits)
        state = parent.next[symbol]
        match = next((other for other in settled if _compatible(other, state)), None)
        if match is None:
            settled.append(state)
            ids.add(id(state))
        else:
            parent.next[symbol] = match
            _fold(match, state)
        open_steps = [(s, c) for s in settled for c, n in s.next.items() if id(n) not in ids]
    return start


def bits_per_character(automaton: State, text: str) -> float:
    """Mean log2 probability of the characters' classes and of the end.  A step
    that was never seen ends one string and starts the next."""

    def bits(count: int, state: State) -> float:
        return math.log2(max(count / state.visits if state.visits else 0.0, UNSEEN))

    state, total = automaton, 0.0
    for symbol in text.translate(_CLASSES):
        total += bits(state.steps.get(symbol, 0), state)
        if symbol in state.next:
            state = state.next[symbol]
        else:
            total += bits(state.ends, state)
            state = automaton
    return (total + bits(state.ends, state)) / (len(text) + 1)


def rule_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, secret) of the rules' matches, by start and then kind."""
    found = [
        (match.start(), order, kind, match.end(), match[group])
        for order, (kind, pattern, group, least) in enumerate(RULES)
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(found)]


def _other_tokens(text: str, known: list[tuple[str, int, int, str]]) -> Iterator[re.Match]:
    """Tokens outside the known spans."""
    at = 0
    for match in TOKEN.finditer(text):
        while at < len(known) and known[at][2] <= match.start():
            at += 1
        if at == len(known) or known[at][1] >= match.end():
            yield match


def _values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The credentials and the other tokens of each batch, with the number of texts
    that hold them."""
    for batch in batches:
        counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}
        for text in batch["text"]:
            text = text.as_py() or ""
            known = rule_spans(text)
            words = (match[0] for match in _other_tokens(text, known)) if known else TOKEN.findall(text)
            counts[True].update({span[3] for span in known})
            counts[False].update(set(words))
        for secret, found in counts.items():
            columns = ([secret] * len(found), pa.bool_()), (list(found), pa.string()), (list(found.values()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(*column) for column in columns], ["secret", "value", "texts"])


def count_formats(documents: DataFrame) -> DataFrame:
    """(secret, format, n): how many distinct credentials and ordinary tokens of all
    texts have each sequence of character classes."""
    found = documents.select("text").mapInArrow(_values, "secret boolean, value string, texts bigint")
    found = found.groupBy("value").agg(F.max("secret").alias("secret"), F.sum("texts").alias("texts"))
    taught = found.where(F.col("secret") | (F.col("texts") > 1) | (F.length("value") < LEAST_CHARS))
    classes = F.translate("value", "".join(map(chr, _CLASSES)), "".join(_CLASSES.values()))
    return taught.groupBy("secret", classes.alias("format")).agg(F.count("*").alias("n"))


def prefix_tree(formats: DataFrame) -> State:
    """The most frequent steps of the prefix tree of all ``formats`` (format, n)."""
    depth = F.explode(F.sequence(F.lit(0), F.least(F.length("format"), F.lit(DEPTH)))).alias("depth")
    steps = formats.select("format", "n", depth).groupBy(
        F.col("format").substr(F.lit(1), F.col("depth")).alias("prefix"),
        F.col("format").substr(F.col("depth") + 1, F.lit(1)).alias("symbol"),  # empty at the end
    ).agg(F.sum("n").alias("n"))
    # No step is more frequent than the one before it, so none lacks its state.
    rows = steps.orderBy(F.desc("n"), F.length("prefix"), "prefix", "symbol").limit(STEPS).collect()
    states: dict[str, State] = {}
    for row in sorted(rows, key=lambda row: len(row.prefix)):
        if row.prefix not in states:
            states[row.prefix] = State()
            if row.prefix:
                states[row.prefix[:-1]].next[row.prefix[-1]] = states[row.prefix]
        state = states[row.prefix]
        state.visits += row.n
        if row.symbol:
            state.steps[row.symbol] = row.n
        else:
            state.ends = row.n
    return states.get("", State())


def link_states(start: State) -> list[dict[str, int]]:
    """For each state the number of the next one by symbol; the start is 0.  Where the
    tree was left, a string goes on as one that starts with that symbol."""
    states, numbers = [start], {id(start): 0}
    for state in states:
        for after in state.next.values():
            if id(after) not in numbers:
                numbers[id(after)] = len(states)
                states.append(after)
    symbols = sorted(set(_CLASSES.values()))
    return [{c: numbers[id(state.next.get(c) or start.next.get(c, start))] for c in symbols} for state in states]


def count_steps(formats: DataFrame, links: list[dict[str, int]]) -> list[tuple[int, str, int]]:
    """(state, symbol, n): how often all ``formats`` take each step; the symbol is
    empty where they end."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[int, str]] = Counter()
        for batch in batches:
            for classes, n in zip(batch["format"].to_pylist(), batch["n"].to_pylist()):
                state = 0
                for symbol in classes:
                    counts[state, symbol] += n
                    state = links[state][symbol]
                counts[state, ""] += n
        rows = [{"state": state, "symbol": symbol, "n": n} for (state, symbol), n in counts.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("state", pa.int32()), ("symbol", pa.string()), ("n", pa.int64())]))

    steps = formats.select("format", "n").mapInArrow(walk, "state int, symbol string, n bigint")
    return [tuple(row) for row in steps.groupBy("state", "symbol").agg(F.sum("n")).collect()]


def counted_automaton(links: list[dict[str, int]], counts: list[tuple[int, str, int]]) -> State:
    """The automaton with these links and counts; returns its start."""
    states = [State() for _ in links]
    for state, after in zip(states, links):
        state.next = {symbol: states[number] for symbol, number in after.items()}
    for number, symbol, n in counts:
        states[number].visits += n
        if symbol:
            states[number].steps[symbol] = n
        else:
            states[number].ends = n
    return states[0]


@dataclass
class Formats:
    """Links and counts of the automata of credentials and of ordinary text, and the
    bits per character by which the first must explain a secret better."""

    secret: tuple[list, list]
    plain: tuple[list, list]
    least: float = LEAST_GAIN

    def gain(self) -> Callable[[str], float]:
        """By how many bits per character the first explains a string better."""
        secret, plain = counted_automaton(*self.secret), counted_automaton(*self.plain)
        return lambda text: bits_per_character(secret, text) - bits_per_character(plain, text)


def learn_formats(formats: DataFrame) -> Formats | None:
    """Both automata and the limit, from all rows of :func:`count_formats`; None
    without credentials."""

    def automaton(rows: DataFrame) -> tuple[list, list]:
        links = link_states(merge_states(prefix_tree(rows)))
        return links, count_steps(rows, links)

    credentials, ordinary = formats.where("secret"), formats.where("NOT secret")
    if credentials.isEmpty():
        return None
    learned = Formats(automaton(credentials), automaton(ordinary))

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = learned.gain()
        for batch in batches:
            found = [math.ceil(gain(classes) * GAIN_SCALE) for classes in batch["format"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), batch["n"]], ["gain", "n"])

    scored = ordinary.where(F.length("format") >= LEAST_CHARS).select("format", "n").mapInArrow(gains, "gain bigint, n bigint")
    counted = sorted(map(tuple, scored.groupBy("gain").agg(F.sum("n")).collect()), reverse=True)
    passing = FALSE_SHARE * sum(n for _, n in counted)
    for gain, n in counted:
        passing -= n
        if passing < 0:  # this gain and those below it are ordinary
            learned.least = max(LEAST_GAIN, gain / GAIN_SCALE)
            break
    return learned


def find_secrets(documents: DataFrame) -> DataFrame:
    """One row per row of ``documents``: doc_id and spans, an array of (kind,
    start, end, value) by start and then kind; kinds are those of ``RULES``
    and ``format`` for tokens reported by their format.  Positions count
    characters and the end is exclusive.  Null and empty texts have none, and
    where no credentials are known none are reported by format.

    The automata and the limit come from all credentials and ordinary tokens."""
    spark = documents.sparkSession
    ship_package(spark)
    kind = documents.schema["doc_id"].dataType.simpleString()
    learned = learn_formats(materialize(count_formats(documents), "formats"))
    models = spark.sparkContext.broadcast(learned)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcomes: dict[str, bool] = {}
        gain = models.value.gain() if models.value else None

        @lru_cache(REMEMBERED)
        def fits(classes: str) -> bool:
            return gain(classes) > models.value.least

        def reported(value: str) -> bool:
            if value not in outcomes:
                if len(outcomes) >= REMEMBERED:
                    outcomes.clear()
                outcomes[value] = fits(value.translate(_CLASSES))
            return outcomes[value]

        names = ("kind", "start", "end", "value")
        for batch in batches:
            rows = []
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = rule_spans(text)
                if gain:
                    others = [m for m in _other_tokens(text, spans) if len(m[0]) >= LEAST_CHARS and reported(m[0])]
                    spans += [("format", m.start(), m.end(), m[0]) for m in others]
                    spans.sort(key=lambda span: span[1])  # stable: rules keep their order
                rows.append([dict(zip(names, span)) for span in spans])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, SPAN_LIST)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, spans {SPANS}")
