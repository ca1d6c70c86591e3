"""Personal data in texts: regular expressions propose spans, checksums and
digit counts confirm them, and words just before a span adjust its score.

Everything is a column expression.  A pattern cuts a text into the gaps
between its matches; the lengths of gaps and matches give the positions, and
joining the gaps with placeholders gives the redacted text."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Spans with at least this score are reported.
THRESHOLD = 0.5

#: Characters before a span that are searched for context words.
CONTEXT_CHARS = 40

#: What stands between the items of a list.
LIST_GAP = r"^[^\p{L}\p{N}]*(?:(?:and|or)[^\p{L}\p{N}]+)?$"

#: What a context word adds to a score.
CONTEXT_BONUS = 0.4

#: Characters of an account number by the country codes that use that length.
ACCOUNT_CHARS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR",
    27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}

#: Array elements that are summed in one fold; keeps running totals near linear.
FOLD_BLOCK = 512


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _always(value: Column) -> Column:
    return F.lit(True)


def _address_parts(value: Column) -> Column:
    """Four decimal parts of at most 255; leading zeros do not count."""
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(\.{part}){{3}}$")


def _luhn(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _mod_97(value: Column) -> Column:
    """Account numbers are valid when, with the first four characters moved to
    the end and letters read as 10 to 35, they leave 1 modulo 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 34), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - F.ascii(F.lit("A"))
        digit = F.ascii(char) - F.ascii(F.lit("0"))
        return F.when(letter >= 0, (rest * 100 + letter + 10) % 97).otherwise((rest * 10 + digit) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


def _account_pattern() -> str:
    """Account numbers of each country's length, so that none takes in the
    words or numbers after it.  Other codes end where their run does."""
    known = "|".join(ACCOUNT_CHARS.values())
    sized = "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{chars - 4}}}" for chars, codes in ACCOUNT_CHARS.items())
    other = f"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]){{11,30}}"
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{sized}|{other})(?![A-Za-z0-9@])"


@dataclass(frozen=True)
class Kind:
    """``hint`` is a literal that every match contains; texts without it are
    not searched.  ``score`` is that of a confirmed span without context."""

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str
    hint: str = ""


# Patterns whose repeats cannot match in another way are possessive, and a run
# that fails is not tried again from its second character.  That changes no
# match and keeps the search linear on long runs.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        _always, 0.9, "mail|contact|write", "@",
    ),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address_parts, 0.6, "ip|host|server|address", "."),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _luhn, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _phone_length, 0.7, "phone|call|tel|mobile|fax", "+"),
    Kind(
        "iban", _account_pattern(), _mod_97, 0.9, "iban|account|bank",
    ),
    Kind(
        "national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _always, 0.2, "ssn|social security|insurance", "-",
    ),
)


def _near_context(gaps: Column, values: Column, kind: Kind) -> Column:
    """For each match, ``n`` if a context word stands close before it.  Earlier
    matches are text like any other, and a match that continues a list shares
    the context of the one before."""
    pieces = F.zip_with(gaps, values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit(""))))
    tails = F.transform(pieces, lambda piece: F.right(piece, F.lit(CONTEXT_CHARS)))
    most = CONTEXT_CHARS // 2  # no match is shorter than two characters

    def mark(gap: Column, place: Column, tails: Column) -> Column:
        earlier = F.slice(tails, F.greatest(place - most + 1, F.lit(1)), F.least(place, F.lit(most)))
        before = F.right(F.concat(F.array_join(earlier, ""), gap), F.lit(CONTEXT_CHARS))
        listed = (place > 0) & (F.length(gap) <= CONTEXT_CHARS) & gap.rlike(LIST_GAP)
        return F.when(F.lower(before).rlike(rf"\b({kind.context})\b"), "n").when(listed, "l").otherwise("-")

    # The array of one binds the tails, which would else be made anew for each gap.
    marks = F.transform(F.array(tails), lambda t: F.transform(gaps, lambda gap, place: mark(gap, place, t)))[0]
    return F.split(F.regexp_replace(F.array_join(marks, ""), r"n|\Gl", "n"), "")


def _parts(text: Column, kind: Kind) -> Column:
    """The text as an array of (gap, value, kept): what stands before a match,
    the match, and whether its score suffices.  The last part has no match."""
    gaps, values = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def part(gap: Column, value: Column, enough: Column) -> Column:
        kept = F.when(value.isNotNull() & kind.confirmed(value), enough).otherwise(False)
        return F.struct(gap.alias("gap"), value.alias("value"), kept.alias("kept"))

    if kind.score >= THRESHOLD:  # context cannot change the outcome
        return F.zip_with(gaps, values, lambda gap, value: part(gap, value, F.lit(True)))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    enough = kind.score + CONTEXT_BONUS >= THRESHOLD
    return F.zip_with(
        pairs, _near_context(gaps, values, kind), lambda p, near: part(p["gap"], p["value"], (near == "n") & enough)
    )


def _has(text: Column, kind: Kind) -> Column:
    return (F.contains(text, F.lit(kind.hint)) if kind.hint else F.lit(True)) & text.rlike(kind.pattern)


def _running_totals(lengths: Column) -> Column:
    """Running totals of an array of numbers, folded block by block."""

    def add(state: Column, value: Column) -> Column:
        total = state["total"] + value
        return F.struct(F.concat(state["totals"], F.array(total)).alias("totals"), total.alias("total"))

    def block(start: Column) -> Column:
        before = F.aggregate(F.slice(lengths, 1, start), F.lit(0).cast("bigint"), lambda a, b: a + b)
        empty = F.struct(F.array().cast("array<bigint>").alias("totals"), before.alias("total"))
        return F.aggregate(F.slice(lengths, start + 1, FOLD_BLOCK), empty, add, lambda state: state["totals"])

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(lengths) - 1, F.lit(FOLD_BLOCK)), block))


def _spans(parts: Column, kind: Kind) -> Column:
    ends = _running_totals(
        F.transform(parts, lambda p: (F.length(p["gap"]) + F.coalesce(F.length(p["value"]), F.lit(0))).cast("bigint"))
    )

    def span(part: Column, end: Column) -> Column:
        start = end - F.length(part["value"])
        return F.when(
            part["kept"], F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"))
        )

    return F.array_compact(F.zip_with(parts, ends, span))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``spans``: an array of (kind, start, end),
    ordered by kind as in ``KINDS`` and then by start.  Positions count
    characters (code points) and the end is exclusive.  Null and empty texts
    have none.  Rows are independent, so repeated rows give repeated results;
    a column named ``spans`` is replaced."""
    names = [f"__parts_{kind.name}" for kind in KINDS]
    none = F.array().cast("array<struct<kind:string,start:bigint,end:bigint>>")
    text = F.col("text")
    found = documents.select("*", *(F.when(_has(text, k), _parts(text, k)).alias(n) for k, n in zip(KINDS, names)))
    each = [F.when(F.col(n).isNotNull(), _spans(F.col(n), k)).otherwise(none) for k, n in zip(KINDS, names)]
    return found.withColumn("spans", F.concat(*each)).drop(*names)


def _redacted(parts: Column, kind: Kind) -> Column:
    """Gaps and matches as strings, kept matches replaced by the kind."""

    def written(part: Column) -> Column:
        value = F.when(part["kept"], F.lit(f"[{kind.name.upper()}]")).otherwise(F.coalesce(part["value"], F.lit("")))
        return F.concat(part["gap"], value)

    return F.transform(parts, written)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data in ``text`` replaced by
    its kind in brackets, such as ``[EMAIL]``.  Kinds are replaced one after
    the other, account numbers first, as their digits can look like a card.
    Texts without any, nulls included, stay as they are."""
    for kind in sorted(KINDS, key=lambda kind: kind.name != "iban"):
        parts = F.col("__parts")
        text = F.col("text")
        documents = documents.withColumn("__parts", F.when(_has(text, kind), _parts(text, kind)))
        documents = documents.withColumn(
            "text", F.when(parts.isNotNull(), F.array_join(_redacted(parts, kind), "")).otherwise(text)
        ).drop("__parts")
    return documents
