"""Loading the panel from its CSV export.

Each line is read as text and parsed with ``from_csv`` against a declared
all-text schema, so the raw line stays available: a line whose date or a
number does not parse goes to a quarantine table with its raw text instead
of failing the load or being silently nulled.  Missing-value tokens (empty,
``NA``, ``NaN``) become null and ``inf`` becomes infinity.  Text keys are
kept exactly as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanel.functions.columns import DATE_TEXT_PATTERN
from fxpanel.spec import MEASURES, PANEL_COLUMNS

MISSING_TOKENS = ("", "NA", "NAN", "NULL")
INFINITY_TOKENS = ("INF", "+INF", "INFINITY", "+INFINITY")
NEG_INFINITY_TOKENS = ("-INF", "-INFINITY")


# Holds the line where it has too few or too many fields.
BROKEN = "_broken"

# Text stays as written, and a doubled quote inside quotes is one quote.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "columnNameOfCorruptRecord": BROKEN,
}


@dataclass(frozen=True)
class Ingested:
    rows: DataFrame
    quarantine: DataFrame


def parse_number(text: Column) -> tuple[Column, Column]:
    """Return (value, ok): the double a field names and whether it parsed."""
    token = F.upper(F.trim(text))
    missing = text.isNull() | token.isin(*MISSING_TOKENS)
    pos = token.isin(*INFINITY_TOKENS)
    neg = token.isin(*NEG_INFINITY_TOKENS)
    cast = text.try_cast("double")
    value = (
        F.when(missing, F.lit(None).cast("double"))
        .when(pos, F.lit(float("inf")))
        .when(neg, F.lit(float("-inf")))
        .otherwise(cast)
    )
    ok = missing | pos | neg | cast.isNotNull()
    return value, ok


def parse_day(text: Column) -> tuple[Column, Column]:
    parsed = F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")
    ok = text.rlike(DATE_TEXT_PATTERN) & parsed.isNotNull()
    return F.when(ok, parsed), ok


def read_panel_csv(spark: SparkSession, path: str) -> Ingested:
    """Typed panel rows and quarantined raw lines of a CSV export."""
    lines = spark.read.text(path)
    header = lines.limit(1).first()
    if header is None:
        empty = spark.createDataFrame([], "date date")
        return Ingested(empty, spark.createDataFrame([], "line string, reason string"))
    header_text = header["value"]
    names = [n.strip().strip('"') for n in header_text.split(",")]
    missing = [c for c in PANEL_COLUMNS if c not in names]
    if missing:
        raise ValueError(f"panel CSV {path}: missing columns {missing}")
    schema = ", ".join(f"`{n}` STRING" for n in [*names, BROKEN])
    body = lines.where(F.col("value") != F.lit(header_text))
    # Unpacked as a row of its own, a line is split once.  As a plain column it would be
    # split again for every field that the filters below look at.
    fields = body.select(F.col("value").alias("_line"), F.inline(F.array(F.from_csv("value", schema, CSV_OPTIONS))))
    day, day_ok = parse_day(F.col("date"))
    parsed = {"date": day}
    checks = [F.col(BROKEN).isNull(), day_ok]
    for m in MEASURES:
        value, ok = parse_number(F.col(f"`{m}`"))
        parsed[m] = value
        checks.append(ok)
    all_ok = checks[0]
    for c in checks[1:]:
        all_ok = all_ok & c
    extra = [n for n in names if n not in PANEL_COLUMNS]
    typed = fields.select(
        "_line",
        all_ok.alias("_ok"),
        parsed["date"].alias("date"),
        "currency",
        "country",
        *[parsed[m].alias(m) for m in MEASURES],
        *[F.col(f"`{n}`") for n in extra],
    )
    rows = typed.where(F.col("_ok")).drop("_line", "_ok")
    quarantine = typed.where(~F.col("_ok")).select(F.col("_line").alias("line"), F.lit("wrong number of fields, or unparseable date or number").alias("reason"))
    return Ingested(rows, quarantine)


def ingest_panel_csv(spark: SparkSession, path: str, out_folder: str) -> Ingested:
    """Load the CSV export and write the typed panel and the quarantine
    table; returns both as read back from the written folders."""
    got = read_panel_csv(spark, path)
    got.rows.write.mode("overwrite").parquet(f"{out_folder}/panel")
    got.quarantine.write.mode("overwrite").parquet(f"{out_folder}/quarantine")
    return Ingested(spark.read.parquet(f"{out_folder}/panel"), spark.read.parquet(f"{out_folder}/quarantine"))
