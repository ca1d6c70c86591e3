"""Benchmark passages in documents, by a prefix-filtered set join.

An item occurs in a document where a window of consecutive item words does.
Of each window only its rarest word over all documents is joined: a document
without that word cannot hold the window.  What the join finds is kept only if
the window fits in the document at that place and all its words agree.  All
steps are DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxpanel.llm.tables import UPPER, row_key
from fxpanel.session import materialize

#: Words per window.
WINDOW = 10

#: Hash values that stand for the searched words when document words are
#: sifted; false hits only cost time, for the join compares the words.
SIFT_VALUES = 1 << 18

#: Up to this many windows are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 200_000

#: ASCII characters that separate words.
_SEPARATORS = "".join(map(chr, (*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80))))


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters, digits and non-ASCII characters,
    with A-Z in lower case.  Null and empty texts have none."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER + _SEPARATORS, UPPER.lower() + " " * len(_SEPARATORS))
    return F.array_remove(F.split(plain, " "), "")


def _sift(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SIFT_VALUES)).cast("int")


def _sifted(words: DataFrame) -> list[int]:
    """Hash values of a table's words; at most ``SIFT_VALUES`` numbers."""
    return [row[0] for row in words.select(_sift(F.col("word"))).distinct().collect()]


def item_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window): every window of consecutive words of each item; an
    item of fewer words is one window, one without words has none."""
    words = F.col("words")
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - WINDOW + 1, F.lit(1)))
    return (
        benchmark.select("item_id", words_of(F.col("text")).alias("words"))
        .where(F.size(words) > 0)
        .select("item_id", F.explode(F.transform(starts, lambda i: F.slice(words, i, WINDOW))).alias("window"))
        .distinct()
    )


def rarest_words(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """``windows`` with ``word``, the window's rarest over all documents, and
    ``before``, how many words of the window stand before its first occurrence.
    Words are counted by their sift value, which only affects the order.
    Windows with a word that no document has are left out."""
    counts = (
        documents.select(F.explode(words_of(F.col("text"))).alias("word"))
        .select(_sift(F.col("word")).alias("value"))
        .groupBy("value")
        .agg(F.count("*").alias("count"))
    )
    each = windows.select("item_id", "window", F.posexplode("window").alias("before", "word"))
    ranked = F.struct(F.coalesce("count", F.lit(0)).alias("count"), "before", "word")
    return (
        each.withColumn("value", _sift(F.col("word"))).join(counts, "value", "left")
        .groupBy("item_id", "window")
        .agg(F.min(ranked).alias("rarest"))
        .where("rarest.count > 0")
        .select("item_id", "window", "rarest.word", "rarest.before")
    )


def _covered(spans: Column) -> Column:
    """Length of the union of (start, end) spans."""

    def add(state: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], state["end"]), F.lit(0))
        return F.struct(
            (state["words"] + new).alias("words"), F.greatest(state["end"], span["end"]).alias("end")
        )

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, add, lambda state: state["words"])


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per distinct (doc_id, text): doc_id, key (see ``row_key``),
    n_words, n_hit (words inside an occurrence of a window) and items, the ids
    of the items with such windows, in the order of their text.  Rows that
    repeat both id and text are one document.  Null and empty texts have no
    words; an empty benchmark hits nothing."""
    texts = documents.select("doc_id", "text")
    windows = materialize(rarest_words(item_windows(benchmark), texts), "benchmark-windows")
    few = windows.count() <= BROADCAST_WINDOWS
    wanted = _sifted(windows)

    words = F.col("words")
    place = F.transform(words, lambda w, i: F.when(_sift(w).isin(wanted), i))
    near = F.transform(
        F.array_compact(place),
        lambda i: F.struct(
            i.alias("at"),
            F.get(words, i).alias("word"),
            # The words around place i that a window over it can reach.
            F.slice(words, F.greatest(i - WINDOW + 2, F.lit(1)), F.least(i, F.lit(WINDOW - 1)) + WINDOW).alias("around"),
        ),
    )
    candidates = (
        texts.select("doc_id", row_key().alias("key"), words_of(F.col("text")).alias("words"))
        .select("doc_id", "key", F.size(words).alias("n_words"), near.alias("near"))
        .select("doc_id", "key", "n_words", F.posexplode_outer("near").alias("nth", "place"))
        .select("doc_id", "key", "n_words", "nth", "place.*")
    )
    found = candidates.join(F.broadcast(windows) if few else windows, "word", "left")
    size = F.size("window")
    start = F.col("at") - F.col("before")
    inside = (start >= 0) & (start + size <= F.col("n_words"))
    first = F.least(F.col("at"), F.lit(WINDOW - 1)) - F.col("before") + 1
    hit = F.when(inside, F.slice("around", F.greatest(first, F.lit(1)), size) == F.col("window")).otherwise(False)
    found = found.select(
        "doc_id", "key", "n_words", "nth", F.coalesce(hit, F.lit(False)).alias("hit"),
        start.alias("start"), (start + size).alias("end"), "item_id",
    ).where("hit or nth is null or nth = 0")
    per_document = found.groupBy("doc_id", "key", "n_words").agg(
        F.collect_set(F.when(F.col("hit"), F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(F.col("hit"), F.col("item_id").cast("string"))).alias("items"),
    )
    return per_document.select(
        "doc_id", "key", "n_words", _covered(F.col("spans")).alias("n_hit"), F.array_sort("items").alias("items")
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``documents`` without those that hold a benchmark window."""
    found = find_contamination(documents, benchmark).where("n_hit > 0").select("key")
    return documents.withColumn("__key", row_key()).join(
        found.withColumnRenamed("key", "__key"), "__key", "left_anti"
    ).select(*documents.columns)
