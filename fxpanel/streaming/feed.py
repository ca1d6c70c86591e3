"""The live hourly feed as a Structured Streaming job.

One stateful operator, keyed by series, does everything that depends on
arrival order (``applyInPandasWithState``; Spark has no built-in for it):

* drops repeated deliveries: a message id already kept is dropped, and of
  two copies in one micro-batch the earliest received is kept;
* flags a kept message *late* when an earlier-received kept message of the
  series already reached its event time;
* for accepted messages (not late, a one-day return, volatility strictly
  above the stored threshold) continues the 21 pipeline lags from the last
  14 accepted rows of the series, which it keeps as state, and names the
  accepted message before it.

Messages received at the same moment are ordered by event time.  If a micro-batch
ends between them, those already sent are sent again, marked *revised*, once the
others arrive; the final tables leave out what was revised later.

State per series is small and bounded except for the kept message ids,
which grow with the series' own history (one id per hour).

Each micro-batch is written by ``foreachBatch`` into folders named by the
batch id, overwritten on replay, so a restart from the checkpoint re-runs
the unfinished batch with the same offsets and state and writes it once.
Final tables are unions over the batch folders; hourly monitor statistics
are sums of per-batch partial counts, so they do not depend on how messages
fall into micro-batches.  Predictions that still wait for their series' next
message are carried from batch to batch in such a folder, too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from fxpanel.functions.columns import is_missing, positive_direction
from fxpanel.operators.cleaning import drop_incomplete_rows
from fxpanel.session import ship_package
from fxpanel.sources.tables import FEED_SCHEMA
from fxpanel.spec import LAGS, MEASURES, PIPELINE_RENAMES

HISTORY = max(LAGS)
LAGGED = ("pct_change_1d", "pct_change_7d", "pct_change_30d")
SHORT = {"pct_change_1d": "pct1", "pct_change_7d": "pct7", "pct_change_30d": "pct30"}
LAG_NAMES = [f"{SHORT[c]}_lag_{k}" for c in LAGGED for k in LAGS]
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

#: Columns of accepted messages that the state keeps: of the last ones before the
#: newest moment of receipt, and of all received at that moment.
KEPT = ("event_time", "msg_id", *MEASURES)

STATE_SCHEMA = T.StructType(
    [
        T.StructField("last_received", T.LongType()),
        T.StructField("max_before_last", T.LongType()),
        T.StructField("max_at_last", T.LongType()),
        T.StructField("seen_ids", T.ArrayType(T.LongType())),
    ]
    + [
        T.StructField(f"{part}_{c}", T.ArrayType(T.DoubleType() if c in MEASURES else T.LongType()))
        for part in ("hist", "open")
        for c in KEPT
    ]
)

OUTPUT_SCHEMA = T.StructType(
    list(FEED_SCHEMA.fields)
    + [T.StructField(c, T.BooleanType()) for c in ("late", "accepted", "revised")]
    + [T.StructField("previous_id", T.LongType())]
    + [T.StructField(n, T.DoubleType()) for n in LAG_NAMES]
)

#: Most bytes of files that one micro-batch takes.  Every micro-batch reads and
#: writes the state of its series and several tables, whatever it brings, so a
#: backlog of many small files is taken in few of them.
BATCH_BYTES = 256 << 20

_NONE = np.iinfo(np.int64).min


def _as_int(ts: pd.Series) -> np.ndarray:
    return ts.astype("datetime64[ns]").astype(np.int64).to_numpy()


def _late(received: np.ndarray, event: np.ndarray, last: int, before: int, at_last: int) -> tuple[np.ndarray, int, int, int]:
    """Late flags of messages in order of receipt, and the state after them: the
    last moment of receipt and the latest event before and at that moment."""
    late = np.zeros(len(received), dtype=bool)
    i = 0
    while i < len(received):
        j = int(np.searchsorted(received, received[i], side="right"))
        if received[i] != last:
            last, before, at_last = int(received[i]), max(before, at_last), _NONE
        late[i:j] = event[i:j] <= before
        at_last = max(at_last, int(event[i:j].max()))
        i = j
    return late, last, before, at_last


def series_step(threshold: float | None):
    """The per-series stateful function for one micro-batch."""
    thr = float("nan") if threshold is None else float(threshold)

    def kept(values, received: int) -> pd.DataFrame:
        rows = pd.DataFrame({c: np.asarray(v, dtype=float if c in MEASURES else np.int64) for c, v in zip(KEPT, values)})
        return rows.assign(_received=received, revised=True)

    def step(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True)
        if state.exists:
            last_rec, max_before, max_at_last, seen, *arrays = state.get
        else:
            last_rec, max_before, max_at_last, seen, arrays = _NONE, _NONE, _NONE, [], [[]] * (2 * len(KEPT))
        seen = set(seen)
        history, waiting = kept(arrays[: len(KEPT)], _NONE), kept(arrays[len(KEPT) :], last_rec)
        pdf = pdf.sort_values(["received_at", "msg_id"], kind="mergesort")
        pdf = pdf[~pdf["msg_id"].isin(seen)].drop_duplicates("msg_id", keep="first")
        if pdf.empty:
            return
        received = _as_int(pdf["received_at"])
        late, newest, max_before, max_at_last = _late(
            received, _as_int(pdf["event_time"]), last_rec, max_before, max_at_last
        )
        with np.errstate(invalid="ignore"):
            accepted = ~late & pdf["pct_change_1d"].notna() & (pdf["rolling_7d_vol"] > thr)
        pdf = pdf.assign(late=late, accepted=accepted, _received=received, revised=False)
        new = pdf[pdf["accepted"]].assign(event_time=_as_int(pdf.loc[pdf["accepted"], "event_time"]))
        rows = pd.concat([part for part in (waiting, new[waiting.columns]) if len(part)] or [waiting])
        rows = rows.sort_values(["_received", "event_time", "msg_id"], kind="mergesort")
        rows = pd.concat([history, rows], ignore_index=True) if len(history) else rows.reset_index(drop=True)
        lags = {
            f"{SHORT[c]}_lag_{k}": rows[c].shift(k) for c in LAGGED for k in LAGS
        }
        found = rows.assign(previous_id=rows["msg_id"].astype("Int64").shift(1), **lags)
        # Messages sent before are sent again only if others of their moment came.
        again = found["revised"] & (found["_received"] == last_rec) & bool((new["_received"] == last_rec).any())
        found = found[again | ~found["revised"]]

        out = pdf.drop(columns="revised").merge(
            found[["msg_id", "revised", "previous_id", *LAG_NAMES]], on="msg_id", how="left"
        )
        out["revised"] = False
        revised = found[found["revised"]]
        if len(revised):
            at = pd.to_datetime(revised["event_time"])
            revised = revised.assign(
                currency=key[0], country=key[1], event_time=at, received_at=pdf["received_at"].iloc[0], late=False, accepted=True
            )
            out = pd.concat([out, revised[[c for c in out.columns if c in revised]]], ignore_index=True)
        newest_rows = rows["_received"] == newest
        tails = rows[~newest_rows].tail(HISTORY), rows[newest_rows]
        seen.update(pdf["msg_id"].astype(np.int64).tolist())
        state.update(
            (newest, int(max_before), int(max_at_last), sorted(seen), *(part[c].tolist() for part in tails for c in KEPT))
        )
        yield out[OUTPUT_SCHEMA.names]

    return step


def read_feed_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = 1
) -> DataFrame:
    """The feed as a stream with a declared schema: the files of ``folder``
    matching ``file_glob``, taken in arrival (modification) order.  A micro-batch
    takes ``max_files_per_trigger`` files or, if that is None, ``BATCH_BYTES``."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BATCH_BYTES)
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option(*limit)
        .option("pathGlobFilter", file_glob)
        .parquet(folder)
    )


def processed_feed(stream: DataFrame, threshold: float | None) -> DataFrame:
    """Kept messages with their late flag, accepted flag and lags."""
    ship_package(stream.sparkSession)
    return stream.groupBy("currency", "country").applyInPandasWithState(
        series_step(threshold),
        OUTPUT_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def feature_rows(processed: DataFrame) -> DataFrame:
    """Pipeline feature rows of accepted messages, complete rows only."""
    rows = processed.where(F.col("accepted")).drop("late", "accepted", "revised", "previous_id")
    rows = rows.withColumns({"vol_7d": F.col("rolling_7d_vol"), "vol_30d": F.col("rolling_30d_avg")})
    rows = rows.toDF(*[PIPELINE_RENAMES.get(c, c) for c in rows.columns])
    rows = rows.withColumns({"mom7": F.col("pct7") - F.col("pct1"), "mom30": F.col("pct30") - F.col("pct7")})
    ordered = (
        ["msg_id", "event_time", "currency", "country", "exchange_rate", "pct1", "pct7", "pct30", "rolling7", "rolling30"]
        + ["vol_7d", "vol_30d"]
        + LAG_NAMES
        + ["mom7", "mom30"]
    )
    return drop_incomplete_rows(rows.select(*ordered))


def utc_hour(ts: str) -> Column:
    """Start of the whole UTC hour holding the instant, whatever the
    session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(F.col(ts)) / F.lit(3600)) * F.lit(3600))


def window_partials(processed: DataFrame) -> DataFrame:
    """Per event hour, partial counts of one micro-batch's kept messages."""
    hour = utc_hour("event_time")
    ok = ~F.col("late")
    present = ok & ~is_missing("pct_change_1d")
    return processed.groupBy(hour.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if(F.col("late")).alias("n_late"),
        F.count_if(ok & is_missing("pct_change_1d")).alias("n_missing"),
        F.sum(F.when(present, F.col("pct_change_1d"))).alias("sum_pct"),
        F.count_if(present).alias("n_pct"),
    )


def window_series(processed: DataFrame) -> DataFrame:
    hour = utc_hour("event_time")
    return processed.where(~F.col("late")).select(hour.alias("window_start"), "currency", "country").distinct()


@dataclass(frozen=True)
class FeedOutputs:
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


_SERIES = ("currency", "country")


def _still_open(predictions: DataFrame) -> DataFrame:
    """Of each series the predictions of its newest moment of receipt and the last
    one before: only their next message can still come or change."""
    newest = Window.partitionBy(*_SERIES).orderBy(F.desc("received_at"))
    older = newest.orderBy(F.desc("received_at"), F.desc("event_time"), F.desc("msg_id"))
    ranked = predictions.withColumns({"_moment": F.dense_rank().over(newest), "_place": F.row_number().over(older)})
    last = F.min(F.when(F.col("_moment") == 2, F.col("_place"))).over(Window.partitionBy(*_SERIES))
    ranked = ranked.withColumn("_last", last)
    return ranked.where((F.col("_moment") == 1) | (F.col("_place") == F.col("_last"))).select(*predictions.columns)


def write_outcomes(outputs: FeedOutputs, batch: DataFrame, scored: DataFrame, batch_id: int) -> None:
    """Pair the predictions that were waiting, and those of this batch, with the
    accepted messages that follow them, and carry on those still open."""
    spark = batch.sparkSession
    waiting = read_batches(spark, outputs.path("open_predictions"), OPEN_SCHEMA, keep_id=True)
    waiting = waiting.where(F.col("batch_id") < batch_id)
    last = waiting.agg(F.max("batch_id")).first()[0]
    waiting = waiting.where(F.col("batch_id") == F.lit(last)).drop("batch_id")
    waiting = waiting.join(batch.where("revised").select("msg_id"), "msg_id", "left_anti").select(*OPEN_SCHEMA.names)
    new = scored.join(batch.select("msg_id", "received_at"), "msg_id").select(*OPEN_SCHEMA.names)
    known = waiting.unionByName(new).persist()
    next_message = batch.where("accepted").select(
        F.col("previous_id").alias("msg_id"), F.col("msg_id").alias("outcome_msg_id"),
        F.col("event_time").alias("outcome_time"), F.col("pct_change_1d").alias("actual_pct1"),
        positive_direction("pct_change_1d").alias("actual_up"),
    )
    sub = f"batch_id={batch_id}"
    found = known.join(next_message, "msg_id").select(*(f.name for f in OUTCOME_FIELDS))
    found.write.mode("overwrite").parquet(f"{outputs.path('outcomes')}/{sub}")
    _still_open(known).write.mode("overwrite").parquet(f"{outputs.path('open_predictions')}/{sub}")
    known.unpersist()


def batch_writer(outputs: FeedOutputs, scorer=None, with_features: bool = True, with_outcomes: bool = False):
    """foreachBatch sink: each table gets a folder per batch id, replaced
    when a batch is replayed after a restart.  Feature rows are only written
    where ``with_features`` asks for them, outcomes of predictions where
    ``with_outcomes`` does."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sub = f"batch_id={batch_id}"
            new = batch.where(~F.col("revised"))
            new.select(*FEED_COLUMNS, "late").write.mode("overwrite").parquet(f"{outputs.path('ingest')}/{sub}")
            window_partials(new).write.mode("overwrite").parquet(f"{outputs.path('window_partials')}/{sub}")
            window_series(new).write.mode("overwrite").parquet(f"{outputs.path('window_series')}/{sub}")
            if not with_features:
                return
            # Messages of a moment that was sent before also change what follows the one before them.
            revised = batch.where("revised")
            moments = revised.select(*_SERIES, "received_at").distinct()
            changed = batch.where("accepted AND previous_id IS NOT NULL").join(moments, [*_SERIES, "received_at"], "left_semi")
            revised = revised.select("msg_id", F.lit(True).alias("itself")).unionByName(
                changed.select(F.col("previous_id").alias("msg_id"), F.lit(False).alias("itself"))
            )
            revised.write.mode("overwrite").parquet(f"{outputs.path('revised')}/{sub}")
            feats = feature_rows(batch)
            feats.write.mode("overwrite").parquet(f"{outputs.path('features')}/{sub}")
            if scorer is not None:
                path = f"{outputs.path('predictions')}/{sub}"
                scorer(feats).write.mode("overwrite").parquet(path)
                if with_outcomes:
                    write_outcomes(outputs, batch, batch.sparkSession.read.parquet(path), batch_id)
        finally:
            batch.unpersist()

    return write


def start_feed(
    spark: SparkSession,
    feed_folder: str,
    file_glob: str,
    folder: str,
    threshold: float | None,
    scorer=None,
    max_files_per_trigger: int | None = 1,
    processing_time: str | None = None,
    with_outcomes: bool = False,
) -> StreamingQuery:
    """Start the feed query.  With ``processing_time`` (for example
    ``"23 seconds"``) it keeps running and picks up new files as they land;
    without it, it processes what is available and stops.  Without a
    ``threshold`` no feature rows are made."""
    outputs = FeedOutputs(folder)
    stream = read_feed_stream(spark, feed_folder, file_glob, max_files_per_trigger)
    writer = (
        processed_feed(stream, threshold)
        .writeStream.foreachBatch(batch_writer(outputs, scorer, threshold is not None, with_outcomes))
        .option("checkpointLocation", outputs.path("_checkpoint"))
    )
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_feed(
    spark: SparkSession,
    feed_folder: str,
    file_glob: str,
    folder: str,
    threshold: float | None,
    scorer=None,
    max_files_per_trigger: int | None = 1,
    timeout_seconds: int | None = None,
    with_outcomes: bool = False,
) -> FeedOutputs:
    """Process every file available in the feed folder once and stop; a
    second call with the same folder resumes from its checkpoint."""
    query = start_feed(
        spark, feed_folder, file_glob, folder, threshold, scorer, max_files_per_trigger, with_outcomes=with_outcomes
    )
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise query.exception()
    return FeedOutputs(folder)


def read_batches(spark: SparkSession, path: str, schema: T.StructType, keep_id: bool = False) -> DataFrame:
    """All batches of a table; empty if no batch was ever written."""
    with_id = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    try:
        rows = spark.read.schema(with_id).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], with_id)
    return rows if keep_id else rows.drop("batch_id")


def _current(spark: SparkSession, outputs: FeedOutputs, name: str, fields: list[T.StructField], next_counts: bool) -> DataFrame:
    """A table keyed by message without the rows that a later batch revised: because
    the message itself changed or, if ``next_counts``, the one after it."""
    rows = read_batches(spark, outputs.path(name), T.StructType(fields), keep_id=True)
    revised = read_batches(spark, outputs.path("revised"), REVISED_SCHEMA, keep_id=True)
    if not next_counts:
        revised = revised.where("itself")
    last = revised.groupBy("msg_id").agg(F.max("batch_id").alias("_revised"))
    kept = rows.join(last, "msg_id", "left").where("_revised IS NULL OR batch_id >= _revised")
    return kept.select(*(f.name for f in fields))


REVISED_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("itself", T.BooleanType())])

INGEST_SCHEMA = T.StructType(list(FEED_SCHEMA.fields) + [T.StructField("late", T.BooleanType())])


def ingested(spark: SparkSession, outputs: FeedOutputs) -> DataFrame:
    """Final ingest table: one row per kept message with its late flag."""
    return read_batches(spark, outputs.path("ingest"), INGEST_SCHEMA).select(*FEED_COLUMNS, "late")


def window_stats(spark: SparkSession, outputs: FeedOutputs) -> DataFrame:
    """Final hourly monitor rows from the per-batch partials."""
    partial_schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("n_messages", T.LongType()),
            T.StructField("n_late", T.LongType()),
            T.StructField("n_missing", T.LongType()),
            T.StructField("sum_pct", T.DoubleType()),
            T.StructField("n_pct", T.LongType()),
        ]
    )
    series_schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("currency", T.StringType()),
            T.StructField("country", T.StringType()),
        ]
    )
    partials = read_batches(spark, outputs.path("window_partials"), partial_schema)
    series = read_batches(spark, outputs.path("window_series"), series_schema)
    totals = partials.groupBy("window_start").agg(
        F.sum("n_messages").alias("n_messages"),
        F.sum("n_late").alias("n_late"),
        F.sum("n_missing").alias("n_missing"),
        F.sum("sum_pct").alias("sum_pct"),
        F.sum("n_pct").alias("n_pct"),
    )
    distinct_series = series.groupBy("window_start").agg(
        F.count_distinct(F.col("currency"), F.col("country")).alias("n_series")
    )
    joined = totals.join(distinct_series, "window_start", "left")
    return joined.select(
        "window_start",
        F.col("n_messages").cast("bigint"),
        F.col("n_late").cast("bigint"),
        F.col("n_missing").cast("bigint"),
        F.coalesce(F.col("n_series"), F.lit(0)).cast("bigint").alias("n_series"),
        F.try_divide(F.col("sum_pct"), F.col("n_pct").cast("double")).alias("avg_pct_change_1d"),
    )


FEATURE_SCHEMA_FIELDS = (
    [
        T.StructField("msg_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("currency", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
    + [T.StructField(n, T.DoubleType()) for n in ["exchange_rate", "pct1", "pct7", "pct30", "rolling7", "rolling30", "vol_7d", "vol_30d"]]
    + [T.StructField(n, T.DoubleType()) for n in LAG_NAMES]
    + [T.StructField("mom7", T.DoubleType()), T.StructField("mom30", T.DoubleType())]
)


def features(spark: SparkSession, outputs: FeedOutputs) -> DataFrame:
    return _current(spark, outputs, "features", FEATURE_SCHEMA_FIELDS, next_counts=False)


PREDICTION_FIELDS = [
    T.StructField("msg_id", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("currency", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("pct1", T.DoubleType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
]


def predictions(spark: SparkSession, outputs: FeedOutputs) -> DataFrame:
    return _current(spark, outputs, "predictions", PREDICTION_FIELDS, next_counts=False)


OPEN_SCHEMA = T.StructType([f for f in PREDICTION_FIELDS if f.name != "pct1"] + [T.StructField("received_at", T.TimestampType())])

OUTCOME_FIELDS = [
    *(f for f in PREDICTION_FIELDS if f.name not in ("pct1", "probability", "prediction")),
    T.StructField("probability", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("outcome_msg_id", T.LongType()),
    T.StructField("outcome_time", T.TimestampType()),
    T.StructField("actual_pct1", T.DoubleType()),
    T.StructField("actual_up", T.IntegerType()),
]


def outcomes(spark: SparkSession, outputs: FeedOutputs) -> DataFrame:
    """Predictions with the accepted message of their series that came next."""
    return _current(spark, outputs, "outcomes", OUTCOME_FIELDS, next_counts=True)
