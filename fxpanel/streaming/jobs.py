"""Streaming jobs over the live feed: ingest, hourly monitor, feature rows
and live scoring.  Each job runs the feed stream over everything available
(``availableNow``) into a fresh folder under the checkpoint folder, then
returns its final table.  A backlog is taken in micro-batches of a fixed size,
however many files it lies in.  Running ``run_feed`` again on the same folder
resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxpanel.ml.store import load_model, save_model
from fxpanel.ml.training import score
from fxpanel.plans.panel import VOLATILITY_QUANTILE_SQL, panel_threshold
from fxpanel.session import new_run_folder
from fxpanel.sources.tables import FEED_SCHEMA
from fxpanel.spec import LAGS
from fxpanel.streaming import feed


def feed_source(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """The folder holding the feed's files and their pattern, whether the feed
    is stored as one file or as a folder of part files."""
    folder = data_dir.rstrip("/")
    files = spark.read.schema(FEED_SCHEMA).parquet(f"{folder}/fx_feed.parquet").inputFiles()
    if any(file.endswith("/fx_feed.parquet") for file in files):
        return folder, "fx_feed.parquet"
    return f"{folder}/fx_feed.parquet", "*.parquet"


def run_backlog(
    spark: SparkSession, data_dir: str, threshold: float | None, scorer=None, with_outcomes: bool = False
) -> feed.FeedOutputs:
    """Everything that the feed holds, processed into a fresh folder."""
    return feed.run_feed(
        spark, *feed_source(spark, data_dir), new_run_folder(spark, "feed"), threshold, scorer,
        max_files_per_trigger=None, with_outcomes=with_outcomes,
    )


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed ingested as a stream: one row per message id (earliest
    received copy) with its late flag."""
    out = run_backlog(spark, data_dir, None)
    return feed.ingested(spark, out)


def stream_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event hour: kept, late and incomplete messages, series and the
    mean one-day return of non-late messages."""
    out = run_backlog(spark, data_dir, None)
    path = out.path("window_stats")
    feed.window_stats(spark, out).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline feature rows of accepted feed messages, lags continued across
    micro-batches from per-series state."""
    threshold = panel_threshold(spark, data_dir).value
    out = run_backlog(spark, data_dir, threshold)
    return feed.features(spark, out)


def stream_scoring_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Live scoring: feature rows of the feed scored by the saved boosted
    model (with its stored threshold) and appended to a predictions table.
    ``model_path`` names the model; without it, that of this panel is used."""
    from fxpanel.plans.models import pipeline_model

    model = load_model(spark, model_path) if model_path else pipeline_model(spark, data_dir)[0]

    def scorer(rows: DataFrame) -> DataFrame:
        return score(model, rows, ["msg_id", "event_time", "currency", "country", "pct1"])

    out = run_backlog(spark, data_dir, model.threshold, scorer)
    return feed.predictions(spark, out)


def stream_outcome_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every live prediction next to the move that its series made next.
    ``model_path`` names the saved model; without it, that of this panel is saved
    and loaded from there."""
    from fxpanel.plans.models import pipeline_model

    if model_path is None:
        model_path = save_model(spark, pipeline_model(spark, data_dir)[0], new_run_folder(spark, "outcome-model"), "model")
    model = load_model(spark, model_path)

    def scorer(rows: DataFrame) -> DataFrame:
        return score(model, rows, ["msg_id", "event_time", "currency", "country", "pct1"])

    out = run_backlog(spark, data_dir, model.threshold, scorer, with_outcomes=True)
    return feed.outcomes(spark, out)


# Reference SQL (DuckDB) over the tables registered as views under their
# names: the whole feed processed at once, which the stream must equal
# however its messages fall into micro-batches.

FEED_INGEST_SQL = """
WITH kept AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY received_at) AS rn FROM fx_feed
  ) WHERE rn = 1
)
SELECT * EXCLUDE (prev_max), coalesce(event_time <= prev_max, false) AS late FROM (
  SELECT *, max(event_time) OVER (
    PARTITION BY currency, country ORDER BY received_at
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS prev_max
  FROM kept
)
"""

STREAM_WINDOW_STATS_SQL = f"""
SELECT date_trunc('hour', event_time) AS window_start,
       count(*) AS n_messages,
       count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE NOT late AND (pct_change_1d IS NULL OR isnan(pct_change_1d))) AS n_missing,
       count(DISTINCT (currency, country)) FILTER (WHERE NOT late) AS n_series,
       avg(pct_change_1d) FILTER (WHERE NOT late AND pct_change_1d IS NOT NULL AND NOT isnan(pct_change_1d))
         AS avg_pct_change_1d
FROM ({FEED_INGEST_SQL}) GROUP BY 1
"""

_STREAM_LAGS = ",\n".join(
    f"lag({src}, {k}) OVER w AS {short}_lag_{k}"
    for src, short in (("pct_change_1d", "pct1"), ("pct_change_7d", "pct7"), ("pct_change_30d", "pct30"))
    for k in LAGS
)
_STREAM_DOUBLES = (
    ["exchange_rate", "pct1", "pct7", "pct30", "rolling7", "rolling30", "vol_7d", "vol_30d"]
    + [f"{c}_lag_{k}" for c in ("pct1", "pct7", "pct30") for k in LAGS]
    + ["mom7", "mom30"]
)

STREAM_FEATURE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT msg_id, event_time, currency, country, exchange_rate, pct_change_1d AS pct1, pct_change_7d AS pct7,
         pct_change_30d AS pct30, rolling_7d_vol AS rolling7, rolling_30d_avg AS rolling30,
         rolling_7d_vol AS vol_7d, rolling_30d_avg AS vol_30d,
         {_STREAM_LAGS},
         pct_change_7d - pct_change_1d AS mom7, pct_change_30d - pct_change_7d AS mom30
  FROM ({FEED_INGEST_SQL}) i, ({VOLATILITY_QUANTILE_SQL}) t
  WHERE NOT i.late AND i.pct_change_1d IS NOT NULL AND NOT isnan(i.pct_change_1d)
    AND i.rolling_7d_vol > t.threshold AND NOT isnan(i.rolling_7d_vol)
  WINDOW w AS (PARTITION BY currency, country ORDER BY event_time, msg_id)
) WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _STREAM_DOUBLES)}
"""

#: Feature rows with the next accepted message of their series.
STREAM_OUTCOMES_SQL = f"""
SELECT * FROM (
  SELECT msg_id, event_time, currency, country, lead(msg_id) OVER w AS outcome_msg_id,
         lead(event_time) OVER w AS outcome_time, lead(pct_change_1d) OVER w AS actual_pct1,
         CASE WHEN lead(pct_change_1d) OVER w > 0 THEN 1 ELSE 0 END AS actual_up
  FROM ({FEED_INGEST_SQL}) i, ({VOLATILITY_QUANTILE_SQL}) t
  WHERE NOT i.late AND i.pct_change_1d IS NOT NULL AND NOT isnan(i.pct_change_1d)
    AND i.rolling_7d_vol > t.threshold AND NOT isnan(i.rolling_7d_vol)
  WINDOW w AS (PARTITION BY currency, country ORDER BY event_time, msg_id)
) WHERE outcome_msg_id IS NOT NULL AND msg_id IN (SELECT msg_id FROM ({STREAM_FEATURE_ROWS_SQL}))
"""
