"""Daily panel rows from the hourly live feed, kept right as late messages arrive.

Every micro-batch writes two folders named by its id, which a replay after a restart
replaces: the last rate that it brought for each series and day, and the panel rows
that this changes.  The newest row of a series and day counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fxpanel.functions.columns import utc_day
from fxpanel.operators.repair import changes_and_averages, is_usable_rate
from fxpanel.session import new_run_folder
from fxpanel.sources.tables import FEED_SCHEMA
from fxpanel.spec import MEASURES
from fxpanel.streaming.feed import FeedOutputs, processed_feed, read_batches, read_feed_stream
from fxpanel.streaming.jobs import FEED_INGEST_SQL, feed_source

_SERIES = ("currency", "country")

_KEY = [T.StructField("date", T.DateType()), *(T.StructField(c, T.StringType()) for c in _SERIES)]
CLOSING_SCHEMA = T.StructType([*_KEY, *(f for f in FEED_SCHEMA if f.name in ("event_time", "msg_id", "exchange_rate"))])
DAILY_SCHEMA = T.StructType([*_KEY, *(f for f in FEED_SCHEMA if f.name in MEASURES)])


def closing_rates(rows: DataFrame) -> DataFrame:
    """The last row (event_time, then msg_id) of each series and ``date``."""
    last = F.max(F.struct("event_time", "msg_id", "exchange_rate")).alias("_last")
    return rows.groupBy(*_SERIES, "date").agg(last).select(*_SERIES, "date", "_last.*")


def daily_writer(outputs: FeedOutputs):
    """foreachBatch sink that keeps the daily rows up to date."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, sub = batch.sparkSession, f"batch_id={batch_id}"
        messages = batch.where(is_usable_rate()).withColumn("date", utc_day("event_time"))
        closing_rates(messages).write.mode("overwrite").parquet(f"{outputs.path('closings')}/{sub}")
        closings = read_batches(spark, outputs.path("closings"), CLOSING_SCHEMA, keep_id=True)
        changed = closings.where(F.col("batch_id") == batch_id).groupBy(*_SERIES).agg(F.min("date").alias("_from"))
        # Rows before the first changed day stay as they are; later ones may depend on it.
        rates = closing_rates(closings.where(F.col("batch_id") <= batch_id)).join(changed, list(_SERIES))
        rows = changes_and_averages(rates, _SERIES).where(F.col("date") >= F.col("_from"))
        rows.select(*DAILY_SCHEMA.names).write.mode("overwrite").parquet(f"{outputs.path('daily')}/{sub}")

    return write


def daily_rows(spark: SparkSession, outputs: FeedOutputs) -> DataFrame:
    """The daily table: of each series and day the row that was written last."""
    rows = read_batches(spark, outputs.path("daily"), DAILY_SCHEMA, keep_id=True)
    newest = rows.groupBy(*_SERIES, "date").agg(F.max_by(F.struct(*MEASURES), "batch_id").alias("_row"))
    return newest.select("date", *_SERIES, "_row.*")


def run_daily(spark: SparkSession, feed_folder: str, file_glob: str, folder: str, max_files_per_trigger: int | None = 1) -> FeedOutputs:
    """Take every file available in the feed folder into the daily table and stop; a
    second call with the same folder resumes from its checkpoint."""
    outputs = FeedOutputs(folder)
    stream = read_feed_stream(spark, feed_folder, file_glob, max_files_per_trigger)
    query = (
        processed_feed(stream, None).writeStream.foreachBatch(daily_writer(outputs))
        .option("checkpointLocation", outputs.path("_checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return outputs


def feed_to_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed as daily rows in the panel's layout, for retraining."""
    folder = new_run_folder(spark, "daily-feed")
    return daily_rows(spark, run_daily(spark, *feed_source(spark, data_dir), folder, max_files_per_trigger=None))


#: Reference SQL (DuckDB): the whole feed at once.
DAILY_FEED_SQL = f"""
WITH closings AS (
  SELECT currency, country, CAST(timezone('UTC', event_time) AS DATE) AS date,
         arg_max(exchange_rate, (event_time, msg_id)) AS rate
  FROM ({FEED_INGEST_SQL}) WHERE exchange_rate > 0 AND isfinite(exchange_rate) GROUP BY ALL
),
changes AS (
  SELECT *, row_number() OVER w AS n, 100 * (rate / lag(rate, 1) OVER w - 1) AS pct_change_1d,
         100 * (rate / lag(rate, 7) OVER w - 1) AS pct_change_7d, 100 * (rate / lag(rate, 30) OVER w - 1) AS pct_change_30d
  FROM closings WINDOW w AS (PARTITION BY currency, country ORDER BY date)
)
SELECT date, currency, country, rate AS exchange_rate, pct_change_1d, pct_change_7d, pct_change_30d,
       CASE WHEN n > 7 THEN stddev_samp(pct_change_1d) OVER (w ROWS 6 PRECEDING) END AS rolling_7d_vol,
       CASE WHEN n >= 30 THEN avg(rate) OVER (w ROWS 29 PRECEDING) END AS rolling_30d_avg
FROM changes WINDOW w AS (PARTITION BY currency, country ORDER BY date)
"""
