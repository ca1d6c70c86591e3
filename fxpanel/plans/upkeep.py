"""Upkeep of stored tables: the repaired panel, what predictions would have
earned on it, and the feature table brought up to date with a new batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxpanel.operators import backtest as earnings
from fxpanel.operators.cleaning import parse_dates
from fxpanel.operators.features import pipeline_features
from fxpanel.operators.repair import repair_panel, rows_set_aside
from fxpanel.operators.updates import apply_changes, feature_changes
from fxpanel.functions.columns import utc_day
from fxpanel.plans.features import PIPELINE_FEATURE_TABLE_SQL, pipeline_feature_sql
from fxpanel.plans.panel import PANEL_AND_BATCH_SQL, VOLATILITY_QUANTILE_SQL, panel_threshold, raw_batch
from fxpanel.plans.stored import MERGED_PREDICTIONS_SQL, predictions_merge
from fxpanel.session import new_run_folder
from fxpanel.sources import tables


def panel_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repaired panel, written beside the rows set aside and their reasons."""
    folder = new_run_folder(spark, "panel-rebuild")
    panel = tables.panel(spark, data_dir)
    rows_set_aside(panel).write.parquet(f"{folder}/set_aside")
    repair_panel(panel).write.parquet(f"{folder}/panel")
    return spark.read.parquet(f"{folder}/panel")


def backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored run and day: positions, return, running value and drawdown."""
    return earnings.backtest(predictions_merge(spark, data_dir), repair_panel(tables.panel(spark, data_dir), with_series=True))


def feature_update_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """What the new batch removes from and adds to the feature table.  The changes
    are written and applied: the updated table is the next version beside them.
    ``stored`` is the path of the feature table; without it, the panel's is made."""
    folder = new_run_folder(spark, "feature-update")
    panel, threshold = tables.panel(spark, data_dir), panel_threshold(spark, data_dir).value
    if stored is None:
        stored = f"{folder}/features/version=1"
        pipeline_features(panel, threshold)[0].write.parquet(stored)
    batch = raw_batch(spark, data_dir).withColumn("date", utc_day("date"))
    feature_changes(parse_dates(panel), batch, threshold).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")
    apply_changes(spark.read.parquet(stored), changes).write.parquet(f"{folder}/features/version=2")
    return changes


# Reference SQL (DuckDB) over the tables registered as views under their
# names; the tests compare each job above with its statement.

REBUILT_PANEL_SQL = r"""
WITH usable AS (
  SELECT lower(trim(currency, E' \t\n\r')) AS c, lower(trim(country, E' \t\n\r')) AS k,
         trim(currency, E' \t\n\r') AS currency, trim(country, E' \t\n\r') AS country,
         CAST(substr(date, 1, 10) AS DATE) AS date, exchange_rate
  FROM fx_panel
  WHERE currency IS NOT NULL AND country IS NOT NULL AND try_cast(substr(date, 1, 10) AS DATE) IS NOT NULL
    AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}( 00:00:00)?')
    AND exchange_rate > 0 AND isfinite(exchange_rate)
),
currencies AS (
  SELECT c, k, currency FROM (SELECT c, k, currency, count(DISTINCT date) AS n FROM usable GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY c, k ORDER BY n DESC, currency) = 1
),
countries AS (
  SELECT c, k, country FROM (SELECT c, k, country, count(DISTINCT date) AS n FROM usable GROUP BY ALL)
  QUALIFY row_number() OVER (PARTITION BY c, k ORDER BY n DESC, country) = 1
),
changes AS (
  SELECT c, k, date, avg(DISTINCT exchange_rate) AS rate,
         row_number() OVER w AS n,
         100 * (rate / lag(rate, 1) OVER w - 1) AS pct_change_1d,
         100 * (rate / lag(rate, 7) OVER w - 1) AS pct_change_7d,
         100 * (rate / lag(rate, 30) OVER w - 1) AS pct_change_30d
  FROM usable GROUP BY c, k, date WINDOW w AS (PARTITION BY c, k ORDER BY date)
)
SELECT date, currency, country, rate AS exchange_rate, pct_change_1d, pct_change_7d, pct_change_30d,
       CASE WHEN n > 7 THEN stddev_samp(pct_change_1d) OVER (w ROWS 6 PRECEDING) END AS rolling_7d_vol,
       CASE WHEN n >= 30 THEN avg(rate) OVER (w ROWS 29 PRECEDING) END AS rolling_30d_avg
FROM changes JOIN currencies USING (c, k) JOIN countries USING (c, k)
WINDOW w AS (PARTITION BY c, k ORDER BY date)
"""

BACKTEST_SQL = rf"""
WITH panel AS (SELECT lower(currency) AS c, lower(country) AS k, date, pct_change_1d AS move FROM ({REBUILT_PANEL_SQL})),
asked AS (
  SELECT run_id, lower(trim(currency, E' \t\n\r')) AS c, lower(trim(country, E' \t\n\r')) AS k,
         CAST(timezone('UTC', date) AS DATE) AS date,
         CASE WHEN probability > 0.51 THEN 1 WHEN probability < 0.49 THEN -1 ELSE 0 END AS position
  FROM ({MERGED_PREDICTIONS_SQL}) WHERE probability IS NOT NULL AND NOT isnan(probability)
),
daily AS (
  SELECT run_id, a.date, count(*) FILTER (WHERE position <> 0) AS n_positions,
         coalesce(avg(position * move) FILTER (WHERE position <> 0), 0) AS daily_return
  FROM asked a ASOF JOIN panel p ON a.c = p.c AND a.k = p.k AND a.date < p.date
  WHERE move IS NOT NULL GROUP BY run_id, a.date
),
valued AS (
  SELECT *, product(1 + daily_return / 100) OVER (PARTITION BY run_id ORDER BY date) AS value FROM daily
)
SELECT *, 100 * (1 - value / greatest(1, max(value) OVER (PARTITION BY run_id ORDER BY date))) AS drawdown FROM valued
"""

_UPDATED_FEATURES_SQL = pipeline_feature_sql(f"""
SELECT u.date, u.currency, u.country, u.exchange_rate, u.pct_change_1d AS pct1, u.pct_change_7d AS pct7,
       u.pct_change_30d AS pct30, u.rolling_7d_vol AS rolling7, u.rolling_30d_avg AS rolling30,
       u.rolling_7d_vol AS vol_7d, u.rolling_30d_avg AS vol_30d
FROM ({PANEL_AND_BATCH_SQL}) u, ({VOLATILITY_QUANTILE_SQL}) t
WHERE u.pct_change_1d IS NOT NULL AND NOT isnan(u.pct_change_1d)
  AND u.rolling_7d_vol > t.threshold AND NOT isnan(u.rolling_7d_vol)
""")

FEATURE_CHANGES_SQL = f"""
WITH old AS MATERIALIZED ({PIPELINE_FEATURE_TABLE_SQL}), new AS MATERIALIZED ({_UPDATED_FEATURES_SQL})
SELECT 'removed' AS change, * FROM (SELECT * FROM old EXCEPT ALL SELECT * FROM new)
UNION ALL
SELECT 'added' AS change, * FROM (SELECT * FROM new EXCEPT ALL SELECT * FROM old)
"""
