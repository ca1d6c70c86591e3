"""Jobs over the raw panel: cleaning steps, the volatility threshold, the
sorted panel, quality checks and the panel-plus-batch union.

Every job takes the Spark session and the folder holding the tables and
returns a DataFrame; nothing is collected except single scalars (the
threshold and its row count).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fxpanel.functions.columns import calendar_day, utc_day
from fxpanel.operators import cleaning, quality
from fxpanel.operators.ordering import global_positions
from fxpanel.operators.quantile import approx_quantile, exact_group_quantiles, exact_quantile
from fxpanel.operators.series import ascending
from fxpanel.sources import tables
from fxpanel.sources.tables import table_path
from fxpanel.spec import MEASURES, PANEL_COLUMNS, PIPELINE_RENAMES, VOLATILITY_QUANTILE


def cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_missing_return(tables.panel(spark, data_dir))


def aliased_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.alias_volatility(cleaned_panel(spark, data_dir))


def panel_threshold(spark: SparkSession, data_dir: str):
    """Exact 0.4 quantile of 7-day volatility over the cleaned panel."""
    return exact_quantile(cleaned_panel(spark, data_dir), "rolling_7d_vol", VOLATILITY_QUANTILE)


def drop_missing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows that have a one-day return (neither null nor NaN)."""
    return cleaned_panel(spark, data_dir)


def alias_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows plus ``vol_7d`` and ``vol_30d`` copies."""
    return aliased_panel(spark, data_dir)


def volatility_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact panel-wide 0.4 quantile of 7-day volatility: the quiet-day
    threshold, with the number of values it was taken over."""
    q = panel_threshold(spark, data_dir)
    return spark.createDataFrame([(q.value, q.n)], "threshold double, n_values bigint")


def volatility_quantile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass sketch of the same quantile, within 1e-4 of n in rank."""
    q = approx_quantile(cleaned_panel(spark, data_dir), "rolling_7d_vol", VOLATILITY_QUANTILE)
    return spark.createDataFrame([(q.value, q.n)], "threshold double, n_values bigint")


def volatile_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    q = panel_threshold(spark, data_dir)
    return cleaning.volatility_filter(aliased_panel(spark, data_dir), q.value)


def volatility_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile days: rows strictly above the panel-wide threshold."""
    return volatile_panel(spark, data_dir)


def stored_threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile days by the threshold stored with the latest pipeline model
    that has one, tagged with that run's id."""
    runs = tables.model_runs(spark, data_dir)
    return cleaning.filter_by_stored_threshold(aliased_panel(spark, data_dir), runs, "pipeline")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile rows under the pipeline preset's short names."""
    return cleaning.rename_columns(volatile_panel(spark, data_dir), PIPELINE_RENAMES)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with its date text turned into a calendar day."""
    return cleaning.parse_dates(tables.panel(spark, data_dir))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows without a missing value in any column."""
    return cleaning.drop_incomplete_rows(tables.panel(spark, data_dir))


SORT_ORDER = ("currency", "country", "date") + (
    "pct_change_1d",
    "rolling_7d_vol",
    "pct_change_7d",
    "pct_change_30d",
    "rolling_30d_avg",
    "exchange_rate",
)


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw panel in series-then-date order with a 1-based position,
    numbered by a distributed range sort."""
    panel = tables.panel(spark, data_dir)
    return global_positions(panel, ascending(list(SORT_ORDER)), "position").select("position", *PANEL_COLUMNS)


def panel_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each kind of dirt in the raw panel."""
    return quality.panel_validation(tables.panel(spark, data_dir))


def duplicate_panel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series-day keys that occur more than once, with distinct-row counts."""
    return quality.duplicate_panel_keys(tables.panel(spark, data_dir))


def batch_parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch to score, schema-checked before any row is read, NaN
    measures as null."""
    return tables.batch(spark, data_dir)


def raw_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch as stored (NaN kept), with all its columns."""
    return tables.read_raw_batch(spark, table_path(data_dir, "fx_batch"))


def concat_frames(panel_days: DataFrame, batch: DataFrame) -> DataFrame:
    """Panel history and new batch as one table, matched by column name,
    tagged by ``source``; nothing de-duplicated.  A column that only one side
    has is null on the other."""
    p = panel_days.withColumn("source", F.lit("panel"))
    b = batch.withColumn("date", utc_day("date")).withColumn("source", F.lit("batch"))
    first = ["source", "date", "currency", "country", *MEASURES]
    both = p.unionByName(b, allowMissingColumns=True)
    return both.select(*first, *(c for c in both.columns if c not in first))


def concat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel (date as a day) followed by the batch, one table."""
    return concat_frames(parse_dates(spark, data_dir), raw_batch(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: first and last day, rows, rows without a one-day return,
    distinct days and the longest run of calendar days between two observed
    days -- a check for short or broken series before training.

    Days are first reduced to one row per series and day (a grouped
    aggregate), so the window that finds gaps holds at most one row per
    calendar day of a series."""
    days = tables.panel(spark, data_dir).where(F.col("currency").isNotNull() & F.col("country").isNotNull())
    days = days.withColumn("day", calendar_day("date"))
    per_day = days.groupBy("currency", "country", "day").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(F.col("pct_change_1d").isNull() | F.isnan("pct_change_1d")).alias("_missing"),
    )
    w = Window.partitionBy("currency", "country").orderBy("day")
    gaps = per_day.withColumn("_gap", F.datediff("day", F.lag("day").over(w)))
    return gaps.groupBy("currency", "country").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("_rows").cast("bigint").alias("n_rows"),
        F.sum("_missing").cast("bigint").alias("n_missing_return"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def threshold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar year of the cleaned panel: the exact 0.4 quantile of
    7-day volatility, next to the threshold stored with the latest pipeline
    model run -- a check that a stored threshold still fits the data.  Only
    the run's two scalars reach the driver."""
    cleaned = cleaned_panel(spark, data_dir).withColumn("year", F.year(calendar_day("date")))
    per_year = exact_group_quantiles(cleaned, ["year"], "rolling_7d_vol", VOLATILITY_QUANTILE)
    run = cleaning.stored_threshold_run(tables.model_runs(spark, data_dir), "pipeline").first()
    run_id = None if run is None else run["run_id"]
    stored = None if run is None else run["vol_threshold"]
    return per_year.select(
        F.col("year").cast("int").alias("year"),
        "n_values",
        "threshold",
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(stored).cast("double").alias("stored_threshold"),
        F.try_divide(F.col("threshold"), F.lit(stored).cast("double")).alias("ratio"),
    )


# Reference SQL (DuckDB) over the tables registered as views under their
# names; the tests compare each job above with its statement.

CLEANED_PANEL_SQL = """
SELECT * FROM fx_panel WHERE pct_change_1d IS NOT NULL AND NOT isnan(pct_change_1d)
"""

ALIASED_PANEL_SQL = f"""
SELECT *, rolling_7d_vol AS vol_7d, rolling_30d_avg AS vol_30d FROM ({CLEANED_PANEL_SQL})
"""

VOLATILITY_QUANTILE_SQL = f"""
WITH v AS (
  SELECT rolling_7d_vol AS x FROM ({CLEANED_PANEL_SQL})
  WHERE rolling_7d_vol IS NOT NULL AND NOT isnan(rolling_7d_vol)
),
n AS (SELECT count(*) AS n, 2 * (count(*) - 1) // 5 AS i, (2 * (count(*) - 1) % 5) / 5.0 AS f FROM v),
r AS (SELECT x, row_number() OVER (ORDER BY x) - 1 AS i FROM v)
SELECT lo.x + n.f * (coalesce(hi.x, lo.x) - lo.x) AS threshold, n.n AS n_values
FROM n LEFT JOIN r lo ON lo.i = n.i LEFT JOIN r hi ON hi.i = n.i + 1
"""

VOLATILE_DAYS_SQL = f"""
SELECT a.* FROM ({ALIASED_PANEL_SQL}) a, ({VOLATILITY_QUANTILE_SQL}) t
WHERE a.vol_7d > t.threshold AND NOT isnan(a.vol_7d)
"""

STORED_THRESHOLD_DAYS_SQL = f"""
WITH run AS (
  SELECT run_id, vol_threshold FROM model_runs
  WHERE preset = 'pipeline' AND vol_threshold IS NOT NULL AND NOT isnan(vol_threshold)
  ORDER BY trained_at DESC, run_id DESC LIMIT 1
)
SELECT run.run_id, a.* FROM ({ALIASED_PANEL_SQL}) a, run
WHERE a.vol_7d > run.vol_threshold AND NOT isnan(a.vol_7d)
"""

RENAMED_VOLATILE_DAYS_SQL = f"""
SELECT date, currency, country, exchange_rate, pct_change_1d AS pct1, pct_change_7d AS pct7,
       pct_change_30d AS pct30, rolling_7d_vol AS rolling7, rolling_30d_avg AS rolling30, vol_7d, vol_30d
FROM ({VOLATILE_DAYS_SQL})
"""

PANEL_DAYS_SQL = """
SELECT CAST(substr(date, 1, 10) AS DATE) AS date, currency, country, exchange_rate, pct_change_1d,
       pct_change_7d, pct_change_30d, rolling_7d_vol, rolling_30d_avg
FROM fx_panel
"""

SORTED_PANEL_SQL = """
SELECT row_number() OVER (
         ORDER BY currency, country, date, pct_change_1d, rolling_7d_vol, pct_change_7d,
                  pct_change_30d, rolling_30d_avg, exchange_rate) AS position, *
FROM fx_panel
"""

COMPLETE_PANEL_ROWS_SQL = """
SELECT * FROM fx_panel
WHERE date IS NOT NULL AND currency IS NOT NULL AND country IS NOT NULL
  AND exchange_rate IS NOT NULL AND NOT isnan(exchange_rate)
  AND pct_change_1d IS NOT NULL AND NOT isnan(pct_change_1d)
  AND pct_change_7d IS NOT NULL AND NOT isnan(pct_change_7d)
  AND pct_change_30d IS NOT NULL AND NOT isnan(pct_change_30d)
  AND rolling_7d_vol IS NOT NULL AND NOT isnan(rolling_7d_vol)
  AND rolling_30d_avg IS NOT NULL AND NOT isnan(rolling_30d_avg)
"""

DUPLICATE_PANEL_KEYS_SQL = """
WITH d AS (SELECT *, count(*) AS mult FROM fx_panel GROUP BY ALL)
SELECT currency, country, CAST(substr(date, 1, 10) AS DATE) AS date,
       CAST(sum(mult) AS BIGINT) AS n_rows, count(*) AS n_distinct
FROM d WHERE currency IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2, 3 HAVING sum(mult) >= 2
"""

PANEL_VALIDATION_SQL = """
WITH p AS (SELECT * FROM fx_panel),
bad AS (
  SELECT *, NOT (regexp_full_match(date, '\\d{4}-\\d{2}-\\d{2}( 00:00:00)?')
                 AND try_strptime(substr(date, 1, 10), '%Y-%m-%d') IS NOT NULL) AS bad_date
  FROM p
),
d AS (SELECT *, count(*) AS mult FROM fx_panel GROUP BY ALL),
k AS (
  SELECT currency, country, CAST(substr(date, 1, 10) AS DATE) AS day, count(*) AS n
  FROM d WHERE currency IS NOT NULL AND country IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT 'rows' AS "check", count(*) AS n FROM p
UNION ALL SELECT 'null_currency', count(*) FILTER (WHERE currency IS NULL) FROM p
UNION ALL SELECT 'null_country', count(*) FILTER (WHERE country IS NULL) FROM p
UNION ALL SELECT 'missing_return', count(*) FILTER (WHERE pct_change_1d IS NULL OR isnan(pct_change_1d)) FROM p
UNION ALL SELECT 'nan_values', count(*) FILTER (WHERE isnan(exchange_rate) OR isnan(pct_change_1d)
    OR isnan(pct_change_7d) OR isnan(pct_change_30d) OR isnan(rolling_7d_vol) OR isnan(rolling_30d_avg)) FROM p
UNION ALL SELECT 'infinite_values', count(*) FILTER (WHERE isinf(exchange_rate) OR isinf(pct_change_1d)
    OR isinf(pct_change_7d) OR isinf(pct_change_30d) OR isinf(rolling_7d_vol) OR isinf(rolling_30d_avg)) FROM p
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE date IS NOT NULL AND bad_date) FROM bad
UNION ALL SELECT 'padded_country', count(*) FILTER (WHERE country <> regexp_replace(country, '^\\s+|\\s+$', '', 'g')) FROM p
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM p) - (SELECT count(*) FROM d)
UNION ALL SELECT 'conflicting_keys', count(*) FILTER (WHERE n >= 2) FROM k
"""

BATCH_SCAN_SQL = """
SELECT date, currency, country,
       CASE WHEN isnan(exchange_rate) THEN NULL ELSE exchange_rate END AS exchange_rate,
       CASE WHEN isnan(pct_change_1d) THEN NULL ELSE pct_change_1d END AS pct_change_1d,
       CASE WHEN isnan(pct_change_7d) THEN NULL ELSE pct_change_7d END AS pct_change_7d,
       CASE WHEN isnan(pct_change_30d) THEN NULL ELSE pct_change_30d END AS pct_change_30d,
       CASE WHEN isnan(rolling_7d_vol) THEN NULL ELSE rolling_7d_vol END AS rolling_7d_vol,
       CASE WHEN isnan(rolling_30d_avg) THEN NULL ELSE rolling_30d_avg END AS rolling_30d_avg
FROM fx_batch
"""

PANEL_AND_BATCH_SQL = f"""
SELECT 'panel' AS source, * FROM ({PANEL_DAYS_SQL})
UNION ALL
SELECT 'batch' AS source, CAST(timezone('UTC', date) AS DATE) AS date, currency, country, exchange_rate,
       pct_change_1d, pct_change_7d, pct_change_30d, rolling_7d_vol, rolling_30d_avg
FROM fx_batch
"""

SERIES_COVERAGE_SQL = """
WITH d AS (
  SELECT currency, country, CAST(substr(date, 1, 10) AS DATE) AS day, count(*) AS rows_,
         count(*) FILTER (WHERE pct_change_1d IS NULL OR isnan(pct_change_1d)) AS missing
  FROM fx_panel WHERE currency IS NOT NULL AND country IS NOT NULL
  GROUP BY 1, 2, 3
),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY currency, country ORDER BY day) AS gap FROM d)
SELECT currency, country, min(day) AS first_day, max(day) AS last_day, CAST(sum(rows_) AS BIGINT) AS n_rows,
       CAST(sum(missing) AS BIGINT) AS n_missing_return, count(*) AS n_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM g GROUP BY currency, country
"""

THRESHOLD_DRIFT_SQL = f"""
WITH v AS (
  SELECT year(CAST(substr(date, 1, 10) AS DATE)) AS year, rolling_7d_vol AS x FROM ({CLEANED_PANEL_SQL})
  WHERE rolling_7d_vol IS NOT NULL AND NOT isnan(rolling_7d_vol)
),
r AS (SELECT year, x, row_number() OVER (PARTITION BY year ORDER BY x) - 1 AS i FROM v),
n AS (SELECT year, count(*) AS n, 2 * (count(*) - 1) // 5 AS i, (2 * (count(*) - 1) % 5) / 5.0 AS f FROM v GROUP BY year),
run AS (
  SELECT run_id, vol_threshold FROM model_runs
  WHERE preset = 'pipeline' AND vol_threshold IS NOT NULL AND NOT isnan(vol_threshold)
  ORDER BY trained_at DESC, run_id DESC LIMIT 1
),
t AS (
  SELECT n.year, n.n AS n_values, lo.x + n.f * (coalesce(hi.x, lo.x) - lo.x) AS threshold
  FROM n JOIN r lo ON lo.year = n.year AND lo.i = n.i LEFT JOIN r hi ON hi.year = n.year AND hi.i = n.i + 1
)
SELECT CAST(t.year AS INTEGER) AS year, t.n_values, t.threshold, run.run_id, run.vol_threshold AS stored_threshold,
       CASE WHEN run.vol_threshold = 0 THEN NULL ELSE t.threshold / run.vol_threshold END AS ratio
FROM t LEFT JOIN run ON true
"""
