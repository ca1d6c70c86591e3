"""Feature jobs of both presets, the splits and the history a scorer needs.

The research preset keeps date text and long names; the pipeline preset
parses dates and uses short names.  Each job reads the panel with a declared
schema, computes the exact volatility threshold (a few scalar jobs), then
plans label, lags and derived columns as one window over the series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanel.functions.columns import calendar_day, is_present, safe_ratio
from fxpanel.operators import cleaning
from fxpanel.operators.features import (
    feature_names_except,
    momentum_columns,
    pipeline_features,
    pipeline_features_from_volatile,
    pipeline_lagged,
    research_feature_table,
    research_labels_and_lags,
    timestamps,
)
from fxpanel.operators.history import country_counts as count_by_country
from fxpanel.operators.history import min_history_filter as keep_long_histories
from fxpanel.operators.series import (
    PIPELINE_TIE_ORDER,
    RESEARCH_TIE_ORDER,
    has_series,
    label_and_lags,
    last_rows_per_series,
    order_columns,
)
from fxpanel.operators.splitting import research_split_order
from fxpanel.operators.splitting import split_global as global_split
from fxpanel.operators.splitting import split_per_series as per_series_split
from fxpanel.plans.panel import (
    PANEL_AND_BATCH_SQL,
    VOLATILE_DAYS_SQL,
    VOLATILITY_QUANTILE_SQL,
    concat_frames,
    panel_threshold,
    raw_batch,
    volatile_panel,
)
from fxpanel.session import materialize, new_run_folder
from fxpanel.sources import tables
from fxpanel.spec import LAGS, MIN_HISTORY, PIPELINE_LAGGED, PIPELINE_RENAMES, RESEARCH_FEATURES, TRAIN_FRACTION

LAG_COLUMNS = [f"lag_{k}" for k in LAGS]
PIPELINE_LAG_COLUMNS = [f"{c}_lag_{k}" for c in PIPELINE_LAGGED for k in LAGS]


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile days labelled 1 when the series' next surviving return is up.
    Rows follow each other by calendar day, however its text is written."""
    return label_by_day(volatile_panel(spark, data_dir))


def label_by_day(volatile: DataFrame) -> DataFrame:
    dated = volatile.withColumn("_day", calendar_day("date"))
    labelled = label_and_lags(dated, order_columns(dated, "_day", RESEARCH_TIE_ORDER), "pct_change_1d", {})
    return labelled.select("currency", "country", "date", "pct_change_1d", "target")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile days with the one-day return at seven row offsets."""
    lagged = research_labels_and_lags(volatile_panel(spark, data_dir))
    return lagged.select("currency", "country", "date", "pct_change_1d", *LAG_COLUMNS)


def renamed_volatile_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatile days, short names, date as a calendar day."""
    renamed = cleaning.rename_columns(volatile_panel(spark, data_dir), PIPELINE_RENAMES)
    return cleaning.parse_dates(renamed)


def lag_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 pipeline lags (1-, 7- and 30-day returns at seven offsets)."""
    lagged = pipeline_lagged(renamed_volatile_days(spark, data_dir), with_label=False)
    return lagged.select("currency", "country", "date", "pct1", "pct7", "pct30", *PIPELINE_LAG_COLUMNS)


def momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day minus 1-day and 30-day minus 7-day return of volatile days."""
    out = momentum_columns(volatile_panel(spark, data_dir), short=False)
    return out.select("currency", "country", "date", "momentum_7_1", "momentum_30_7")


def trend_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day return over 7-day volatility (plus 1e-8) of volatile days."""
    out = volatile_panel(spark, data_dir)
    return out.select("currency", "country", "date", safe_ratio("pct_change_7d", "vol_7d").alias("trend_strength"))


def volatility_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """7-day volatility over the 30-row average column (plus 1e-8)."""
    out = volatile_panel(spark, data_dir)
    return out.select("currency", "country", "date", safe_ratio("vol_7d", "vol_30d").alias("vol_ratio"))


def research_table(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = research_feature_table(tables.panel(spark, data_dir))
    return table


def script_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research preset feature table: complete volatile rows with label,
    lags, momenta, trend strength and volatility ratio."""
    return research_table(spark, data_dir)


def pipeline_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float | None]:
    return pipeline_features(tables.panel(spark, data_dir))


def write_feature_tables(features: DataFrame, folder: str) -> DataFrame:
    """Write the feature table and its timestamps side table as Parquet and
    return the written feature table (lineage cut at the shared folder)."""
    spark = features.sparkSession
    features.write.mode("overwrite").parquet(f"{folder}/features")
    written = spark.read.parquet(f"{folder}/features")
    timestamps(written).write.mode("overwrite").parquet(f"{folder}/timestamps")
    return written


def feature_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw panel to the pipeline feature table, written with its timestamps."""
    features, _ = pipeline_table(spark, data_dir)
    return write_feature_tables(features, new_run_folder(spark, "feature-table"))


def extract_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series key and date of every pipeline feature row."""
    features, _ = pipeline_table(spark, data_dir)
    return timestamps(features)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, the 18 research model inputs in model order, and the label."""
    return research_table(spark, data_dir).select("date", *RESEARCH_FEATURES, "target")


def select_features_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline model inputs in column order: every feature-table column but
    the label and the date.  Derived from the table's schema only."""
    features, _ = pipeline_features(tables.panel(spark, data_dir), threshold=0.0)
    names = feature_names_except(features)
    return spark.createDataFrame([(i + 1, n) for i, n in enumerate(names)], "position int, feature string")


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research feature rows per country, largest first."""
    return count_by_country(research_table(spark, data_dir))


def min_history_filter(spark: SparkSession, data_dir: str, k: int = MIN_HISTORY) -> DataFrame:
    """Research feature rows of countries with at least ``k`` rows.  The
    table is read twice (counts, then the semi-join), so it is written once
    to the shared folder first."""
    return keep_long_histories(materialize(research_table(spark, data_dir), "research-features"), k)


def research_split(spark: SparkSession, data_dir: str, k: int = MIN_HISTORY,
                   fraction: float = TRAIN_FRACTION) -> DataFrame:
    rows = min_history_filter(spark, data_dir, k)
    return per_series_split(rows, research_split_order(rows), fraction)


def split_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Research rows split in time inside each series (first 80% train)."""
    return research_split(spark, data_dir)


def persisted_pipeline_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float | None]:
    """Pipeline features written to the shared folder, then split globally.
    The split reads its input several times, so it reads the written copy."""
    features, threshold = pipeline_table(spark, data_dir)
    written = write_feature_tables(features, new_run_folder(spark, "features"))
    return global_split(written), threshold


def split_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pipeline feature table split in time over all series (first 80% train)."""
    split, _ = persisted_pipeline_split(spark, data_dir)
    return split


def series_lag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 14 volatile rows of each series: the history that lets a
    scorer continue lags on new data."""
    days = renamed_volatile_days(spark, data_dir)
    order = order_columns(days, "date", PIPELINE_TIE_ORDER)
    last = last_rows_per_series(days, order, 14)
    return last.select(
        "currency", "country", F.col("rank_from_end").cast("int"), "date", "pct1", "pct7", "pct30"
    )


def batch_features(panel: DataFrame, batch: DataFrame, threshold: float | None, history: int = max(LAGS)) -> DataFrame:
    """Pipeline features of batch rows, continuing each series' lags from
    the panel.  Only the panel rows that can be reached by a lag are kept:
    for each series in the batch, the last ``history`` volatile panel rows
    before its first batch day, plus any panel rows on or after that day."""
    union = concat_frames(cleaning.parse_dates(panel), batch)
    kept = union.where(is_present("pct_change_1d"))
    kept = cleaning.volatility_filter(cleaning.alias_volatility(kept), threshold)
    renamed = cleaning.rename_columns(kept, PIPELINE_RENAMES)
    first_day = (
        renamed.where(F.col("source") == "batch").where(has_series())
        .groupBy("currency", "country").agg(F.min("date").alias("_first"))
    )
    hist = renamed.where(F.col("source") == "panel").join(first_day, ["currency", "country"], "inner")
    order = order_columns(renamed, "date", PIPELINE_TIE_ORDER)
    early = last_rows_per_series(hist.where(F.col("date") < F.col("_first")), order, history, "_r").drop("_r")
    late = hist.where(F.col("date") >= F.col("_first"))
    batch_rows = renamed.where(F.col("source") == "batch")
    rows = early.drop("_first").unionByName(late.drop("_first")).unionByName(batch_rows).select(*renamed.columns)
    features = pipeline_features_from_volatile(rows, with_label=False)
    return features.where(F.col("source") == "batch").drop("source")


def batch_features_with_history(spark: SparkSession, data_dir: str, threshold: float | None = None) -> DataFrame:
    """Pipeline features of the new batch, with the panel as lag history and
    the panel's own volatility threshold, which is computed unless given."""
    if threshold is None:
        threshold = panel_threshold(spark, data_dir).value
    return batch_features(tables.panel(spark, data_dir), raw_batch(spark, data_dir), threshold)


# Reference SQL (DuckDB) over the tables registered as views under their
# names; the tests compare each job above with its statement.

_TEXT_ORDER = "date, pct_change_1d, rolling_7d_vol, pct_change_7d, pct_change_30d, rolling_30d_avg, exchange_rate"
_DAY_ORDER = "date, pct1, rolling7, pct7, pct30, rolling30, exchange_rate"
_NO_SERIES = "currency IS NULL OR country IS NULL"


def _complete(doubles: list[str], others: list[str]) -> str:
    parts = [f"{c} IS NOT NULL" for c in others]
    parts += [f"{c} IS NOT NULL AND NOT isnan({c})" for c in doubles]
    return " AND ".join(parts)


def _lags(source: str, name) -> str:
    return ",\n".join(
        f"CASE WHEN {_NO_SERIES} THEN NULL ELSE lag({source}, {k}) OVER w END AS {name(k)}" for k in LAGS
    )


RESEARCH_LABELS_SQL = f"""
SELECT *,
  CASE WHEN {_NO_SERIES} THEN 0 WHEN lead(pct_change_1d) OVER w > 0 THEN 1 ELSE 0 END AS target,
  {_lags('pct_change_1d', lambda k: f'lag_{k}')}
FROM ({VOLATILE_DAYS_SQL})
WINDOW w AS (PARTITION BY currency, country ORDER BY {_TEXT_ORDER})
"""

DIRECTION_LABEL_SQL = f"""
SELECT currency, country, date, pct_change_1d,
  CASE WHEN {_NO_SERIES} THEN 0 WHEN lead(pct_change_1d) OVER w > 0 THEN 1 ELSE 0 END AS target
FROM ({VOLATILE_DAYS_SQL})
WINDOW w AS (PARTITION BY currency, country ORDER BY CAST(substr(date, 1, 10) AS DATE), {_TEXT_ORDER.removeprefix("date, ")})
"""

LAG_FEATURES_SQL = (
    "SELECT currency, country, date, pct_change_1d, "
    + ", ".join(f"lag_{k}" for k in LAGS)
    + f" FROM ({RESEARCH_LABELS_SQL})"
)

MOMENTUM_SQL = f"""
SELECT currency, country, date, pct_change_7d - pct_change_1d AS momentum_7_1,
       pct_change_30d - pct_change_7d AS momentum_30_7
FROM ({VOLATILE_DAYS_SQL})
"""

TREND_STRENGTH_SQL = f"""
SELECT currency, country, date,
       CASE WHEN vol_7d + 1e-8 = 0 THEN NULL ELSE pct_change_7d / (vol_7d + 1e-8) END AS trend_strength
FROM ({VOLATILE_DAYS_SQL})
"""

VOLATILITY_RATIO_SQL = f"""
SELECT currency, country, date,
       CASE WHEN vol_30d + 1e-8 = 0 THEN NULL ELSE vol_7d / (vol_30d + 1e-8) END AS vol_ratio
FROM ({VOLATILE_DAYS_SQL})
"""

_RESEARCH_DOUBLES = (
    ["exchange_rate", "pct_change_1d", "pct_change_7d", "pct_change_30d", "rolling_7d_vol", "rolling_30d_avg"]
    + ["vol_7d", "vol_30d"]
    + LAG_COLUMNS
    + ["momentum_7_1", "momentum_30_7", "trend_strength", "vol_ratio"]
)

RESEARCH_FEATURE_TABLE_SQL = f"""
SELECT * FROM (
  SELECT date, currency, country, exchange_rate, pct_change_1d, pct_change_7d, pct_change_30d,
         rolling_7d_vol, rolling_30d_avg, vol_7d, vol_30d, target, {', '.join(LAG_COLUMNS)},
         pct_change_7d - pct_change_1d AS momentum_7_1,
         pct_change_30d - pct_change_7d AS momentum_30_7,
         CASE WHEN vol_7d + 1e-8 = 0 THEN NULL ELSE pct_change_7d / (vol_7d + 1e-8) END AS trend_strength,
         CASE WHEN vol_30d + 1e-8 = 0 THEN NULL ELSE vol_7d / (vol_30d + 1e-8) END AS vol_ratio
  FROM ({RESEARCH_LABELS_SQL})
) WHERE {_complete(_RESEARCH_DOUBLES, ['date', 'currency', 'country', 'target'])}
"""

SELECT_FEATURES_SQL = f"SELECT date, {', '.join(RESEARCH_FEATURES)}, target FROM ({RESEARCH_FEATURE_TABLE_SQL})"

COUNTRY_COUNTS_SQL = f"SELECT country, count(*) AS n FROM ({RESEARCH_FEATURE_TABLE_SQL}) GROUP BY country"

MIN_HISTORY_SQL = f"""
SELECT * FROM ({RESEARCH_FEATURE_TABLE_SQL})
WHERE country IN (SELECT country FROM ({RESEARCH_FEATURE_TABLE_SQL}) GROUP BY country HAVING count(*) >= {MIN_HISTORY})
"""

_RESEARCH_COLUMNS = (
    ["date", "currency", "country", "exchange_rate", "pct_change_1d", "pct_change_7d", "pct_change_30d"]
    + ["rolling_7d_vol", "rolling_30d_avg", "vol_7d", "vol_30d", "target"]
    + LAG_COLUMNS
    + ["momentum_7_1", "momentum_30_7", "trend_strength", "vol_ratio"]
)
_RESEARCH_SPLIT_ORDER = _TEXT_ORDER + ", " + ", ".join(
    c for c in _RESEARCH_COLUMNS if c not in _TEXT_ORDER.split(", ") and c not in ("currency", "country")
)

SPLIT_PER_SERIES_SQL = f"""
SELECT * EXCLUDE (rn, n),
       CASE WHEN rn <= floor(CAST({TRAIN_FRACTION} AS DOUBLE) * n) THEN 'train' ELSE 'test' END AS split
FROM (
  SELECT *, row_number() OVER (PARTITION BY currency, country ORDER BY {_RESEARCH_SPLIT_ORDER}) AS rn,
         count(*) OVER (PARTITION BY currency, country) AS n
  FROM ({MIN_HISTORY_SQL})
)
"""

RENAMED_DAYS_SQL = f"""
SELECT CAST(substr(date, 1, 10) AS DATE) AS date, currency, country, exchange_rate,
       pct_change_1d AS pct1, pct_change_7d AS pct7, pct_change_30d AS pct30,
       rolling_7d_vol AS rolling7, rolling_30d_avg AS rolling30, vol_7d, vol_30d
FROM ({VOLATILE_DAYS_SQL})
"""


def _pipeline_lags() -> str:
    return ",\n".join(_lags(c, lambda k, c=c: f"{c}_lag_{k}") for c in PIPELINE_LAGGED)


LAG_GRID_SQL = f"""
SELECT currency, country, date, pct1, pct7, pct30,
  {_pipeline_lags()}
FROM ({RENAMED_DAYS_SQL})
WINDOW w AS (PARTITION BY currency, country ORDER BY {_DAY_ORDER})
"""

_PIPELINE_DOUBLES = (
    ["exchange_rate", "pct1", "pct7", "pct30", "rolling7", "rolling30", "vol_7d", "vol_30d"]
    + PIPELINE_LAG_COLUMNS
    + ["mom7", "mom30"]
)

def pipeline_feature_sql(volatile_days: str) -> str:
    """The pipeline feature table of the rows that ``volatile_days`` selects."""
    return f"""
SELECT * FROM (
  SELECT date, currency, country, exchange_rate, pct1, pct7, pct30, rolling7, rolling30, vol_7d, vol_30d,
    CASE WHEN {_NO_SERIES} THEN 0 WHEN lead(pct1) OVER w > 0 THEN 1 ELSE 0 END AS target,
    {_pipeline_lags()},
    pct7 - pct1 AS mom7, pct30 - pct7 AS mom30
  FROM ({volatile_days})
  WINDOW w AS (PARTITION BY currency, country ORDER BY {_DAY_ORDER})
) WHERE {_complete(_PIPELINE_DOUBLES, ['date', 'currency', 'country', 'target'])}
"""


PIPELINE_FEATURE_TABLE_SQL = pipeline_feature_sql(RENAMED_DAYS_SQL)

TIMESTAMPS_SQL = f"SELECT currency, country, date FROM ({PIPELINE_FEATURE_TABLE_SQL})"

_PIPELINE_COLUMNS = (
    ["date", "currency", "country", "exchange_rate", "pct1", "pct7", "pct30", "rolling7", "rolling30"]
    + ["vol_7d", "vol_30d", "target"]
    + PIPELINE_LAG_COLUMNS
    + ["mom7", "mom30"]
)
_GLOBAL_FIRST = ["date", "country", "currency", "pct1", "rolling7", "pct7", "pct30", "rolling30", "exchange_rate"]
_GLOBAL_ORDER = ", ".join(_GLOBAL_FIRST + [c for c in _PIPELINE_COLUMNS if c not in _GLOBAL_FIRST])

SPLIT_GLOBAL_SQL = f"""
SELECT * EXCLUDE (rn, n),
       CASE WHEN rn <= floor(CAST({TRAIN_FRACTION} AS DOUBLE) * n) THEN 'train' ELSE 'test' END AS split
FROM (
  SELECT *, row_number() OVER (ORDER BY {_GLOBAL_ORDER}) AS rn, count(*) OVER () AS n
  FROM ({PIPELINE_FEATURE_TABLE_SQL})
)
"""

SERIES_LAG_STATE_SQL = f"""
SELECT currency, country, CAST(r AS INTEGER) AS rank_from_end, date, pct1, pct7, pct30 FROM (
  SELECT *, row_number() OVER (
    PARTITION BY currency, country
    ORDER BY date DESC NULLS FIRST, pct1 DESC NULLS FIRST, rolling7 DESC NULLS FIRST, pct7 DESC NULLS FIRST,
             pct30 DESC NULLS FIRST, rolling30 DESC NULLS FIRST, exchange_rate DESC NULLS FIRST) AS r
  FROM ({RENAMED_DAYS_SQL})
  WHERE currency IS NOT NULL AND country IS NOT NULL
) WHERE r <= 14
"""

BATCH_FEATURES_SQL = f"""
SELECT * EXCLUDE (source) FROM (
  SELECT source, date, currency, country, exchange_rate, pct1, pct7, pct30, rolling7, rolling30, vol_7d, vol_30d,
    {_pipeline_lags()},
    pct7 - pct1 AS mom7, pct30 - pct7 AS mom30
  FROM (
    SELECT u.source, u.date, u.currency, u.country, u.exchange_rate, u.pct_change_1d AS pct1,
           u.pct_change_7d AS pct7, u.pct_change_30d AS pct30, u.rolling_7d_vol AS rolling7,
           u.rolling_30d_avg AS rolling30, u.rolling_7d_vol AS vol_7d, u.rolling_30d_avg AS vol_30d
    FROM ({PANEL_AND_BATCH_SQL}) u, ({VOLATILITY_QUANTILE_SQL}) t
    WHERE u.pct_change_1d IS NOT NULL AND NOT isnan(u.pct_change_1d)
      AND u.rolling_7d_vol > t.threshold AND NOT isnan(u.rolling_7d_vol)
  )
  WINDOW w AS (PARTITION BY currency, country ORDER BY {_DAY_ORDER})
) WHERE source = 'batch'
  AND {_complete([c for c in _PIPELINE_DOUBLES], ['date', 'currency', 'country'])}
"""
