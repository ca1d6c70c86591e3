"""Jobs over stored predictions of earlier runs: upsert-merge, pairing with
true labels, per-run and per-country evaluation, daily summaries and the
trailing-window monitor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanel.operators import predictions as ops
from fxpanel.operators.evaluation import accuracy_summary
from fxpanel.plans.features import PIPELINE_FEATURE_TABLE_SQL, pipeline_table
from fxpanel.session import new_run_folder
from fxpanel.sources import tables


def predictions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current prediction per run, series and date (latest scored wins)."""
    return ops.merge_predictions(tables.predictions(spark, data_dir))


def prediction_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stored predictions into a prediction table by key, written
    as the first version of that table in the shared folder."""
    folder = new_run_folder(spark, "prediction-table")
    updates = tables.predictions(spark, data_dir)
    ops.upsert_predictions(None, updates).write.mode("overwrite").parquet(f"{folder}/version=1")
    return spark.read.parquet(f"{folder}/version=1").drop("version")


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions paired with the true label of the same series day
    from the pipeline feature table."""
    merged = predictions_merge(spark, data_dir)
    features, _ = pipeline_table(spark, data_dir)
    return ops.align_predictions(merged, features)


def stored_prediction_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, accuracy, confident rows and confident accuracy."""
    aligned = align_predictions(spark, data_dir)
    return accuracy_summary(aligned, ["run_id"]).select("run_id", "n", "accuracy", "confident_n", "confident_accuracy")


def accuracy_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and country: rows and accuracy of the stored predictions."""
    aligned = align_predictions(spark, data_dir)
    return aligned.groupBy("run_id", "country").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(
            F.count_if(F.col("prediction") == F.col("target")).cast("double"), F.count(F.lit(1)).cast("double")
        ).alias("accuracy"),
    )


def daily_prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and day: predictions, missing ones, ups, up share and mean
    probability of the merged predictions."""
    return ops.daily_summary(predictions_merge(spark, data_dir))


def prediction_monitor(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Merged predictions of the trailing window next to the actual panel
    return of the same series and day."""
    recent, first_day = ops.trailing_window(predictions_merge(spark, data_dir), hours)
    return ops.monitor(recent, tables.panel(spark, data_dir), first_day)


def calibration_report(spark: SparkSession, data_dir: str, buckets: int = 10) -> DataFrame:
    """Per run and probability bucket (tenths by default): stored predictions
    paired with their true labels, their mean predicted probability and the
    share that actually went up.  A well-calibrated run has the two close."""
    aligned = align_predictions(spark, data_dir).where(F.col("probability").isNotNull() & ~F.isnan("probability"))
    bucket = F.least(F.floor(F.col("probability") * F.lit(buckets)), F.lit(buckets - 1)).cast("int")
    return aligned.groupBy("run_id", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("target").cast("double")).alias("up_share"),
    )


# Reference SQL (DuckDB) over the tables registered as views under their
# names; the tests compare each job above with its statement.

MERGED_PREDICTIONS_SQL = """
SELECT run_id, scored_at, date, currency, country, prediction, probability FROM (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, currency, country, date
    ORDER BY scored_at DESC, probability DESC NULLS LAST, prediction DESC NULLS LAST) AS rn
  FROM fx_predictions
) WHERE rn = 1
"""

ALIGNED_PREDICTIONS_SQL = f"""
SELECT p.run_id, p.currency, p.country, p.date, p.prediction, p.probability, f.target
FROM (
  SELECT run_id, currency, country, CAST(timezone('UTC', date) AS DATE) AS date, prediction, probability
  FROM ({MERGED_PREDICTIONS_SQL}) WHERE prediction IS NOT NULL
) p
JOIN ({PIPELINE_FEATURE_TABLE_SQL}) f
  ON p.currency = f.currency AND p.country = f.country AND p.date = f.date
"""

STORED_EVALUATION_SQL = f"""
SELECT run_id, count(*) AS n,
       avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy,
       count(*) FILTER (WHERE probability > 0.51 OR probability < 0.49) AS confident_n,
       avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END)
         FILTER (WHERE probability > 0.51 OR probability < 0.49) AS confident_accuracy
FROM ({ALIGNED_PREDICTIONS_SQL}) GROUP BY run_id
"""

ACCURACY_BY_COUNTRY_SQL = f"""
SELECT run_id, country, count(*) AS n, avg(CASE WHEN prediction = target THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({ALIGNED_PREDICTIONS_SQL}) GROUP BY run_id, country
"""

DAILY_SUMMARY_SQL = f"""
SELECT run_id, CAST(timezone('UTC', date) AS DATE) AS date, count(*) AS n,
       count(*) FILTER (WHERE prediction IS NULL) AS n_missing,
       count(*) FILTER (WHERE prediction = 1) AS n_up,
       CASE WHEN count(prediction) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE prediction = 1) / count(prediction) END AS up_share,
       avg(CASE WHEN isnan(probability) THEN NULL ELSE probability END) AS mean_probability
FROM ({MERGED_PREDICTIONS_SQL}) GROUP BY 1, 2
"""

PREDICTION_MONITOR_SQL = f"""
WITH m AS (SELECT * FROM ({MERGED_PREDICTIONS_SQL})),
recent AS (SELECT * FROM m WHERE date >= (SELECT max(date) FROM m) - INTERVAL 24 HOURS),
actual AS (
  SELECT currency, country, CAST(substr(date, 1, 10) AS DATE) AS day,
         CASE WHEN isnan(pct_change_1d) THEN NULL ELSE pct_change_1d END AS actual_pct_change_1d
  FROM fx_panel WHERE currency IS NOT NULL AND country IS NOT NULL
)
SELECT r.run_id, CAST(timezone('UTC', r.date) AS DATE) AS date, r.currency, r.country, r.prediction, r.probability,
       a.actual_pct_change_1d,
       CASE WHEN a.actual_pct_change_1d > 0 THEN 1 WHEN a.actual_pct_change_1d <= 0 THEN 0 END AS actual_up
FROM recent r LEFT JOIN actual a
  ON r.currency = a.currency AND r.country = a.country AND CAST(timezone('UTC', r.date) AS DATE) = a.day
"""

CALIBRATION_SQL = f"""
SELECT run_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bucket, count(*) AS n,
       avg(probability) AS mean_probability, avg(CAST(target AS DOUBLE)) AS up_share
FROM ({ALIGNED_PREDICTIONS_SQL})
WHERE probability IS NOT NULL AND NOT isnan(probability)
GROUP BY 1, 2
"""
