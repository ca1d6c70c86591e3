"""Jobs that watch models in use: whether one run really beats another, how stored
probabilities should be corrected, whether new batches still look like the
training data, and which series move before others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxpanel.operators.comparison import compare_runs, with_changed_settings
from fxpanel.operators.drift import population_stability
from fxpanel.operators.features import feature_names_except
from fxpanel.operators.leads import series_leads
from fxpanel.operators.recalibration import fit_correction, older_and_newer, squared_errors
from fxpanel.operators.repair import repair_panel
from fxpanel.plans.features import BATCH_FEATURES_SQL, SPLIT_GLOBAL_SQL, batch_features_with_history, persisted_pipeline_split
from fxpanel.plans.models import train_rows
from fxpanel.plans.stored import ALIGNED_PREDICTIONS_SQL, align_predictions
from fxpanel.plans.upkeep import REBUILT_PANEL_SQL
from fxpanel.session import materialize, new_run_folder
from fxpanel.sources import tables

RECALIBRATED_SCHEMA = (
    "run_id bigint, currency string, country string, date date, target int, probability double, calibrated double"
)


def run_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two stored runs on the rows that both predict: accuracies, whether their
    difference is beyond chance, and the settings in which they differ."""
    aligned = materialize(align_predictions(spark, data_dir), "aligned")
    return with_changed_settings(compare_runs(aligned), tables.model_runs(spark, data_dir))


def recalibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of each run's newer half of dates, corrected by what happened after
    those of the older half.  Every run's correction is saved for later scoring, and its
    squared errors before and after are written beside."""
    folder = new_run_folder(spark, "recalibration")
    rows = materialize(older_and_newer(align_predictions(spark, data_dir)), "aligned-halves")
    for run in [row.run_id for row in rows.select("run_id").distinct().collect()]:
        of_run = rows.where(rows.run_id == run)
        correction = fit_correction(of_run.where("older"))
        correction.save(f"{folder}/corrections/{run}")
        corrected = correction.transform(of_run.where("NOT older"))
        corrected.select("run_id", "currency", "country", "date", "target", "probability", "calibrated").write.mode(
            "append").parquet(f"{folder}/probabilities")
    if rows.isEmpty():
        return spark.createDataFrame([], RECALIBRATED_SCHEMA)
    corrected = spark.read.schema(RECALIBRATED_SCHEMA).parquet(f"{folder}/probabilities")
    squared_errors(corrected).coalesce(1).write.json(f"{folder}/errors")
    return corrected


def input_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model input, how far the newest batch has moved from the training rows."""
    split, threshold = persisted_pipeline_split(spark, data_dir)
    old = materialize(train_rows(split), "training-rows")
    new = materialize(batch_features_with_history(spark, data_dir, threshold), "batch-features")
    return population_stability(old, new, feature_names_except(old))


def series_lead_job(spark: SparkSession, data_dir: str, top_k: int = 5, min_days: int = 100) -> DataFrame:
    """For each series the others whose move today tells most about its next move."""
    return series_leads(repair_panel(tables.panel(spark, data_dir)), top_k, min_days)


# Reference SQL (DuckDB) over the tables registered as views under their
# names; the tests compare the jobs above with it.

RUN_COMPARISON_SQL = f"""
WITH aligned AS MATERIALIZED (SELECT *, prediction = target AS is_right FROM ({ALIGNED_PREDICTIONS_SQL})),
keyed AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, currency, country, date ORDER BY target) AS copy FROM aligned
),
both_runs AS (
  SELECT a.run_id AS run_a, b.run_id AS run_b, date, CAST(a.is_right AS INT) AS a, CAST(b.is_right AS INT) AS b
  FROM keyed a JOIN keyed b USING (currency, country, date, copy) WHERE a.run_id < b.run_id
),
totals AS (SELECT run_a, run_b, count(*) AS n, avg(a) AS accuracy_a, avg(b) AS accuracy_b FROM both_runs GROUP BY ALL),
days AS (
  SELECT run_a, run_b, sum(b - a - (accuracy_b - accuracy_a)) AS s
  FROM both_runs JOIN totals USING (run_a, run_b) GROUP BY run_a, run_b, date
),
errors AS (SELECT run_a, run_b, CASE WHEN count(*) > 1 THEN sqrt(sum(s * s)) END AS spread FROM days GROUP BY ALL),
settings AS (SELECT run_id, unnest(json_keys(params)) AS name, params FROM model_runs),
valued AS (
  SELECT run_id, name, CAST(json_extract(params, '$."' || name || '"') AS VARCHAR) AS value FROM settings
)
SELECT run_a, run_b, n, accuracy_a, accuracy_b, accuracy_b - accuracy_a AS difference, spread / n AS std_error,
       coalesce(abs(accuracy_b - accuracy_a) > 1.96 * spread / n, false) AS significant,
       coalesce((
         SELECT list(name ORDER BY name) FROM (
           SELECT name FROM valued WHERE run_id IN (run_a, run_b) AND value <> 'null'
           GROUP BY name HAVING count(*) = 1 OR min(value) <> max(value))
       ), []) AS changed_settings
FROM totals JOIN errors USING (run_a, run_b)
"""

_TEXTS = ("currency", "country")
_INPUT_DRIFT_SIDES = f"""
old AS MATERIALIZED (SELECT * EXCLUDE (date, target, split) FROM ({SPLIT_GLOBAL_SQL}) WHERE split = 'train'),
new AS MATERIALIZED (SELECT * EXCLUDE (date) FROM ({BATCH_FEATURES_SQL}))
"""

INPUT_DRIFT_SQL = f"""
WITH {_INPUT_DRIFT_SIDES},
names AS (SELECT unnest(range(1, len(n) + 1)) AS position, unnest(n) AS feature FROM (SELECT json_keys(to_json(old)) AS n FROM old LIMIT 1)),
numbers AS MATERIALIZED (
  SELECT 'old' AS side, * FROM (UNPIVOT (SELECT * EXCLUDE ({", ".join(_TEXTS)}) FROM old) ON COLUMNS(*) INTO NAME feature VALUE v)
  UNION ALL
  SELECT 'new', * FROM (UNPIVOT (SELECT * EXCLUDE ({", ".join(_TEXTS)}) FROM new) ON COLUMNS(*) INTO NAME feature VALUE v)
),
ranked AS (SELECT feature, v, count(*) OVER (PARTITION BY feature ORDER BY v) AS upto FROM numbers WHERE side = 'old'),
cuts AS (
  SELECT DISTINCT feature, min(v) AS cut FROM ranked, range(1, 10) k(k)
  WHERE 10 * upto >= k * (SELECT count(*) FROM old) GROUP BY feature, k
),
lists AS (SELECT feature, list(cut) AS cuts FROM cuts GROUP BY feature),
bins AS (
  SELECT side, feature, CAST(len(list_filter(cuts, lambda c: c < v)) AS VARCHAR) AS bin FROM numbers JOIN lists USING (feature)
  {"".join(f"UNION ALL SELECT '{side}', '{text}', {text} FROM {side} " for side in ("old", "new") for text in _TEXTS)}
),
shares AS (
  SELECT feature, bin, greatest(0.0001, count(*) FILTER (WHERE side = 'old') / (SELECT count(*) FROM old)) AS o,
         greatest(0.0001, count(*) FILTER (WHERE side = 'new') / (SELECT count(*) FROM new)) AS n
  FROM bins GROUP BY feature, bin
)
SELECT CAST(position AS INT) AS position, feature, sum((n - o) * ln(n / o)) AS psi, sum((n - o) * ln(n / o)) > 0.2 AS drifted
FROM shares JOIN names USING (feature)
WHERE (SELECT count(*) FROM new) > 0 GROUP BY ALL
"""

SERIES_LEADS_SQL = f"""
WITH moves AS MATERIALIZED (
  SELECT currency, country, date, pct_change_1d AS move,
         lead(pct_change_1d) OVER (PARTITION BY currency, country ORDER BY date) AS next_move
  FROM ({REBUILT_PANEL_SQL})
),
pairs AS (
  SELECT f.currency, f.country, l.currency AS leader_currency, l.country AS leader_country,
         count(*) AS n_days, corr(l.move, f.next_move) AS correlation
  FROM moves f JOIN moves l USING (date)
  WHERE (f.currency, f.country) <> (l.currency, l.country) AND l.move IS NOT NULL AND f.next_move IS NOT NULL
  GROUP BY ALL HAVING count(*) >= 100 AND min(l.move) < max(l.move) AND min(f.next_move) < max(f.next_move)
)
SELECT currency, country, CAST(row_number() OVER (
         PARTITION BY currency, country ORDER BY round(abs(correlation), 9) DESC, leader_currency, leader_country) AS INT) AS rank,
       leader_currency, leader_country, n_days, correlation
FROM pairs QUALIFY rank <= 5
"""
