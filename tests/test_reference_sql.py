"""Each job against its DuckDB reference statement, on the smallest tables
and on the small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from fxpanel.plans import features, monitoring, panel, stored, upkeep
from fxpanel.streaming import daily
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "drop_missing_return": (panel.drop_missing_return, panel.CLEANED_PANEL_SQL),
    "alias_volatility": (panel.alias_volatility, panel.ALIASED_PANEL_SQL),
    "volatility_quantile": (panel.volatility_quantile, panel.VOLATILITY_QUANTILE_SQL),
    "volatility_filter": (panel.volatility_filter, panel.VOLATILE_DAYS_SQL),
    "stored_threshold_filter": (panel.stored_threshold_filter, panel.STORED_THRESHOLD_DAYS_SQL),
    "rename_columns": (panel.rename_columns, panel.RENAMED_VOLATILE_DAYS_SQL),
    "parse_dates": (panel.parse_dates, panel.PANEL_DAYS_SQL),
    "sort_panel": (panel.sort_panel, panel.SORTED_PANEL_SQL),
    "drop_incomplete_rows": (panel.drop_incomplete_rows, panel.COMPLETE_PANEL_ROWS_SQL),
    "panel_validation": (panel.panel_validation, panel.PANEL_VALIDATION_SQL),
    "duplicate_panel_keys": (panel.duplicate_panel_keys, panel.DUPLICATE_PANEL_KEYS_SQL),
    "concat_groups": (panel.concat_groups, panel.PANEL_AND_BATCH_SQL),
    "batch_parquet_scan": (panel.batch_parquet_scan, panel.BATCH_SCAN_SQL),
    "series_coverage": (panel.series_coverage, panel.SERIES_COVERAGE_SQL),
    "threshold_drift": (panel.threshold_drift, panel.THRESHOLD_DRIFT_SQL),
    "direction_label": (features.direction_label, features.DIRECTION_LABEL_SQL),
    "lag_features": (features.lag_features, features.LAG_FEATURES_SQL),
    "lag_grid": (features.lag_grid, features.LAG_GRID_SQL),
    "momentum": (features.momentum, features.MOMENTUM_SQL),
    "trend_strength": (features.trend_strength, features.TREND_STRENGTH_SQL),
    "volatility_ratio": (features.volatility_ratio, features.VOLATILITY_RATIO_SQL),
    "script_feature_table": (features.script_feature_table, features.RESEARCH_FEATURE_TABLE_SQL),
    "feature_table_job": (features.feature_table_job, features.PIPELINE_FEATURE_TABLE_SQL),
    "extract_timestamps": (features.extract_timestamps, features.TIMESTAMPS_SQL),
    "select_features": (features.select_features, features.SELECT_FEATURES_SQL),
    "country_counts": (features.country_counts, features.COUNTRY_COUNTS_SQL),
    "min_history_filter": (features.min_history_filter, features.MIN_HISTORY_SQL),
    "split_per_series": (features.split_per_series, features.SPLIT_PER_SERIES_SQL),
    "split_global": (features.split_global, features.SPLIT_GLOBAL_SQL),
    "series_lag_state": (features.series_lag_state, features.SERIES_LAG_STATE_SQL),
    "batch_features_with_history": (features.batch_features_with_history, features.BATCH_FEATURES_SQL),
    "predictions_merge": (stored.predictions_merge, stored.MERGED_PREDICTIONS_SQL),
    "prediction_table_upsert": (stored.prediction_table_upsert, stored.MERGED_PREDICTIONS_SQL),
    "align_predictions": (stored.align_predictions, stored.ALIGNED_PREDICTIONS_SQL),
    "stored_prediction_evaluation": (stored.stored_prediction_evaluation, stored.STORED_EVALUATION_SQL),
    "accuracy_by_country": (stored.accuracy_by_country, stored.ACCURACY_BY_COUNTRY_SQL),
    "daily_prediction_summary": (stored.daily_prediction_summary, stored.DAILY_SUMMARY_SQL),
    "prediction_monitor": (stored.prediction_monitor, stored.PREDICTION_MONITOR_SQL),
    "panel_rebuild_job": (upkeep.panel_rebuild_job, upkeep.REBUILT_PANEL_SQL),
    "backtest_job": (upkeep.backtest_job, upkeep.BACKTEST_SQL),
    "feature_update_job": (upkeep.feature_update_job, upkeep.FEATURE_CHANGES_SQL),
    "run_comparison_job": (monitoring.run_comparison_job, monitoring.RUN_COMPARISON_SQL),
    "input_drift_job": (monitoring.input_drift_job, monitoring.INPUT_DRIFT_SQL),
    "series_lead_job": (monitoring.series_lead_job, monitoring.SERIES_LEADS_SQL),
    "feed_to_panel_job": (daily.feed_to_panel_job, daily.DAILY_FEED_SQL),
    "calibration_report": (stored.calibration_report, stored.CALIBRATION_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same_rows(job(spark, path), duck(path), sql)
