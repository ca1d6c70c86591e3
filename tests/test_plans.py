"""Plan checks: batch feature paths stay in JVM expressions, never gather
panel rows into a single partition, and push filters into the scan."""

from __future__ import annotations

import pytest

from fxpanel.plans import features, panel, stored
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        features.script_feature_table,
        features.lag_grid,
        features.batch_features_with_history,
        features.series_lag_state,
        panel.volatility_filter,
        panel.duplicate_panel_keys,
        stored.align_predictions,
        stored.predictions_merge,
    ],
)
def test_no_python_and_no_single_partition(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text
    assert "SinglePartition" not in text


def test_threshold_reaches_the_scan(spark):
    text = plan_text(panel.volatility_filter(spark, data_dir("sf0.001")))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "GreaterThan(rolling_7d_vol" in pushed


def test_feature_table_has_one_window_exchange(spark):
    features_df, _ = features.pipeline_table(spark, data_dir("sf0.001"))
    text = plan_text(features_df)
    assert text.count("Exchange hashpartitioning") == 1
    assert text.count("Window [") == 1
