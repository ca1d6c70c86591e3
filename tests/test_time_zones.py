"""Results do not depend on the session time zone: days and hours are taken
in UTC wherever the tables store instants."""

from __future__ import annotations

import pytest

from fxpanel.plans import panel, stored
from fxpanel.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck

CASES = {
    "concat_groups": (panel.concat_groups, panel.PANEL_AND_BATCH_SQL),
    "daily_prediction_summary": (stored.daily_prediction_summary, stored.DAILY_SUMMARY_SQL),
    "prediction_monitor": (stored.prediction_monitor, stored.PREDICTION_MONITOR_SQL),
    "align_predictions": (stored.align_predictions, stored.ALIGNED_PREDICTIONS_SQL),
    "stream_window_stats": (jobs.stream_window_stats, jobs.STREAM_WINDOW_STATS_SQL),
}


@pytest.fixture()
def offset_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("name", sorted(CASES))
def test_same_result_in_another_session_zone(spark, offset_zone, name):
    job, sql = CASES[name]
    path = data_dir("odd")
    assert_same_rows(job(spark, path), duck(path), sql)
