"""Tables in another layout than usual: a feed stored as a folder of part
files, and a panel with further columns or without a needed one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fxpanel.plans.features import feature_table_job, select_features_except
from fxpanel.plans.panel import concat_groups
from fxpanel.streaming.jobs import feed_ingest_stream, stream_feature_rows, stream_window_stats
from tests.conftest import data_dir


def _copy(spark, source: str, target: str, names: tuple[str, ...]) -> None:
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


@pytest.mark.parametrize("job", [feed_ingest_stream, stream_window_stats, stream_feature_rows])
def test_feed_as_file_and_as_folder(spark, tmp_path, job):
    source, folder = data_dir("odd"), str(tmp_path)
    _copy(spark, source, folder, ("fx_panel", "fx_feed"))
    one, parts = job(spark, source), job(spark, folder)
    assert one.count() == parts.count() > 0
    assert one.exceptAll(parts).count() == 0


def test_further_panel_columns_are_kept(spark, tmp_path):
    source, folder = data_dir("sf0.001"), str(tmp_path)
    _copy(spark, source, folder, ("fx_batch",))
    panel = spark.read.parquet(f"{source}/fx_panel.parquet").withColumn("spread", F.lit(0.5))
    panel.write.parquet(f"{folder}/fx_panel.parquet")
    names = [row.feature for row in select_features_except(spark, folder).orderBy("position").collect()]
    assert "spread" in names and len(names) == select_features_except(spark, source).count() + 1
    assert feature_table_job(spark, folder).where("spread = 0.5").count() == feature_table_job(spark, source).count()
    both = concat_groups(spark, folder)
    assert both.where("source = 'panel' and spread is null or source = 'batch' and spread is not null").count() == 0


def test_panel_without_returns_is_refused(spark, tmp_path):
    panel = spark.read.parquet(f"{data_dir('sf0.001')}/fx_panel.parquet").drop("pct_change_1d")
    panel.write.parquet(f"{tmp_path}/fx_panel.parquet")
    with pytest.raises(ValueError, match="pct_change_1d"):
        feature_table_job(spark, str(tmp_path))
