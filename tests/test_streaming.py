"""The feed stream equals the whole feed processed at once, however its
messages are split into micro-batches, and across a stop and restart."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fxpanel.plans.panel import panel_threshold
from fxpanel.spec import MEASURES
from fxpanel.streaming import feed
from fxpanel.streaming.jobs import (
    FEED_INGEST_SQL,
    STREAM_FEATURE_ROWS_SQL,
    STREAM_OUTCOMES_SQL,
    STREAM_WINDOW_STATS_SQL,
    run_backlog,
)
from tests.conftest import assert_same_rows, data_dir, duck

SOURCE = "odd"


def arrival_files(folder: str, parts: int) -> list[str]:
    """The feed table cut into files in arrival order, with increasing
    modification times, as a landing folder would receive them."""
    table = pq.read_table(os.path.join(data_dir(SOURCE), "fx_feed.parquet"))
    table = table.sort_by([("received_at", "ascending"), ("msg_id", "ascending")])
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_600_000_000 + i * 10, 1_600_000_000 + i * 10))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def threshold(spark):
    return panel_threshold(spark, data_dir(SOURCE)).value


def check_outputs(spark, outputs):
    con = duck(data_dir(SOURCE))
    assert_same_rows(feed.ingested(spark, outputs), con, FEED_INGEST_SQL)
    assert_same_rows(feed.window_stats(spark, outputs), con, STREAM_WINDOW_STATS_SQL)
    assert_same_rows(feed.features(spark, outputs), con, STREAM_FEATURE_ROWS_SQL)


def up(rows):
    """Stands in for a model: always up."""
    kept = rows.select("msg_id", "event_time", "currency", "country", "pct1")
    return kept.select("*", F.lit(0.6).alias("probability"), F.lit(1).alias("prediction"))


def check_outcomes(spark, outputs):
    found = feed.outcomes(spark, outputs).drop("probability", "prediction")
    assert_same_rows(found, duck(data_dir(SOURCE)), STREAM_OUTCOMES_SQL)


def test_many_micro_batches(spark, tmp_path, threshold):
    landing = tmp_path / "landing"
    landing.mkdir()
    arrival_files(str(landing), 6)
    out = feed.run_feed(
        spark, str(landing), "*.parquet", str(tmp_path / "out"), threshold, up, max_files_per_trigger=1, with_outcomes=True
    )
    check_outputs(spark, out)
    check_outcomes(spark, out)


@pytest.mark.parametrize("cut", [[], [18], [17, 19], [15, 16, 17, 18, 19, 20, 21]])
def test_messages_of_one_moment_in_several_batches(spark, tmp_path, cut):
    # Made up for the test: pairs of messages are received together, the later event first.
    hours = [n + 1 - 2 * (n % 2) if n > 13 else n for n in range(24)]
    moment = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    rows = [
        {"msg_id": i, "event_time": moment + datetime.timedelta(hours=hour), "currency": "ABC", "country": "A",
         **dict.fromkeys(MEASURES, float(hour + 1)), "received_at": moment + datetime.timedelta(days=9, hours=i if i < 14 else i // 2 * 2)}
        for i, hour in enumerate(hours)
    ]
    for number, (start, end) in enumerate(zip([0, *cut], [*cut, len(rows)])):
        path = tmp_path / f"part-{number}.parquet"
        pq.write_table(pa.Table.from_pylist(rows[start:end]), path)
        os.utime(path, (1_600_000_000 + number * 10,) * 2)
    out = feed.run_feed(spark, str(tmp_path), "*.parquet", str(tmp_path / "out"), 0.0, up, with_outcomes=True)
    found = {r.pct1: r for r in feed.features(spark, out).collect()}
    assert sorted(found) == [float(n) for n in range(15, 25)]
    assert all(r.pct1_lag_1 == n - 1 and r.pct30_lag_14 == n - 14 for n, r in found.items())
    assert feed.predictions(spark, out).count() == 10 and feed.ingested(spark, out).count() == 24
    by_hour = {hour: i for i, hour in enumerate(hours)}
    pairs = {r.msg_id: (r.outcome_msg_id, r.actual_pct1) for r in feed.outcomes(spark, out).collect()}
    assert pairs == {by_hour[n]: (by_hour[n + 1], n + 2.0) for n in range(14, 23)}


def test_backlog_of_many_files_is_one_micro_batch(spark, tmp_path):
    # Made up for the test: hourly messages, of which the last comes after a newer one.
    landing = tmp_path / "fx_feed.parquet"
    landing.mkdir()
    moment = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    for i, hour in enumerate([0, 1, 2, 4, 3]):
        row = {"msg_id": i, "event_time": moment + datetime.timedelta(hours=hour), "currency": "ABC", "country": "A",
               **dict.fromkeys(MEASURES, 1.0), "received_at": moment + datetime.timedelta(days=1, hours=i)}
        pq.write_table(pa.Table.from_pylist([row]), landing / f"part-{i}.parquet")
    out = run_backlog(spark, str(tmp_path), None)
    assert os.listdir(out.path("ingest")) == ["batch_id=0"]
    assert {r.msg_id: r.late for r in feed.ingested(spark, out).collect()} == {0: False, 1: False, 2: False, 3: False, 4: True}


def test_stop_and_restart(spark, tmp_path, threshold):
    staging = tmp_path / "staging"
    landing = tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    paths = arrival_files(str(staging), 5)
    for p in paths[:2]:
        os.link(p, landing / os.path.basename(p))
    target = str(tmp_path / "out")
    feed.run_feed(spark, str(landing), "*.parquet", target, threshold, up, max_files_per_trigger=1, with_outcomes=True)
    for p in paths[2:]:
        os.link(p, landing / os.path.basename(p))
    for files in (2, 1):  # the second run finds nothing new
        out = feed.run_feed(spark, str(landing), "*.parquet", target, threshold, up, files, with_outcomes=True)
        check_outputs(spark, out)
        check_outcomes(spark, out)


def test_continuous_trigger_picks_up_new_files(spark, tmp_path, threshold):
    staging = tmp_path / "staging"
    landing = tmp_path / "landing"
    staging.mkdir()
    landing.mkdir()
    paths = arrival_files(str(staging), 4)
    os.link(paths[0], landing / os.path.basename(paths[0]))
    target = str(tmp_path / "out")
    query = feed.start_feed(spark, str(landing), "*.parquet", target, threshold, processing_time="1 second")
    try:
        query.processAllAvailable()
        for p in paths[1:]:
            os.link(p, landing / os.path.basename(p))
        query.processAllAvailable()
    finally:
        query.stop()
    check_outputs(spark, feed.FeedOutputs(target))
