"""Round trips of the writers and the CSV ingest, and the batch schema check.
All rows and CSV lines here are made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fxpanel.sources import csv_ingest
from fxpanel.sources.tables import read_batch
from fxpanel.spec import PANEL_COLUMNS

ROWS = [
    ("XAA", "Land, with comma", dt.date(2024, 1, 2), 0.1234567890123456, 0),
    ("XAA", 'Land "quoted"', dt.date(2024, 1, 3), 0.9, 1),
    ("XBB", "Trailing ", dt.date(2024, 1, 4), None, None),
    ("XBB", "Trailing ", dt.date(2024, 1, 4), None, None),
]


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


CSV = """date,currency,country,exchange_rate,pct_change_1d,pct_change_7d,pct_change_30d,rolling_7d_vol,rolling_30d_avg,note
2024-01-02,XAA,"Land, with comma",1.5,0.1,NA,inf,0.2,1.4,a
2024-01-03 00:00:00,XAA,Trailing ,1.6,,NaN,-inf,0.3,1.5,b
2024-02-30,XAA,Bad day,1.6,0.1,0.1,0.1,0.3,1.5,c
2024-01-04,XAA,Bad number,1.6,zero,0.1,0.1,0.3,1.5,d
2024-01-05,XAA,"Land ""q"", x",1.5,0.1,0.1,0.1,0.2,1.4,e
2024-01-06,XAA
2024-01-02,XAA,"Land, with comma",1.5,0.1,NA,inf,0.2,1.4,a
"""


def test_csv_ingest_types_and_quarantine(spark, tmp_path):
    src = tmp_path / "panel.csv"
    src.write_text(CSV)
    got = csv_ingest.ingest_panel_csv(spark, str(src), str(tmp_path / "out"))
    rows = sorted(got.rows.collect(), key=lambda r: (r["date"], r["country"]))
    assert len(rows) == 4
    assert rows[3]["country"] == 'Land "q", x' and rows[3]["note"] == "e"
    first = rows[0]
    assert first["country"] == "Land, with comma" and first["pct_change_7d"] is None
    assert first["pct_change_30d"] == math.inf and first["note"] == "a"
    second = rows[2]
    assert second["date"] == dt.date(2024, 1, 3) and second["country"] == "Trailing "
    assert second["pct_change_1d"] is None and second["pct_change_30d"] == -math.inf
    bad = sorted(r["line"] for r in got.quarantine.collect())
    assert [line[:10] for line in bad] == ["2024-01-04", "2024-01-06", "2024-02-30"]


def test_batch_schema_is_checked_before_reading(spark, tmp_path):
    good = tmp_path / "good"
    spark.createDataFrame(
        [(dt.datetime(2025, 1, 2), "XAA", "Land", 1.0, float("nan"), 1.0, 1.0, 1.0, 1.0, "x")],
        "date timestamp, currency string, country string, exchange_rate double, pct_change_1d double, "
        "pct_change_7d double, pct_change_30d double, rolling_7d_vol double, rolling_30d_avg double, extra string",
    ).write.parquet(str(good))
    row = read_batch(spark, str(good)).first()
    assert row["pct_change_1d"] is None and row["extra"] == "x"
    bad = tmp_path / "bad"
    spark.createDataFrame([("2025-01-02", "XAA", "Land", 1.0)], "date string, currency string, country string, pct_change_1d double").write.parquet(str(bad))
    with pytest.raises(ValueError, match="date"):
        read_batch(spark, str(bad))
    missing = tmp_path / "missing"
    spark.createDataFrame([(dt.datetime(2025, 1, 2), "XAA", "Land")], "date timestamp, currency string, country string").write.parquet(str(missing))
    with pytest.raises(ValueError, match="pct_change_1d"):
        read_batch(spark, str(missing))


def test_csv_lines_are_split_once(spark, tmp_path):
    src = tmp_path / "panel.csv"
    src.write_text(",".join(PANEL_COLUMNS) + "\n2024-01-02,XAA,Land" + ",0.5" * 6 + "\n")
    got = csv_ingest.read_panel_csv(spark, str(src))
    for part, rows in ((got.rows, 1), (got.quarantine, 0)):
        assert part._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
        assert part.count() == rows
