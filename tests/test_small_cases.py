"""Hand-worked cases for filtering, labels, lags, splits and evaluation.

All rows here are made up for the test; expected values were worked out by
hand from the definitions in the docstrings of the operators."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fxpanel.operators import evaluation
from fxpanel.operators.cleaning import drop_incomplete_rows
from fxpanel.operators.features import research_features, research_labels_and_lags, volatile_rows
from fxpanel.operators.history import country_counts, min_history_filter
from fxpanel.operators.splitting import research_split_order, split_global, split_per_series, train_count

PANEL_DDL = (
    "date string, currency string, country string, exchange_rate double, pct_change_1d double, "
    "pct_change_7d double, pct_change_30d double, rolling_7d_vol double, rolling_30d_avg double"
)
NAN = float("nan")


def panel_rows(series: dict[tuple, list[tuple]], start=dt.date(2024, 1, 1)):
    """Rows (pct_change_1d, rolling_7d_vol) per series on consecutive days."""
    rows = []
    for (currency, country), cells in series.items():
        for i, (ret, vol) in enumerate(cells):
            day = (start + dt.timedelta(days=i)).isoformat()
            rows.append((day, currency, country, 100.0, ret, 1.0, 2.0, vol, 100.0))
    return rows


SMALL = {
    ("AAA", "A"): [(None, 9.0), (0.5, 5.0), (-0.2, 1.0), (0.3, 6.0), (0.0, 7.0), (0.4, 2.0)],
    ("BBB", "B"): [(-0.1, 3.0), (0.2, 8.0), (-0.4, 4.0), (0.6, 9.0), (0.1, 10.0), (0.7, None)],
}


def small_panel(spark, missing=None):
    rows = panel_rows(SMALL)
    if missing is not None:
        rows = [tuple(missing if (v is None and i in (4, 7)) else v for i, v in enumerate(r)) for r in rows]
    return spark.createDataFrame(rows, PANEL_DDL)


@pytest.mark.parametrize("missing", [None, NAN])
def test_filter_label_lag_split(spark, missing):
    vol = volatile_rows(small_panel(spark, missing))
    assert vol.threshold == pytest.approx(4.6)
    labelled = research_labels_and_lags(vol.rows)
    split = split_per_series(labelled, research_split_order(labelled), 0.8)
    got = {
        (r["country"], r["date"][-2:]): (r["target"], r["lag_1"], r["split"])
        for r in split.select("country", "date", "target", "lag_1", "split").collect()
    }
    assert got == {
        ("A", "02"): (1, None, "train"),
        ("A", "04"): (0, 0.5, "train"),
        ("A", "05"): (0, 0.3, "test"),
        ("B", "02"): (1, None, "train"),
        ("B", "04"): (1, 0.2, "train"),
        ("B", "05"): (0, 0.6, "test"),
    }


def test_global_split_puts_one_day_on_both_sides(spark):
    rows = [
        (dt.date(2024, 1, 2), "AAA", "A", 1.0, 0.5, 0.0, 0.0, 1.0, 1.0),
        (dt.date(2024, 1, 2), "BBB", "B", 1.0, 0.2, 0.0, 0.0, 1.0, 1.0),
        (dt.date(2024, 1, 4), "AAA", "A", 1.0, 0.3, 0.0, 0.0, 1.0, 1.0),
        (dt.date(2024, 1, 4), "BBB", "B", 1.0, 0.6, 0.0, 0.0, 1.0, 1.0),
        (dt.date(2024, 1, 5), "AAA", "A", 1.0, 0.0, 0.0, 0.0, 1.0, 1.0),
        (dt.date(2024, 1, 5), "BBB", "B", 1.0, 0.1, 0.0, 0.0, 1.0, 1.0),
    ]
    df = spark.createDataFrame(
        rows,
        "date date, currency string, country string, exchange_rate double, pct1 double, pct7 double, "
        "pct30 double, rolling7 double, rolling30 double",
    )
    out = split_global(df, 0.5).where("split = 'train'").select("country", "date").collect()
    assert sorted((r["country"], r["date"].day) for r in out) == [("A", 2), ("A", 4), ("B", 2)]


def test_train_count_floors_the_double_product():
    assert [train_count(n) for n in (1, 2, 3, 5, 10, 15)] == [0, 1, 2, 4, 8, 12]


def test_constant_volatility_keeps_nothing(spark):
    series = {("AAA", "A"): [(0.1, 2.0)] * 20}
    vol = volatile_rows(spark.createDataFrame(panel_rows(series), PANEL_DDL))
    assert vol.threshold == 2.0
    assert vol.rows.count() == 0


@pytest.mark.parametrize("length,expected", [(14, 0), (15, 1)])
def test_fourteen_lags_need_fifteen_rows(spark, length, expected):
    # A series with a rising volatility so every row but the lowest 40% survives;
    # the quiet rows come first, so the surviving rows are the last ones.
    quiet = [(0.1, 0.5)] * 20
    loud = [(0.1 * ((-1) ** i), 10.0 + i) for i in range(length)]
    series = {("AAA", "A"): quiet + loud}
    df = spark.createDataFrame(panel_rows(series), PANEL_DDL)
    vol = volatile_rows(df, threshold=5.0)
    assert research_features(vol.rows).count() == expected


def test_null_in_unused_column_drops_row(spark):
    df = spark.createDataFrame([("2024-01-01", "AAA", "A", None, 1.0, 1.0, 1.0, 1.0, 1.0)], PANEL_DDL)
    assert drop_incomplete_rows(df.withColumn("extra", F.lit(None).cast("string"))).count() == 0
    assert drop_incomplete_rows(df).count() == 0
    inf = spark.createDataFrame([("2024-01-01", "AAA", "A", 1.0, 1.0, 1.0, math.inf, 1.0, 1.0)], PANEL_DDL)
    assert drop_incomplete_rows(inf).count() == 1


def test_two_currencies_of_one_country(spark):
    series = {
        ("AAA", "A"): [(0.1 * i, 10.0) for i in range(1, 4)],
        ("XXX", "A"): [(-0.1 * i, 10.0) for i in range(1, 3)],
        ("BBB", "B"): [(0.2, 10.0)] * 4,
    }
    df = spark.createDataFrame(panel_rows(series), PANEL_DDL)
    labelled = research_labels_and_lags(volatile_rows(df, threshold=1.0).rows)
    lags = {(r["currency"], r["date"][-2:]): r["lag_1"] for r in labelled.collect()}
    assert lags[("AAA", "01")] is None and lags[("XXX", "01")] is None
    assert lags[("XXX", "02")] == pytest.approx(-0.1)
    counts = {r["country"]: r["n"] for r in country_counts(labelled).collect()}
    assert counts == {"A": 5, "B": 4}
    kept = min_history_filter(labelled, 5)
    assert {r["country"] for r in kept.collect()} == {"A"}
    assert min_history_filter(labelled, 4).count() == 9
    split = split_per_series(labelled, research_split_order(labelled))
    per = {(r["currency"], r["split"]) for r in split.collect()}
    assert ("XXX", "train") in per and ("XXX", "test") in per


def test_one_row_series_goes_to_test(spark):
    df = spark.createDataFrame(panel_rows({("AAA", "A"): [(0.1, 10.0)]}), PANEL_DDL)
    out = split_per_series(df, research_split_order(df)).collect()
    assert [r["split"] for r in out] == ["test"]


def test_null_country_counts_toward_threshold_but_not_groups(spark):
    rows = panel_rows({("AAA", "A"): [(0.1, 1.0), (0.2, 2.0), (0.3, 3.0)], ("AAA", None): [(0.4, 4.0), (-0.5, 5.0)]})
    df = spark.createDataFrame(rows, PANEL_DDL)
    vol = volatile_rows(df)
    assert vol.n_values == 5
    assert vol.threshold == pytest.approx(2.6)
    labelled = research_labels_and_lags(vol.rows)
    nulls = labelled.where(F.col("country").isNull()).collect()
    assert all(r["target"] == 0 and r["lag_1"] is None for r in nulls)
    assert {r["country"] for r in country_counts(labelled).collect()} == {"A"}


SCORES = [(1, p) for p in (0.95, 0.9, 0.85, 0.7, 0.6, 0.51, 0.5, 0.2)] + [
    (0, p) for p in (0.8, 0.55, 0.49, 0.3, 0.1)
]


def scored(spark, rows=SCORES):
    df = spark.createDataFrame(rows, "target int, probability double")
    return df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def test_evaluation_of_confident_rows(spark):
    df = scored(spark)
    assert evaluation.accuracy(df).first()["accuracy"] == pytest.approx(9 / 13)
    confident = evaluation.confidence_filter(df)
    assert confident.count() == 10
    acc = evaluation.rounded_accuracy(confident).first()
    assert (acc["accuracy"], acc["n"]) == (0.7, 10)
    cells = {(r["actual"], r["predicted"]): r["n"] for r in evaluation.confusion_matrix(confident).collect()}
    assert cells == {("DOWN", "DOWN"): 2, ("DOWN", "UP"): 2, ("UP", "DOWN"): 1, ("UP", "UP"): 5}
    report = {r["label"]: r for r in evaluation.classification_report(confident).collect()}
    expected = {
        "0": (0.6667, 0.5, 0.5714, 4),
        "1": (0.7143, 0.8333, 0.7692, 6),
        "macro avg": (0.6905, 0.6667, 0.6703, 10),
        "weighted avg": (0.6952, 0.7, 0.6901, 10),
    }
    for label, (p, r, f1, s) in expected.items():
        row = report[label]
        assert (round(row["precision"], 4), round(row["recall"], 4), round(row["f1"], 4), row["support"]) == (p, r, f1, s)
    assert report["accuracy"]["f1"] == pytest.approx(0.7) and report["accuracy"]["precision"] is None


def test_rounding_is_half_to_even(spark):
    rows = [(1, 0.9)] * 17 + [(0, 0.9)] * 15
    acc = evaluation.rounded_accuracy(scored(spark, rows)).first()["accuracy"]
    assert acc == 0.5312


def test_class_never_predicted(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.7)]
    df = scored(spark, rows)
    report = {r["label"]: r for r in evaluation.classification_report(df).collect()}
    assert report["0"]["precision"] == 0.0 and report["0"]["f1"] == 0.0
    assert evaluation.confusion_matrix(df).count() == 4


def test_empty_evaluation(spark):
    df = scored(spark, []).where(F.lit(False))
    assert evaluation.accuracy(df).first()["accuracy"] is None
    report = evaluation.classification_report(df).collect()
    assert len(report) == 5 and all(r["support"] == 0 for r in report)
    assert sum(r["n"] for r in evaluation.confusion_matrix(df).collect()) == 0


def test_empty_batch_gives_empty_features_with_full_schema(spark):
    from fxpanel.plans.features import PIPELINE_LAG_COLUMNS, batch_features
    from fxpanel.plans.panel import panel_threshold, raw_batch
    from fxpanel.sources import tables
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    empty = raw_batch(spark, folder).where(F.lit(False))
    out = batch_features(tables.panel(spark, folder), empty, panel_threshold(spark, folder).value)
    assert out.count() == 0
    assert out.columns[:3] == ["date", "currency", "country"] and out.columns[-2:] == ["mom7", "mom30"]
    assert all(c in out.columns for c in PIPELINE_LAG_COLUMNS) and "target" not in out.columns


def test_monitor_of_no_predictions(spark):
    from fxpanel.operators.predictions import monitor, trailing_window
    from fxpanel.sources import tables
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    none = tables.predictions(spark, folder).where(F.lit(False))
    recent, first_day = trailing_window(none)
    assert first_day is None
    out = monitor(recent, tables.panel(spark, folder), first_day)
    assert out.count() == 0 and "actual_up" in out.columns
