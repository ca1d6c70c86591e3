"""Panel repair, backtest and feature updates on hand-made rows."""

from __future__ import annotations

import datetime
import random

import pytest

from fxpanel.operators.backtest import backtest
from fxpanel.operators.cleaning import parse_dates
from fxpanel.operators.features import pipeline_features
from fxpanel.operators.repair import repair_panel, rows_set_aside
from fxpanel.operators.updates import apply_changes, feature_changes
from fxpanel.plans.features import label_by_day
from fxpanel.sources.tables import PANEL_SCHEMA, PREDICTIONS_SCHEMA

DAY = datetime.date(2024, 1, 1)


def day(n: int) -> str:
    return str(DAY + datetime.timedelta(days=n))


def rate(n: int, currency: str, country: str, value: float | None) -> tuple:
    return day(n), currency, country, value, None, None, None, None, None


def test_spellings_join_and_a_day_has_one_rate(spark):
    rows = [
        rate(0, "ABC", "Arland", 1.0), rate(0, "ABC", " ARLAND\t", 3.0), rate(0, "ABC", "Arland", 3.0),
        rate(1, "abc", "Arland", 4.0), rate(2, "ABC", "ARLAND", 2.0), rate(2, "XYZ", "Arland", 2.0),
        rate(3, "ABC", "Arland", None), rate(3, "ABC", "Arland", float("inf")), rate(3, "ABC", "Arland", 0.0),
        rate(3, "ABC", None, 1.0), ("2024-13-01", "ABC", "Arland", 1.0, None, None, None, None, None),
        (None, None, "Arland", float("nan"), None, None, None, None, None),
    ]
    panel = spark.createDataFrame(rows, PANEL_SCHEMA)
    fixed = repair_panel(panel).orderBy("currency", "date").collect()
    assert [(r.currency, r.country, r.exchange_rate, r.pct_change_1d) for r in fixed] == [
        ("ABC", "ARLAND", 2.0, None), ("ABC", "ARLAND", 4.0, 100.0), ("ABC", "ARLAND", 2.0, -50.0), ("XYZ", "Arland", 2.0, None),
    ]
    reasons = sorted(r.reason for r in rows_set_aside(panel).collect())
    assert reasons == ["bad date", "bad rate", "bad rate", "bad rate", "no country", "no currency,bad date,bad rate"]


def test_backtest_by_hand(spark):
    panel = repair_panel(spark.createDataFrame(
        [rate(0, "ABC", "Arland", 100.0), rate(1, "ABC", "Arland", 110.0), rate(4, "ABC", "Arland", 99.0)], PANEL_SCHEMA))

    def predicted(n: int, probability: float | None, country: str = "Arland") -> tuple:
        at = datetime.datetime(2024, 1, 1 + n)
        return 1, at, at, "abc", country, None, probability

    rows = [predicted(0, 0.9), predicted(1, 0.9), predicted(2, 0.1), predicted(2, 0.2, "ARLAND"), predicted(3, 0.5),
            predicted(4, 0.9), predicted(3, None), predicted(-0, 0.9, "Elsewhere")]
    found = backtest(spark.createDataFrame(rows, PREDICTIONS_SCHEMA), panel).orderBy("date").collect()
    assert [r.n_positions for r in found] == [1, 1, 2, 0]
    assert [r.daily_return for r in found] == pytest.approx([10, -10, 10, 0])
    assert [r.value for r in found] == pytest.approx([1.1, 0.99, 1.089, 1.089])
    assert [r.drawdown for r in found] == pytest.approx([0, 10, 1, 1])


def test_backtest_shuffles_a_repaired_panel_once_by_series(spark):
    panel = spark.createDataFrame([rate(n, "ABC", "Arland", 100.0 + n % 3) for n in range(9)] * 2, PANEL_SCHEMA)

    def predicted(n: int, currency: str | None, country: str | None) -> tuple:
        at = datetime.datetime(2024, 1, 1 + n)
        return 1, at, at, currency, country, None, 0.9

    series = [("ABC", "Arland"), (" abc", "ARLAND "), ("ABC", None), (None, "Arland"), (None, None), ("", "Arland")]
    rows = [predicted(n, *names) for n in range(9) for names in series] * 2
    predictions = spark.createDataFrame(rows, PREDICTIONS_SCHEMA)
    earned = backtest(predictions, repair_panel(panel, with_series=True))
    plan = earned._jdf.queryExecution().executedPlan().toString().splitlines()
    union = next(i for i, line in enumerate(plan) if line.endswith("Union"))
    window = max(i for i in range(union) if "Window [last(_row" in plan[i])
    assert not any("Exchange" in line for line in plan[window:union])
    found = sorted(earned.collect())
    # Repeated rows and both spellings of the series each count; missing names belong to no series.
    assert [(r.n_positions, r.date) for r in found] == [(4, DAY + datetime.timedelta(days=n)) for n in range(8)]
    assert found == sorted(backtest(predictions, repair_panel(panel)).collect())


def test_changes_turn_the_old_table_into_the_new_one(spark):
    rng = random.Random(6)

    def row(n: int, country: str) -> tuple:
        return day(n), "ABC", country, 1.0, *(round(rng.gauss(0, 1), 2) for _ in range(3)), rng.random() + 0.2, 1.0

    old = [row(n, country) for country in ("A", "B", "C") for n in range(40)]
    # The batch overlaps the panel for A, repeats rows, and brings a new series.
    new = [row(n, "A") for n in range(36, 44)] + [row(41, "B")] * 2 + [row(n, "D") for n in range(20)]
    panel, batch = (parse_dates(spark.createDataFrame(rows, PANEL_SCHEMA)) for rows in (old, new))
    changes = feature_changes(panel, batch, 0.3).persist()
    table = pipeline_features(spark.createDataFrame(old, PANEL_SCHEMA), 0.3)[0]
    wanted = pipeline_features(spark.createDataFrame(old + new, PANEL_SCHEMA), 0.3)[0]
    assert sorted(apply_changes(table, changes).collect()) == sorted(wanted.collect())
    assert {r.change for r in changes.collect()} == {"added", "removed"}
    assert "C" not in {r.country for r in changes.collect()}
    assert feature_changes(panel, batch.limit(0), 0.3).count() == 0


def test_labels_follow_days_not_their_text(spark):
    rows = [("2020-01-01", "ABC", "A", 1.0, 2.0, 0.0, 0.0, 2.0, 1.0), ("2020-01-01 00:00:00", "ABC", "A", 1.0, -1.0, 0.0, 0.0, 2.0, 1.0)]
    found = label_by_day(spark.createDataFrame(rows, PANEL_SCHEMA)).collect()
    assert {row.pct_change_1d: row.target for row in found} == {-1.0: 1, 2.0: 0}
