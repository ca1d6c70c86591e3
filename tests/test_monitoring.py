"""Run comparison, recalibration, input drift and daily feed rows on small cases."""

from __future__ import annotations

import datetime
import math
import os
import random

import pytest

from fxpanel.operators import leads, quantile
from fxpanel.operators.comparison import changed_settings, compare_runs
from fxpanel.operators.drift import population_stability, tenths
from fxpanel.operators.recalibration import fit_correction, older_and_newer
from fxpanel.plans import monitoring
from fxpanel.streaming.daily import DAILY_FEED_SQL, daily_rows, run_daily
from tests.conftest import assert_same_rows, data_dir, duck
from tests.test_streaming import SOURCE, arrival_files

ALIGNED = "run_id bigint, currency string, country string, date date, prediction int, probability double, target int"
DAY = datetime.date(2024, 1, 1)


def aligned(run: int, day: int, target: int, prediction: int = 0, probability: float | None = 0.5, country: str = "A") -> tuple:
    return run, "ABC", country, DAY + datetime.timedelta(days=day), prediction, probability, target


def test_runs_are_compared_on_rows_both_predict(spark):
    rng = random.Random(1)
    keys = [(day, country, rng.randrange(2)) for day in range(9) for country in "ABCD"] + [(0, "A", 1)] * 2
    guess = {(run, day, country): rng.randrange(2) for run in (1, 2, 3) for day, country, _ in keys}
    seen = [(r, d, c, t) for r in (1, 2, 3) for d, c, t in keys if (r, c) != (1, "D") and (r < 3 or d == 4)]
    rows = [aligned(r, d, t, guess[r, d, c], country=c) for r, d, c, t in seen]
    found = {(r.run_a, r.run_b): r for r in compare_runs(spark.createDataFrame(rows, ALIGNED)).collect()}
    assert set(found) == {(1, 2), (1, 3), (2, 3)}
    for (a, b), row in found.items():
        shared = [(d, c, t) for d, c, t in keys if (b < 3 or d == 4) and (a > 1 or c != "D")]
        gain = [(d, (guess[b, d, c] == t) - (guess[a, d, c] == t)) for d, c, t in shared]
        mean = sum(g for _, g in gain) / len(gain)
        sums = [sum(g - mean for at, g in gain if at == d) for d in {d for d, _, _ in shared}]
        assert (row.n, row.difference) == (len(shared), pytest.approx(mean))
        if len(sums) < 2:
            assert row.std_error is None and not row.significant
        else:
            error = math.sqrt(sum(s * s for s in sums)) / len(shared)
            assert row.std_error == pytest.approx(error) and row.significant == (abs(mean) > 1.96 * error)


@pytest.mark.parametrize("a, b, names", [
    ('{"x": 1, "y": [0.5, 1]}', '{"y": [0.50, 1e0], "x": 1.0}', []),
    ('{"x": 1, "z": true, "a": "1"}', '{"x": 2, "z": 1, "a": 1}', ["a", "x", "z"]),
    ('{"x": null}', "{}", []),
    ('{"x": {"b": 1, "a": 2}}', '{"x": {"a": 2, "b": 1}}', []),
    ('{"x": 1}', None, ["x"]),
    ("[1]", "not json", []),
    ('{"é": 1, "z": 1}', '{"B": 1}', ["B", "z", "é"]),
])
def test_changed_settings(a, b, names):
    assert changed_settings(a, b) == changed_settings(b, a) == names


def test_correction_is_the_nearest_rising_function(spark):
    rng = random.Random(2)
    rows = [(rng.randrange(12) / 20 + 0.2, rng.randrange(2)) for _ in range(60)]
    model = fit_correction(spark.createDataFrame(rows, "probability double, target int"))
    points = sorted({p for p, _ in rows})

    def mean(i: int, j: int) -> float:
        inside = [t for p, t in rows if points[i] <= p <= points[j]]
        return sum(inside) / len(inside)

    # The least-squares fit at a point: the largest, over starts before it, of the smallest mean up to an end after it.
    last = len(points)
    fit = [max(min(mean(i, j) for j in range(k, last)) for i in range(k + 1)) for k in range(last)]
    asked = [*points, 0.0, 1.0, *((a + b) / 2 for a, b in zip(points, points[1:]))]
    wanted = [*fit, fit[0], fit[-1], *((a + b) / 2 for a, b in zip(fit, fit[1:]))]
    found = {r.probability: r.calibrated for r in model.transform(spark.createDataFrame([(p,) for p in asked], "probability double")).collect()}
    assert [found[p] for p in asked] == pytest.approx(wanted)


def test_older_half_of_each_run_teaches(spark):
    rows = [aligned(1, d, 1) for d in (0, 1, 1, 5, 7, 9)] + [aligned(2, 3, 1), aligned(2, 3, 0)]
    rows += [aligned(1, 20, 1, probability=None), aligned(1, 21, 1, probability=float("nan"))]
    found = older_and_newer(spark.createDataFrame(rows, ALIGNED)).collect()
    assert sorted(((r.date - DAY).days, r.older) for r in found) == [(0, True), (1, True), (1, True), (5, False), (7, False), (9, False)]
    assert {r.run_id for r in found} == {1}


def test_tenths_with_ties_and_infinity(spark):
    rng = random.Random(3)
    columns = {
        "spread": [rng.gauss(0, 1) for _ in range(997)],
        "ties": [float(rng.choice([0, 0, 0, 0, 1, 2])) for _ in range(997)],
        "ends": [rng.choice([-math.inf, math.inf, 1.5]) for _ in range(997)],
        "same": [7.0] * 997,
    }
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{c} double" for c in columns))
    found = tenths(df, list(columns))
    for name, values in columns.items():
        values = sorted(values)
        assert found[name] == sorted({values[-(-k * len(values) // 10) - 1] for k in range(1, 10)})
    cuts, counts = tenths(df, list(columns), return_counts=True)
    assert cuts == found
    for name, values in columns.items():
        bins = [sum(cut < value for cut in cuts[name]) for value in values]
        assert counts[name] == [bins.count(i) for i in range(len(cuts[name]) + 1)]


def test_drift_of_made_up_inputs(spark):
    schema = "name string, moved double, still double"
    old = spark.createDataFrame([("a", float(n), float(n)) for n in range(100)], schema)
    new = spark.createDataFrame([("a" if n % 2 else "b", float(n + 50), float(n)) for n in range(100)], schema)
    features = old.columns
    found = {r.feature: r for r in population_stability(old, new, features).collect()}
    assert [found[f].position for f in features] == [1, 2, 3]
    assert found["name"].psi == pytest.approx(-0.5 * math.log(0.5) + (0.5 - 0.0001) * math.log(0.5 / 0.0001), rel=1e-3)
    assert found["moved"].drifted and not found["still"].drifted and found["still"].psi == 0
    twice = population_stability(old.union(old), new.union(new), features)
    assert {r.feature: pytest.approx(r.psi) for r in twice.collect()} == {f: r.psi for f, r in found.items()}
    for sides in ((old.limit(0), new), (old, new.limit(0))):
        assert population_stability(*sides, features).count() == 0


def test_drift_of_repeated_rows_and_missing_texts(spark):
    schema = "name string, size int"
    old = spark.createDataFrame([("a", 1), ("a", 1), ("a", 1), (None, 2)], schema)
    new = spark.createDataFrame([("a", 0), (None, 2), (None, 3), (None, 3)], schema)
    found = {r.feature: r.psi for r in population_stability(old, new, old.columns).collect()}

    def part(before: float, after: float) -> float:
        return (after - before) * math.log(after / before)

    # A missing text equals no other, so each side has a bin of its own for it.  The tenths of size are 1 and 2.
    assert found["name"] == pytest.approx(part(0.75, 0.25) + part(0.25, 0.0001) + part(0.0001, 0.75))
    assert found["size"] == pytest.approx(part(0.75, 0.25) + part(0.25, 0.25) + part(0.0001, 0.5))


def test_drift_job_finds_the_volatility_threshold_once(spark, monkeypatch):
    found = []
    monkeypatch.setattr(quantile, "order_statistics", lambda *a, of=quantile.order_statistics: found.append(a[1]) or of(*a))
    monitoring.input_drift_job(spark, data_dir("sf0.001"))
    assert found == ["rolling_7d_vol"]


def test_daily_rows_follow_late_messages_across_a_restart(spark, tmp_path):
    landing, waiting = tmp_path / "landing", tmp_path / "waiting"
    landing.mkdir()
    waiting.mkdir()
    files = [os.path.basename(path) for path in arrival_files(str(waiting), 5)]
    for landed in (files[:2], files[2:]):
        for name in landed:
            (waiting / name).rename(landing / name)
        outputs = run_daily(spark, str(landing), "*.parquet", str(tmp_path / "out"))
    assert_same_rows(daily_rows(spark, outputs), duck(data_dir(SOURCE)), DAILY_FEED_SQL)


def test_leaders_do_not_depend_on_blocks(spark, monkeypatch):
    rng = random.Random(4)
    moves = [round(rng.gauss(0, 1), 3) for _ in range(60)]
    rows = []
    for day in range(60):
        rows += [(DAY + datetime.timedelta(days=day), "ABC", c, m) for c, m in {
            "first": moves[day], "copy": moves[day], "second": moves[day - 1] if day else None, "flat": 0.1,
        }.items()]
        rows += [(DAY + datetime.timedelta(days=day), "XYZ", f"noise {i}", rng.gauss(0, 1)) for i in range(8)]
    rows += [(DAY + datetime.timedelta(days=day), "ABC", "short", moves[day]) for day in range(20)]
    panel = spark.createDataFrame(rows, "date date, currency string, country string, pct_change_1d double")
    whole = sorted(leads.series_leads(panel, 3, 30).collect())
    top = [(r.rank, r.leader_country, r.n_days) for r in whole if r.country == "second"][:2]
    assert top == [(1, "copy", 59), (2, "first", 59)]
    assert "flat" not in {r.country for r in whole} | {r.leader_country for r in whole}
    assert "short" not in {r.leader_country for r in whole}
    monkeypatch.setattr(leads, "BLOCK", 3)
    parted = sorted(leads.series_leads(panel, 3, 30).collect())
    assert [r[:6] for r in parted] == [r[:6] for r in whole]
    assert [r.correlation for r in parted] == pytest.approx([r.correlation for r in whole])
    assert leads.series_leads(panel.limit(0)).count() == 0


def test_each_series_is_sent_once_for_each_block(spark, monkeypatch):
    rows = [(DAY + datetime.timedelta(days=day), "ABC", f"{i}", float(day * i % 7)) for day in range(9) for i in range(8)]
    panel = spark.createDataFrame(rows, "date date, currency string, country string, pct_change_1d double")
    monkeypatch.setattr(leads, "BLOCK", 4)
    plan = leads.series_leads(panel, 3, 5)
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("Generate explode") == 1
