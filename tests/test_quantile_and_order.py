"""The exact quantile and the global positions against brute force on
generated values, including ties, NaN and null (made up for the test)."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fxpanel.operators import quantile
from fxpanel.operators.ordering import global_positions
from fxpanel.operators.series import ascending


def brute_quantile(values, q):
    vals = sorted(v for v in values if v is not None and not math.isnan(v))
    if not vals:
        return None
    from fractions import Fraction

    p = Fraction(str(q)) * (len(vals) - 1)
    i = math.floor(p)
    f = float(p - i)
    hi = vals[i + 1] if i + 1 < len(vals) else vals[i]
    return vals[i] + f * (hi - vals[i])


def make_values(seed, n, ties):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        r = rng.random()
        if r < 0.05:
            out.append(None)
        elif r < 0.08:
            out.append(float("nan"))
        elif ties:
            out.append(float(rng.randint(0, 20)))
        else:
            out.append(rng.gauss(0, 1))
    return out


@pytest.mark.parametrize("ties", [False, True])
@pytest.mark.parametrize("bracket", [50_000, 40])
def test_exact_quantile_matches_brute_force(spark, monkeypatch, ties, bracket):
    monkeypatch.setattr(quantile, "MAX_BRACKET_ROWS", bracket)
    values = make_values(7, 3000, ties)
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(5)
    for q in (0.0, 0.4, 0.5, 0.999, 1.0):
        got = quantile.exact_quantile(df, "x", q)
        assert got.n == sum(1 for v in values if v is not None and not math.isnan(v))
        assert got.value == pytest.approx(brute_quantile(values, q), rel=1e-12, abs=1e-12)


def test_quantile_of_nothing(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    got = quantile.exact_quantile(df, "x", 0.4)
    assert got.value is None and got.n == 0


def test_approx_quantile_rank_error(spark):
    values = [v for v in make_values(3, 20000, False) if v is not None and not math.isnan(v)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = quantile.approx_quantile(df, "x", 0.4)
    arr = np.array(values)
    n = len(arr)
    assert (arr < got.value).sum() <= (0.4 + 0.001) * n
    assert (arr <= got.value).sum() >= (0.4 - 0.001) * n


def test_global_positions_are_gap_free_and_ordered(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["b", "a", "c", None]), rng.choice([1.0, 2.0, float("nan"), None])) for _ in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    out = global_positions(df, ascending(["k", "v"]), partitions=6).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, 501))

    def key(r):
        k, v = r["k"], r["v"]
        vk = (2, 0) if v is None else ((1, 0) if math.isnan(v) else (0, v))
        return (k is None, k or "", vk)

    keys = [key(r) for r in out]
    assert keys == sorted(keys)


def test_global_positions_of_empty_input(spark):
    df = spark.createDataFrame([], "k string").where(F.lit(False))
    assert global_positions(df, ascending(["k"])).count() == 0


@pytest.mark.parametrize("direct", [50_000, 100])
def test_group_quantiles_match_brute_force(spark, monkeypatch, direct):
    monkeypatch.setattr(quantile, "MAX_DIRECT_GROUP", direct)
    rng = random.Random(13)
    rows = []
    for g, size in (("a", 5000), ("b", 3), ("c", 1), ("d", 2500)):
        ties = g == "d"
        rows += [(g, v) for v in make_values(rng.randint(0, 999), size, ties)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(6)
    got = {r["g"]: (r["threshold"], r["n_values"]) for r in quantile.exact_group_quantiles(df, ["g"], "x", 0.4).collect()}
    for g in {r[0] for r in rows}:
        vals = [v for k, v in rows if k == g]
        want = brute_quantile(vals, 0.4)
        n = sum(1 for v in vals if v is not None and not math.isnan(v))
        if want is None:
            assert g not in got
        else:
            assert got[g][1] == n
            assert got[g][0] == pytest.approx(want, rel=1e-12, abs=1e-12)
