"""Model invariants on a small made-up training set with a planted signal:
probabilities, saving and reloading, unseen categories, importances, the
per-round curve and the early-stopping rule."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.feature import TargetEncoder
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from fxpanel.ml import boosting, curve
from fxpanel.ml.store import load_model, save_model
from fxpanel.ml.training import (
    BOOSTED,
    FOREST,
    TARGET_SMOOTHING,
    category_shares,
    feature_importance,
    first_rounds,
    fit_direction_model,
    fit_indexer,
    score,
)
from fxpanel.plans.models import score_per_country
from fxpanel.spec import ForestParams

FEATURES = ["currency", "country", "signal", "noise", "other"]


@pytest.fixture(scope="module")
def rows(spark):
    # Made up for the test: the label is the sign of "signal"; 40 countries.
    rng = random.Random(5)
    data = []
    for i in range(1200):
        signal = rng.uniform(-1, 1)
        data.append(
            (
                f"C{i % 3}",
                f"Land {i % 40}",
                signal,
                rng.uniform(-1, 1),
                float("inf") if i % 97 == 0 else rng.uniform(-1, 1),
                1 if signal > 0 else 0,
                "train" if i < 900 else "test",
            )
        )
    return spark.createDataFrame(
        data, "currency string, country string, signal double, noise double, other double, target int, split string"
    ).persist()


@pytest.fixture(scope="module")
def boosted(rows):
    return fit_direction_model(rows.where("split = 'train'"), FEATURES, BOOSTED, max_iter=6)


def test_probabilities_and_accuracy(rows, boosted):
    out = score(boosted, rows.where("split = 'test'"), ["target"]).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in out)
    assert all(r["prediction"] == int(r["probability"] > 0.5) for r in out)
    acc = sum(r["prediction"] == r["target"] for r in out) / len(out)
    assert acc > 0.9


def test_scores_are_those_of_the_classifier(rows, boosted):
    whole = boosted.pipeline.transform(rows).select("signal", vector_to_array("probability")[1].alias("p"))
    expected = {r["signal"]: r["p"] for r in whole.collect()}
    scored = score(boosted, rows, ["signal"])
    assert {r["signal"]: r["probability"] for r in scored.collect()} == pytest.approx(expected, abs=1e-12)
    # One comparison serves a whole batch; no tree is walked through row by row.
    assert "ArrowEvalPython" in scored._jdf.queryExecution().executedPlan().toString()


def test_planted_feature_ranks_first(spark, boosted):
    imp = feature_importance(boosted, spark).orderBy("rank").collect()
    assert imp[0]["feature"] == "signal"
    assert sum(r["importance"] for r in imp) == pytest.approx(100.0, abs=1e-6)
    assert [r["rank"] for r in imp] == list(range(1, len(FEATURES) + 1))


def test_reloaded_model_scores_identically(spark, tmp_path, rows, boosted):
    save_model(spark, boosted, str(tmp_path), "m")
    save_model(spark, boosted, str(tmp_path), "m")
    loaded = load_model(spark, str(tmp_path), "m")
    assert loaded.features == FEATURES
    a = score(boosted, rows, ["signal", "noise"]).orderBy("signal", "noise").collect()
    b = score(loaded, rows, ["signal", "noise"]).orderBy("signal", "noise").collect()
    assert [r["probability"] for r in a] == [r["probability"] for r in b]


def test_category_shares_are_looked_up(spark):
    # Made up for the test: 3,000 countries, some of them null.
    data = [(f"C{i % 7}", f"Land {i % 3000}" if i % 11 else None, float(i % 3 == 0)) for i in range(9_000)]
    rows = spark.createDataFrame(data, "currency string, country string, _label double")
    few = rows.where("country is null or country < 'Land 11'")
    indexer = fit_indexer(few, ["currency", "country"])
    encoder = TargetEncoder(
        inputCols=indexer.getOutputCols(), outputCols=["a", "b"], labelCol="_label", targetType="binary",
        handleInvalid="keep", smoothing=TARGET_SMOOTHING,
    ).fit(indexer.transform(few))
    shares = category_shares(few, indexer)
    both = shares.transform(encoder.transform(indexer.transform(rows))).collect()
    assert all((r["a"], r["b"]) == pytest.approx((r["currency__share"], r["country__share"]), abs=1e-15) for r in both)
    indexer = fit_indexer(rows, ["currency", "country"])
    plan = category_shares(rows, indexer).transform(indexer.transform(rows))._jdf.queryExecution().optimizedPlan()
    assert "CASE WHEN" not in plan.toString()


def test_unseen_and_null_categories_score(spark, boosted):
    new = spark.createDataFrame(
        [("ZZZ", "Nowhere", 0.5, 0.0, 0.0), (None, None, -0.5, 0.0, 0.0)],
        "currency string, country string, signal double, noise double, other double",
    )
    out = score(boosted, new).collect()
    assert [r["prediction"] for r in out] == [1, 0]


def test_per_country_scoring_without_label_or_rows(spark, boosted, rows):
    no_label = rows.drop("target", "split")
    out = score_per_country(boosted, no_label)
    assert out.columns == no_label.columns + ["prediction", "probability"]
    assert out.count() == rows.count()
    empty = score_per_country(boosted, no_label.where(F.lit(False)))
    assert empty.count() == 0 and empty.columns == out.columns


def test_keys_reach_the_trees_as_target_encoding(spark, rows):
    model = fit_direction_model(rows.where("split = 'train'"), FEATURES, BOOSTED, max_iter=4)
    new = spark.createDataFrame(
        [("C1", "Nowhere", 0.5, 0.0, 0.0), ("C1", None, -0.5, 0.0, 0.0)],
        "currency string, country string, signal double, noise double, other double",
    )
    assert [r["prediction"] for r in score(model, new).collect()] == [1, 0]
    out = score(model, rows.where("split = 'test'"), ["target"]).collect()
    acc = sum(r["prediction"] == r["target"] for r in out) / len(out)
    assert acc > 0.9
    last = curve.train_eval_curve(spark, model, rows).where("round = 4").first()
    assert last["eval_accuracy"] == pytest.approx(acc)


def test_forest_type(rows):
    forest = fit_direction_model(rows.where("split = 'train'"), FEATURES, FOREST, forest=ForestParams(num_trees=10))
    out = score(forest, rows.where("split = 'test'"), ["target"]).collect()
    assert sum(r["prediction"] == r["target"] for r in out) / len(out) > 0.8


def test_curve_matches_shorter_fits(spark, rows, boosted):
    c = {r["round"]: r for r in curve.train_eval_curve(spark, boosted, rows).collect()}
    assert sorted(c) == list(range(1, 7))
    for r in (3, 6):
        short = fit_direction_model(rows.where("split = 'train'"), FEATURES, BOOSTED, max_iter=r)
        for part, column in (("train", "train_accuracy"), ("test", "eval_accuracy")):
            got = score(short, rows.where(f"split = '{part}'"), ["target"]).collect()
            acc = sum(x["prediction"] == x["target"] for x in got) / len(got)
            assert c[r][column] == pytest.approx(acc)


@pytest.mark.parametrize(
    "curve_values,patience,cap,expected",
    [
        ([0.5, 0.6, 0.6, 0.55, 0.6], 3, 100, (2, 0.6, 5, True)),
        ([0.5, 0.6, 0.7], 3, 100, (3, 0.7, 3, False)),
        ([0.5, 0.6, 0.7, 0.8], 3, 4, (4, 0.8, 4, True)),
        ([0.7, 0.6, 0.6], 2, 100, (1, 0.7, 3, True)),
    ],
)
def test_stopping_rule(curve_values, patience, cap, expected):
    p = curve.stopping_point(curve_values, patience, cap)
    assert (p.best_iteration, p.best_eval_accuracy, p.rounds_run, p.stopped) == expected


def test_forest_learns_from_many_countries(spark):
    # Made up for the test: 60 countries of unequal size, each always up or always down.
    data = [(f"C{i % 5}", f"Land {i}", 0.0, i % 2) for i in range(60) for _ in range(20 + 3 * i)]
    rows = spark.createDataFrame(data, "currency string, country string, noise double, target int")
    forest = fit_direction_model(rows, ["currency", "country", "noise"], FOREST, forest=ForestParams(num_trees=20))
    right = score(forest, rows, ["target"]).where("prediction = target").count()
    assert right > 0.98 * len(data)


def test_early_stopped_model_is_a_prefix_of_the_evaluated_one(spark, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 150)
    monkeypatch.setattr(boosting, "BLOCK_ROUNDS", 4)
    rng = random.Random(8)
    data = []
    for i in range(900):
        x, y = rng.gauss(0, 1), rng.gauss(0, 1)
        data.append(("C", f"L{i % 7}", x, y, int(x + y + rng.gauss(0, 1) > 0), "train" if i % 3 else "test"))
    rows = spark.createDataFrame(data, "currency string, country string, x double, y double, target int, split string")
    features = ["currency", "country", "x", "y"]
    train = rows.where("split = 'train'")
    whole = fit_direction_model(train, features, BOOSTED, max_iter=18)
    kept = first_rounds(whole, 7)
    trees = [tree.toDebugString.split("\n", 1)[1] for tree in whole.classifier.trees]
    assert [tree.toDebugString.split("\n", 1)[1] for tree in kept.classifier.trees] == trees[:7]
    shorter = fit_direction_model(train, features, BOOSTED, max_iter=7)
    assert [tree.toDebugString.split("\n", 1)[1] for tree in shorter.classifier.trees] == trees[:7]
    seventh = curve.train_eval_curve(spark, whole, rows).where("round = 7").first()["eval_accuracy"]
    test = rows.where("split = 'test'")
    assert score(kept, test, ["target"]).where("prediction = target").count() / test.count() == pytest.approx(seventh)
