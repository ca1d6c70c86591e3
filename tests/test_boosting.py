"""Boosted trees against a plain search for the best split, and their
independence from the order, the copies and the blocks of rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from fxpanel.ml import boosting
from fxpanel.spec import BoostingParams


def table(spark, rows):
    frame = spark.createDataFrame(rows, "x array<double>, _label double")
    return frame.select(array_to_vector("x").alias("features"), "_label")


@pytest.fixture(scope="module")
def rows():
    # Made up for the test: up when the first value exceeds the second.
    rng = np.random.default_rng(3)
    return [([float(a), float(b), 1.0], float(a > b)) for a, b in rng.normal(size=(400, 2)).round(2)]


def probabilities(model, frame):
    chance = F.col("probability").cast("string")
    return [r[0] for r in model.transform(frame).select(chance).orderBy(F.col("features").cast("string")).collect()]


def test_first_split_has_the_highest_gain():
    rng = np.random.default_rng(5)
    binned = rng.integers(0, boosting.BINS, (300, 4))
    slopes = np.rint(np.stack([rng.normal(size=300), rng.uniform(0.1, 0.25, 300)]) * boosting.GRADIENT_SCALE)
    tree = boosting.grow_tree(binned, slopes, BoostingParams(max_depth=1))
    g, h = slopes / boosting.GRADIENT_SCALE

    def gain(feature, border):
        right = binned[:, feature] > border
        return sum(g[side].sum() ** 2 / (h[side].sum() + 1) for side in (right, ~right))

    best = max(gain(f, b) for f in range(4) for b in range(boosting.BINS - 1))
    assert gain(tree.features[0], tree.bins[0]) == pytest.approx(best)
    right = binned[:, tree.features[0]] > tree.bins[0]
    assert tree.values == pytest.approx([g[s].sum() / (h[s].sum() + 1) for s in (~right, right)])


def test_deeper_levels_have_the_highest_gain():
    rng = np.random.default_rng(6)
    binned = np.asfortranarray(rng.integers(0, boosting.BINS, (500, 3)), np.uint8)
    slopes = np.rint(np.stack([rng.normal(size=500), rng.uniform(0.1, 0.25, 500)]) * boosting.GRADIENT_SCALE)
    tree = boosting.grow_tree(binned, slopes, BoostingParams(max_depth=4))
    g, h = slopes / boosting.GRADIENT_SCALE
    leaf = np.zeros(500, int)
    for feature, border in zip(tree.features, tree.bins):

        def strength(f, b, leaf=leaf):
            cells = 2 * leaf + (binned[:, f] > b)
            return (np.bincount(cells, g) ** 2 / (np.bincount(cells, h) + 1)).sum()

        best = max(strength(f, b) for f in range(3) for b in range(boosting.BINS - 1))
        assert strength(feature, border) == pytest.approx(best)
        leaf = 2 * leaf + (binned[:, feature] > border)
    assert tree.values == pytest.approx(list(np.bincount(leaf, g, 16) / (np.bincount(leaf, h, 16) + 1)))


def test_order_of_rows_does_not_matter(spark, rows):
    one = boosting.fit_boosted_trees(table(spark, rows), BoostingParams(), 5)
    other = boosting.fit_boosted_trees(table(spark, rows[::-1]).repartition(5), BoostingParams(), 5)
    assert probabilities(one, table(spark, rows)) == probabilities(other, table(spark, rows))


def test_several_blocks_with_a_hot_row(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "BLOCK_ROWS", 100)
    monkeypatch.setattr(boosting, "BLOCK_ROUNDS", 5)
    many = table(spark, rows + rows[:1] * 200)
    model = boosting.fit_boosted_trees(many, BoostingParams(), 33)
    assert len(model.trees) == 33
    scored = model.transform(table(spark, rows))
    assert scored.where("prediction = _label").count() > 0.85 * len(rows)


def test_one_label_and_no_rows(spark, rows):
    same = table(spark, [(x, 1.0) for x, _ in rows[:50]])
    assert boosting.fit_boosted_trees(same, BoostingParams(), 3).transform(same).where("prediction = 1").count() == 50
    with pytest.raises(ValueError):
        boosting.fit_boosted_trees(same.limit(0), BoostingParams(), 3)


def test_two_features_are_summed_at_once():
    rng = np.random.default_rng(7)
    binned, leaf = rng.integers(0, boosting.BINS, (200, 5)), rng.integers(0, 4, 200)
    slopes = np.rint(rng.normal(size=(2, 200)) * boosting.GRADIENT_SCALE)
    pairs = boosting._pairs(binned)
    assert len(pairs) == 3
    plain = np.zeros((2, 4, 5, boosting.BINS))
    for total, slope in zip(plain, slopes):
        for feature in range(5):
            np.add.at(total, (leaf, feature, binned[:, feature]), slope)
    assert (boosting._sums(pairs, 5, leaf, slopes, 4) == plain).all()
