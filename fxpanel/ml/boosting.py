"""Gradient-boosted trees for log loss, grown on one bounded block of rows at a time.

MLlib's own boosting starts a dozen small stages per round, so hundreds of
rounds take minutes on any amount of data.  Here the rows are spread over
blocks by hash.  Each job grows the next rounds on another block, starting from
the margins that the trees so far give its rows, so fitting takes the same time
and memory however large the table is.  All nodes of a level share one split,
which keeps the trees balanced.  Gradients are summed as whole numbers, so the
order of rows does not matter.

The result is written in the format of MLlib's boosted classifier and loaded
as one, so saving and importances are MLlib's.  Scoring uses that all nodes of a
level share one split: a tree then takes a few comparisons over a whole batch of
rows, where MLlib walks through every tree for every row."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxpanel.session import materialize, new_run_folder, ship_package
from fxpanel.spec import BoostingParams

#: Most rows of a block, on average.
BLOCK_ROWS = 100_000

#: Rounds that a block adds before the next one follows.
BLOCK_ROUNDS = 50

#: Most blocks that are used, whatever the number of rounds: a longer fit begins
#: with the trees of a shorter one.  Of a table beyond 2.4 million rows they are
#: a sample chosen by hash.
MOST_BLOCKS = 24

#: Rows, chosen by hash, whose quantiles are the possible split points.
BORDER_ROWS = 10_000

#: Bins per feature.
BINS = 32

#: Gradients are rounded to this fraction of one before they are summed.
GRADIENT_SCALE = float(1 << 24)

#: Marks classifiers whose trees have one split per level.
LEVEL_SPLITS = "boosted_trees"

_TREE = "features array<int>, bins array<int>, gains array<double>, values array<double>"
_NODE = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>,"
    " rawCount bigint, gain double, leftChild int, rightChild int,"
    " split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)


@dataclass(frozen=True)
class Tree:
    """Level d sends a row right when its bin of ``features[d]`` exceeds
    ``bins[d]``.  ``gains`` are those of the inner nodes, level by level;
    ``values`` those of the leaves from left to right."""

    features: list[int]
    bins: list[int]
    gains: list[float]
    values: list[float]

    def leaves(self, binned: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(binned), np.int64)
        for feature, border in zip(self.features, self.bins):
            leaf = 2 * leaf + (binned[:, feature] > border)
        return leaf


def _pairs(binned: np.ndarray) -> np.ndarray:
    """One row for every two features, which holds their joint bin.  A last single
    feature is paired with nothing."""
    columns = binned.T.astype(np.int16)
    pairs = columns[::2] * np.int16(BINS)
    pairs[: len(columns) // 2] += columns[1::2]
    return pairs


def _sums(pairs: np.ndarray, features: int, leaf: np.ndarray, slopes: np.ndarray, leaves: int) -> np.ndarray:
    """Slopes summed by leaf, feature and bin.  Counting two features at once halves
    the passes over the rows; whole numbers add up to the same sums in any order."""
    place, cells = leaf * BINS**2, np.empty(len(leaf), np.int64)
    sums = np.empty((2, leaves, 2 * len(pairs), BINS))
    for number, pair in enumerate(pairs):
        np.add(place, pair, out=cells)
        for total, slope in zip(sums, slopes):
            joint = np.bincount(cells, slope, leaves * BINS**2).reshape(leaves, BINS, BINS)
            joint.sum(axis=2, out=total[:, 2 * number])
            joint.sum(axis=1, out=total[:, 2 * number + 1])
    return sums[:, :, :features]


def grow_tree(binned: np.ndarray, slopes: np.ndarray, params: BoostingParams) -> Tree:
    """One tree on the (gradient, curvature) ``slopes`` of the rows.  Of two leaves
    that come from one node only the smaller is summed; the other is the rest."""
    leaf = np.zeros(len(binned), np.int64)
    features, bins, gains = [], [], []

    def strength(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2_leaf_reg)

    nodes = slopes.sum(axis=1, keepdims=True) / GRADIENT_SCALE
    pairs, width = _pairs(binned), binned.shape[1]
    counted = _sums(pairs, width, leaf, slopes, 1)
    for depth in range(params.max_depth):
        if depth:
            smaller = np.bincount(leaf, minlength=1 << depth).reshape(-1, 2).argmin(axis=1)
            in_smaller = np.arange(1 << depth) % 2 == np.repeat(smaller, 2)
            rows = np.flatnonzero(in_smaller[leaf])
            few = _sums(np.take(pairs, rows, axis=1), width, leaf[rows] // 2, slopes[:, rows], len(smaller))
            is_left = (smaller == 0)[:, None, None]
            pair = np.where(is_left, few, counted - few), np.where(is_left, counted - few, few)
            counted = np.stack(pair, axis=2).reshape(2, 1 << depth, -1, BINS)
        left = counted.cumsum(axis=3)[..., :-1] / GRADIENT_SCALE
        whole = nodes[:, :, None, None]
        gain = strength(left) + strength(whole - left) - strength(whole)
        feature, border = divmod(int(gain.sum(axis=0).argmax()), BINS - 1)
        if gain[:, feature, border].sum() <= 1e-9:
            break
        features.append(feature)
        bins.append(border)
        gains.extend(gain[:, feature, border].tolist())
        chosen = left[:, :, feature, border]
        nodes = np.stack([chosen, nodes - chosen], axis=2).reshape(2, -1)
        leaf = 2 * leaf + (binned[:, feature] > border)
    return Tree(features, bins, gains, (nodes[0] / (nodes[1] + params.l2_leaf_reg)).tolist())


def _grower(borders: list[np.ndarray], trees: list[Tree], rounds: int, params: BoostingParams):
    """The task that adds ``rounds`` trees to ``trees``."""

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        binned, up, weight = [], [], []
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy().reshape(-1, len(borders))
            binned.append(np.stack([np.searchsorted(b, rows[:, i]) for i, b in enumerate(borders)], axis=1))
            up.append(batch.column(1).to_numpy())
            weight.append(batch.column(2).to_numpy())
        # Each feature's bins lie side by side, as they are read feature by feature.
        binned = np.asfortranarray(np.concatenate(binned), np.uint8)
        up, weight = np.concatenate(up), np.concatenate(weight)
        margin = np.zeros(len(up))
        for tree in trees:
            margin += params.step_size * np.array(tree.values)[tree.leaves(binned)]
        grown = []
        for _ in range(rounds):
            chance = 1 / (1 + np.exp(-margin))
            slopes = np.rint(np.stack([up - chance, chance * (1 - chance)]) * GRADIENT_SCALE) * weight
            tree = grow_tree(binned, slopes, params)
            margin += params.step_size * np.array(tree.values)[tree.leaves(binned)]
            grown.append(vars(tree))
        yield pa.RecordBatch.from_pylist(grown, schema=pa.schema([
            ("features", pa.list_(pa.int32())), ("bins", pa.list_(pa.int32())),
            ("gains", pa.list_(pa.float64())), ("values", pa.list_(pa.float64())),
        ]))

    return grow


def _borders(rows: DataFrame) -> list[np.ndarray]:
    """Up to ``BINS - 1`` increasing split points per feature: observed values
    at even ranks.  A row lies left of a split when its value is not above it."""
    chosen = rows.orderBy(F.xxhash64("features", "label")).limit(BORDER_ROWS).select("features").toPandas()
    values = np.stack(chosen["features"].to_numpy())
    ranks = np.linspace(0, 1, BINS + 1)[1:-1]
    return [np.unique(np.quantile(column, ranks, method="inverted_cdf")) for column in values.T]


def _nodes(number: int, tree: Tree, borders: list[np.ndarray]) -> Iterator[tuple]:
    """A tree as MLlib's node rows, numbered in pre-order.  MLlib doubles the
    margin before it becomes a probability, so leaf values are halved."""
    depth = len(tree.features)

    def below(node: int, level: int, place: int) -> Iterator[tuple]:
        if level == depth:
            value = tree.values[place] / 2
            yield number, (node, value, 0.0, [1.0, value, value**2], 1, -1.0, -1, -1, (-1, [], -1))
            return
        right = node + (1 << (depth - level))
        feature = tree.features[level]
        points = borders[feature]
        split = (feature, [float(points[min(tree.bins[level], len(points) - 1)])], -1)
        gain = tree.gains[(1 << level) - 1 + place]
        yield number, (node, 0.0, 0.0, [1.0, 0.0, 0.0], 1, gain, node + 1, right, split)
        yield from below(node + 1, level + 1, 2 * place)
        yield from below(right, level + 1, 2 * place + 1)

    return below(0, 0, 0)


def _as_classifier(
    rows: DataFrame, trees: list[Tree], borders: list[np.ndarray], params: BoostingParams
) -> GBTClassificationModel:
    spark = rows.sparkSession
    folder = new_run_folder(spark, "boosted-trees")
    shared = {"timestamp": 0, "sparkVersion": spark.version, "defaultParamMap": {}}
    columns = {"featuresCol": "features", "impurity": "variance", "maxDepth": params.max_depth, "seed": params.seed}
    of_tree = {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel", "uid": "tree", "paramMap": columns, **shared
    }
    of_model = {
        "class": "org.apache.spark.ml.classification.GBTClassificationModel", "uid": LEVEL_SPLITS,
        "paramMap": {**columns, "maxIter": len(trees), "stepSize": params.step_size},
        "numFeatures": len(borders), "numTrees": len(trees), **shared,
    }
    nodes = [node for number, tree in enumerate(trees) for node in _nodes(number, tree, borders)]
    spark.createDataFrame([(json.dumps(of_model),)], "value string").coalesce(1).write.text(f"{folder}/metadata")
    spark.createDataFrame(
        [(number, json.dumps(of_tree), params.step_size) for number in range(len(trees))], "_1 int, _2 string, _3 double"
    ).coalesce(1).write.parquet(f"{folder}/treesMetadata")
    # Checking 100,000 nodes against the schema takes longer than writing them.
    spark.createDataFrame(nodes, _NODE, verifySchema=False).coalesce(1).write.parquet(f"{folder}/data")
    return GBTClassificationModel.load(folder)


@dataclass(frozen=True)
class LevelTree:
    """A fitted tree: level d sends a row right when the value of ``features[d]``
    exceeds ``points[d]``.  ``values``: what each leaf adds to the margin."""

    features: list[int]
    points: list[float]
    values: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(rows), np.int64)
        for feature, point in zip(self.features, self.points):
            leaf += leaf
            leaf += rows[:, feature] > point
        return self.values[leaf]


def level_trees(classifier: GBTClassificationModel) -> list[LevelTree]:
    """The trees of a classifier that :func:`fit_boosted_trees` made."""
    if classifier.uid != LEVEL_SPLITS:
        raise ValueError(f"{classifier.uid} may have several splits per level")
    spark = SparkSession.active()
    folder = new_run_folder(spark, "boosted-trees")
    classifier.write().overwrite().save(folder)
    node, split = F.col("nodeData"), F.col("nodeData.split")
    nodes = spark.read.parquet(f"{folder}/data").select(
        "treeID", node["id"].alias("id"), (node["leftChild"] < 0).alias("leaf"), node["prediction"].alias("value"),
        split["featureIndex"].alias("feature"), F.get(split["leftCategoriesOrThreshold"], F.lit(0)).alias("point"),
    ).toPandas().sort_values(["treeID", "id"])
    trees = []
    for (_, tree), weight in zip(nodes.groupby("treeID"), classifier.treeWeights):
        # Nodes are numbered in pre-order, so the first ones lead to the leftmost leaf.
        leaves = tree[tree["leaf"]]
        levels = tree.iloc[: len(leaves).bit_length() - 1]
        trees.append(LevelTree(levels["feature"].tolist(), levels["point"].tolist(), leaves["value"].to_numpy() * weight))
    return trees


def row_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Lists of ``width`` numbers as a matrix whose columns lie side by side."""
    return np.asfortranarray(vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width))


def chance_of_one(classifier: GBTClassificationModel, features: Column) -> Column:
    """The probability of label 1 that the classifier gives to a feature vector."""
    trees, width = level_trees(classifier), classifier.numFeatures
    ship_package(SparkSession.active())

    @F.arrow_udf("double")
    def chance(vectors: pa.Array) -> pa.Array:
        rows = row_matrix(vectors, width)
        margin = np.zeros(len(rows))
        for tree in trees:
            margin += tree.margins(rows)
        with np.errstate(over="ignore"):
            return pa.array(1 - 1 / (1 + np.exp(2 * margin)))

    return chance(vector_to_array(features))


def first_trees(classifier: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The classifier of the first ``rounds`` trees, taken from the saved one."""
    spark = SparkSession.active()
    whole, cut = new_run_folder(spark, "boosted-trees"), new_run_folder(spark, "boosted-trees")
    classifier.write().overwrite().save(whole)
    of_model = json.loads(spark.read.text(f"{whole}/metadata").first()["value"])
    of_model["numTrees"] = rounds
    of_model["paramMap"]["maxIter"] = rounds
    spark.createDataFrame([(json.dumps(of_model),)], "value string").coalesce(1).write.text(f"{cut}/metadata")
    for name, tree in (("treesMetadata", "_1"), ("data", "treeID")):
        rows = spark.read.parquet(f"{whole}/{name}")
        rows.where(F.col(tree if tree in rows.columns else rows.columns[0]) < rounds).write.parquet(f"{cut}/{name}")
    return GBTClassificationModel.load(cut)


def fit_boosted_trees(vectors: DataFrame, params: BoostingParams, rounds: int) -> GBTClassificationModel:
    """Boosted trees on ``vectors`` (features: vector, _label: 0 or 1).  The
    same rows give the same trees, of which fewer rounds are the first ones.  No
    rows are an error."""
    spark = vectors.sparkSession
    count = vectors.count()
    if not count:
        raise ValueError("no training rows")
    blocks = math.ceil(count / BLOCK_ROWS)
    rows = vectors.select(vector_to_array("features").alias("features"), F.col("_label").alias("label"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("features", "label"), F.lit(blocks))).where(F.col("block") < MOST_BLOCKS)
    # Repeated rows become one weighted row, so no block grows with its copies.
    rows = materialize(rows.groupBy("block", "features", "label").agg(F.count("*").alias("weight")), "training-blocks")
    borders = _borders(rows)
    ship_package(spark)
    blocks = sorted(row["block"] for row in rows.select("block").distinct().collect())
    trees: list[Tree] = []
    while len(trees) < rounds:
        task = _grower(borders, trees, min(BLOCK_ROUNDS, rounds - len(trees)), params)
        chosen = rows.where(F.col("block") == blocks[len(trees) // BLOCK_ROUNDS % len(blocks)])
        grown = chosen.select("features", "label", "weight").repartition(1).mapInArrow(task, _TREE)
        trees += [Tree(*row) for row in grown.collect()]
    return _as_classifier(rows, trees, borders, params)
