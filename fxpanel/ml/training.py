"""Direction classifiers on MLlib.

A model is a ``PipelineModel`` of three stages: a ``StringIndexerModel`` for
the categorical series keys (values unseen in training, and null, share the
extra index k), a ``VectorAssembler`` of the model inputs in their stored
order, and a tree-ensemble classifier.  Forests are fitted by MLlib, boosted
trees by ``fxpanel.ml.boosting``.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxpanel.functions.columns import threshold_prediction
from fxpanel.ml.boosting import LEVEL_SPLITS, chance_of_one, first_trees, fit_boosted_trees
from fxpanel.session import ensure_checkpointing, materialize
from fxpanel.spec import CATEGORICAL, TARGET, BoostingParams, ForestParams

BOOSTED = "boosted_trees"
FOREST = "random_forest"

# Key columns reach the trees as a smoothed target encoding: the share of up
# moves for that value, pulled towards the overall share.  The number of bins,
# and with it every tree-level aggregation, stays the same however many
# countries the panel holds.  Unseen values and null get the overall share.
TARGET_SMOOTHING = 20.0

# Training rows per partition.  Tree learning runs one small aggregation per
# tree level, so small data stays in one task; from there on the tasks grow in
# number and not in length, and all cores take part.
ROWS_PER_PARTITION = 100_000

# Forests that are fitted at the same time.
FITS_AT_ONCE = 4


@dataclass
class DirectionModel:
    """A fitted pipeline together with what scoring needs to reproduce the
    training inputs: the feature names in order and the volatility threshold
    used to select training rows."""

    pipeline: PipelineModel
    features: list[str]
    model_type: str
    threshold: float | None = None
    params: dict = field(default_factory=dict)

    @property
    def classifier(self):
        return self.pipeline.stages[-1]

    @property
    def indexer(self) -> StringIndexerModel:
        return self.pipeline.stages[0]


def index_column(name: str) -> str:
    return f"{name}__index"


def finite_column(name: str) -> str:
    return f"{name}__finite"


def share_column(name: str) -> str:
    return f"{name}__share"


def assembled_inputs(features: list[str], categorical=CATEGORICAL) -> list[str]:
    return [share_column(c) if c in categorical else finite_column(c) for c in features]


def category_shares(rows: DataFrame, indexer: StringIndexerModel, label: str = "_label") -> SQLTransformer:
    """The smoothed target encoding of the indexed columns, as MLlib's ``TargetEncoder``
    defines it.  Each row looks its share up by its index.  That encoder compares
    every row with one category after another, which panels of thousands of
    countries do not allow, and marks its output as a category, so trees would read a
    share of 0.53 as category 0."""
    columns = F.array(*(F.col(c) for c in indexer.getOutputCols()))
    counts = (
        indexer.transform(rows).select(label, F.posexplode(columns).alias("column", "index"))
        .groupBy("column", "index").agg(F.count("*").alias("n"), F.sum(label).alias("up"))
    ).collect()
    exprs = []
    for position, (name, labels) in enumerate(zip(indexer.getInputCols(), indexer.labelsArray)):
        own = [row for row in counts if row["column"] == position]
        overall = sum(row["up"] for row in own) / max(1, sum(row["n"] for row in own))
        shares = [overall] * (len(labels) + 1)  # the last is that of unseen values and null
        for row in own:
            weight = row["n"] / (row["n"] + TARGET_SMOOTHING)
            shares[int(row["index"])] = weight * (row["up"] / row["n"]) + (1 - weight) * overall
        values = ",".join(map(repr, shares))
        exprs.append(f"CAST(split('{values}', ',') AS ARRAY<DOUBLE>)[CAST(`{index_column(name)}` AS INT)] AS `{share_column(name)}`")
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def finite_inputs(features: list[str], categorical=CATEGORICAL) -> SQLTransformer:
    """Tree learners reject infinite inputs.  Replacing +/-infinity by the
    largest finite doubles keeps every value's order, so any split found on
    the finite values separates the rows exactly as it would on the raw ones."""
    numeric = [c for c in features if c not in categorical]
    big = "1.7976931348623157E308"
    exprs = [
        f"CASE WHEN `{c}` = double('Infinity') THEN {big} "
        f"WHEN `{c}` = double('-Infinity') THEN -{big} ELSE CAST(`{c}` AS DOUBLE) END AS `{finite_column(c)}`"
        for c in numeric
    ]
    return SQLTransformer(statement="SELECT *, " + ", ".join(exprs) + " FROM __THIS__")


def fit_indexer(train: DataFrame, features: list[str], categorical=CATEGORICAL) -> StringIndexerModel:
    """Category codes from the training rows; unseen values and null map to
    the extra index k of their column."""
    cats = [c for c in categorical if c in features]
    return StringIndexer(
        inputCols=cats,
        outputCols=[index_column(c) for c in cats],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    ).fit(train)


def forest_classifier(params: ForestParams) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features",
        labelCol="_label",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        featureSubsetStrategy=params.feature_subset_strategy,
        minInstancesPerNode=params.min_instances_per_node,
        seed=params.seed,
        cacheNodeIds=True,
        checkpointInterval=10,
    )


def fit_inputs(train: DataFrame, features: list[str], label: str = TARGET) -> tuple[PipelineModel, DataFrame]:
    """The stages that turn rows into input vectors, fitted on the training rows,
    and those rows' vectors with their label.  The vectors are written to the shared
    checkpoint folder: learners read them many times, and none repeats the
    feature steps."""
    ensure_checkpointing(train.sparkSession)
    indexer = fit_indexer(train, features)
    rows = train.select(*features, F.col(label).cast("double").alias("_label"))
    stages = [indexer, finite_inputs(features)]
    if indexer.getInputCols():
        stages.append(category_shares(rows, indexer))
    stages.append(VectorAssembler(inputCols=assembled_inputs(features), outputCol="features", handleInvalid="error"))
    inputs = PipelineModel(stages=stages)
    return inputs, materialize(inputs.transform(rows).select("features", "_label"), "training-vectors")


def fit_forests(
    train: DataFrame, features: list[str], settings: list[ForestParams], threshold: float | None = None, label: str = TARGET
) -> list[DirectionModel]:
    """One random forest for each of ``settings``, on the same input vectors.  The
    forests are fitted side by side, so that small ones fill the cluster together."""
    inputs, vectors = fit_inputs(train, features, label)
    # Both classes exist, even where the training rows hold only one.
    classes = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    vectors = vectors.select("features", F.col("_label").alias("_label", metadata=classes))
    vectors = vectors.coalesce(max(1, math.ceil(vectors.count() / ROWS_PER_PARTITION)))
    in_session = inheritable_thread_target(train.sparkSession)
    with ThreadPoolExecutor(min(FITS_AT_ONCE, len(settings))) as pool:
        fitted = [pool.submit(in_session(forest_classifier(forest).fit), vectors) for forest in settings]
        return [
            DirectionModel(PipelineModel(stages=[*inputs.stages, one.result()]), list(features), FOREST, threshold, asdict(forest))
            for one, forest in zip(fitted, settings)
        ]


def fit_direction_model(
    train: DataFrame,
    features: list[str],
    model_type: str = BOOSTED,
    boosting: BoostingParams = BoostingParams(),
    forest: ForestParams = ForestParams(),
    threshold: float | None = None,
    max_iter: int | None = None,
    label: str = TARGET,
) -> DirectionModel:
    """Fit one binary direction classifier on the training rows."""
    if model_type == FOREST:
        return fit_forests(train, features, [forest], threshold, label)[0]
    if model_type != BOOSTED:
        raise ValueError(f"unknown model type {model_type!r}")
    rounds = boosting.max_iter if max_iter is None else int(max_iter)
    inputs, vectors = fit_inputs(train, features, label)
    classifier = fit_boosted_trees(vectors, boosting, rounds)
    params = {**asdict(boosting), "max_iter": rounds}
    return DirectionModel(PipelineModel(stages=[*inputs.stages, classifier]), list(features), model_type, threshold, params)


def score(model: DirectionModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Append ``probability`` (chance of an up move) and ``prediction``
    (1 exactly when probability > 0.5).  Only the stored feature names feed
    the model; the other columns pass through untouched."""
    keep = list(df.columns) if keep is None else keep
    if model.classifier.uid == LEVEL_SPLITS:
        out = PipelineModel(model.pipeline.stages[:-1]).transform(df)
        prob = chance_of_one(model.classifier, F.col("features"))
    else:
        out = model.pipeline.transform(df)
        prob = vector_to_array(F.col(model.classifier.getProbabilityCol()))[1]
    return out.select(*[F.col(c) for c in keep], prob.alias("probability")).withColumn(
        "prediction", threshold_prediction("probability")
    )


def first_rounds(model: DirectionModel, rounds: int) -> DirectionModel:
    """The boosted model of the first ``rounds`` trees, cut from the fitted one."""
    classifier = first_trees(model.classifier, rounds)
    pipeline = PipelineModel(stages=[*model.pipeline.stages[:-1], classifier])
    return replace(model, pipeline=pipeline, params={**model.params, "max_iter": rounds})


def feature_importance(model: DirectionModel, spark) -> DataFrame:
    """``(feature, importance, rank)``: importances scaled to sum to 100,
    rank 1 for the largest, ties by name.  Inputs never used get 0.  The
    table has one row per model input, so it is built from the model."""
    imp = [float(v) for v in model.classifier.featureImportances.toArray()]
    total = sum(imp)
    if total > 0:
        scaled = [100.0 * v / total for v in imp]
    else:
        scaled = [100.0 / len(imp)] * len(imp)
    df = spark.createDataFrame(list(zip(model.features, scaled)), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))
