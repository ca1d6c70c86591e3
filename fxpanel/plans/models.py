"""Training, scoring and model reports.

The pipeline preset trains on the globally split feature table; the research
preset trains with early stopping on the per-series split.  A trained model
is saved in the cluster's model folder keyed by its training rows and
settings, so every job that needs "the model trained on this panel" loads
the one the training job saved instead of fitting again.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from fxpanel.functions.columns import is_confident
from fxpanel.ml import curve
from fxpanel.ml.store import cached_fit, load_model, save_model
from fxpanel.ml.training import (
    BOOSTED,
    FOREST,
    DirectionModel,
    feature_importance,
    first_rounds,
    fit_direction_model,
    fit_indexer,
    score,
)
from fxpanel.operators import evaluation
from fxpanel.operators.evaluation import accuracy_summary
from fxpanel.operators.history import country_counts
from fxpanel.operators.splitting import research_split_order, split_per_series
from fxpanel.operators.features import feature_names_except
from fxpanel.plans.features import batch_features, min_history_filter, persisted_pipeline_split, research_split
from fxpanel.plans.panel import raw_batch
from fxpanel.session import new_run_folder
from fxpanel.sources import tables
from fxpanel.sources.sinks import write_metrics_json
from fxpanel.spec import CATEGORICAL, RESEARCH_FEATURES, BoostingParams, EarlyStopping, ForestParams

SCORED_COLUMNS = ["currency", "country", "date", "target", "probability", "prediction"]
MODEL_NAME = "fx_direction"


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test")


def fit_cached(
    spark: SparkSession,
    train: DataFrame,
    features: list[str],
    model_type: str,
    threshold: float | None,
    boosting: BoostingParams = BoostingParams(),
    forest: ForestParams = ForestParams(),
    max_iter: int | None = None,
) -> DirectionModel:
    settings = {
        "features": features,
        "model_type": model_type,
        "boosting": asdict(boosting),
        "forest": asdict(forest),
        "max_iter": max_iter,
        "threshold": threshold,
    }
    return cached_fit(
        spark,
        train.select(*features, "target"),
        settings,
        lambda: fit_direction_model(train, features, model_type, boosting, forest, threshold, max_iter),
    )


def model_inputs(split: DataFrame) -> list[str]:
    """The series keys and every numeric feature column."""
    numeric = {f.name for f in split.schema.fields if isinstance(f.dataType, NumericType)}
    return [c for c in feature_names_except(split) if c in CATEGORICAL or c in numeric]


def pipeline_model(spark: SparkSession, data_dir: str, model_type: str = BOOSTED) -> tuple[DirectionModel, DataFrame]:
    """The pipeline preset's model of the given type and the split it was
    trained on."""
    split, threshold = persisted_pipeline_split(spark, data_dir)
    model = fit_cached(spark, train_rows(split), model_inputs(split), model_type, threshold)
    return model, split


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted direction classifier (800 rounds, depth 6, rate 0.05) fitted
    on the global train rows; every test row scored."""
    model, split = pipeline_model(spark, data_dir, BOOSTED)
    return score(model, test_rows(split), ["currency", "country", "date", "target"]).select(*SCORED_COLUMNS)


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, depth 6, sqrt features) on the same split."""
    model, split = pipeline_model(spark, data_dir, FOREST)
    return score(model, test_rows(split), ["currency", "country", "date", "target"]).select(*SCORED_COLUMNS)


def predict_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the global split scored by the boosted model."""
    model, split = pipeline_model(spark, data_dir, BOOSTED)
    return score(model, split, ["currency", "country", "date", "split", "target"]).select(*SCORED_COLUMNS, "split")


def score_per_country(model: DirectionModel, df: DataFrame) -> DataFrame:
    """Score rows with a country using one shared model and append
    ``prediction`` and ``probability`` to all input columns.  The label, if
    present, is carried but never fed to the model.  One model serves every
    country, so this is a single distributed transform, not a loop."""
    rows = df.where(F.col("country").isNotNull())
    scored = score(model, rows, list(df.columns))
    return scored.select(*df.columns, "prediction", "probability")


def predict_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with prediction and probability appended."""
    model, split = pipeline_model(spark, data_dir, BOOSTED)
    return score_per_country(model, split.drop("split"))


def training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and evaluation accuracy after each boosting round."""
    model, split = pipeline_model(spark, data_dir, BOOSTED)
    return curve.train_eval_curve(spark, model, split)


def model_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both model types on the same global split: overall and confident
    accuracy on the test rows."""
    split, threshold = persisted_pipeline_split(spark, data_dir)
    features = model_inputs(split)
    frames = []
    for model_type in (BOOSTED, FOREST):
        model = fit_cached(spark, train_rows(split), features, model_type, threshold)
        scored = score(model, test_rows(split), ["target"]).withColumn("model_type", F.lit(model_type))
        frames.append(scored)
    both = frames[0].unionByName(frames[1])
    return accuracy_summary(both, ["model_type"]).select("model_type", "n", "accuracy", "confident_n", "confident_accuracy")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category codes of currency and country used by the models, fitted on
    the global train rows; unseen values share index k."""
    split, _ = persisted_pipeline_split(spark, data_dir)
    indexer = fit_indexer(train_rows(split), list(CATEGORICAL))
    rows = [
        (column, value, i)
        for column, labels in zip(indexer.getInputCols(), indexer.labelsArray)
        for i, value in enumerate(labels)
    ]
    return spark.createDataFrame(rows, "column string, value string, index int")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Currency and country values of the scoring batch never seen in the
    train rows, with their batch row counts (anti-join per column)."""
    split, threshold = persisted_pipeline_split(spark, data_dir)
    train = train_rows(split)
    batch = batch_features(tables.panel(spark, data_dir), raw_batch(spark, data_dir), threshold)
    frames = []
    for column in CATEGORICAL:
        counts = batch.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows")
        )
        seen = train.select(F.col(column).alias("value")).distinct()
        frames.append(counts.join(seen, "value", "left_anti").select(F.lit(column).alias("column"), "value", "n_rows"))
    return frames[0].unionByName(frames[1])


def model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the boosted model under a folder and name, reload it and score
    the test rows with both copies side by side."""
    model, split = pipeline_model(spark, data_dir, BOOSTED)
    folder = new_run_folder(spark, "models")
    save_model(spark, model, folder, MODEL_NAME)
    save_model(spark, model, folder, MODEL_NAME)
    loaded = load_model(spark, folder, MODEL_NAME)
    test = test_rows(split)
    keep = ["currency", "country", "date"] + [c for c in model.features if c not in ("currency", "country", "date")]
    before = score(model, test, keep)
    both = score(loaded, before.drop("prediction").withColumnRenamed("probability", "_p0"), ["currency", "country", "date", "_p0"])
    return both.select(
        "currency", "country", "date", F.col("_p0").alias("probability"), F.col("probability").alias("probability_loaded")
    )


def training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features, global split, boosted model, scored test rows; saves the
    model with its feature names and threshold, writes the predictions as
    Parquet and the accuracy as JSON, and returns the predictions."""
    model, split = pipeline_model(spark, data_dir, BOOSTED)
    folder = new_run_folder(spark, "training")
    save_model(spark, model, f"{folder}/models", MODEL_NAME)
    predictions = score(model, test_rows(split), ["currency", "country", "date", "target"]).select(*SCORED_COLUMNS)
    predictions.write.mode("overwrite").parquet(f"{folder}/predictions")
    written = spark.read.parquet(f"{folder}/predictions")
    metrics = written.agg(
        F.try_divide(F.count_if(F.col("prediction") == F.col("target")).cast("double"), F.count(F.lit(1)).cast("double")).alias(
            "accuracy"
        )
    )
    write_metrics_json(metrics, f"{folder}/metrics")
    return written


def inference_job(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score the new batch with the saved boosted model: batch features use
    the panel as lag history and the model's stored threshold; predictions
    are written as Parquet with their dates and returned.  With a
    ``model_path`` that model is loaded and no training table is built;
    otherwise the model trained on this panel is used."""
    model = load_model(spark, model_path) if model_path else pipeline_model(spark, data_dir, BOOSTED)[0]
    folder = new_run_folder(spark, "inference")
    batch = tables.batch(spark, data_dir)
    features = batch_features(tables.panel(spark, data_dir), batch, model.threshold)
    scored = score(model, features.where(F.col("country").isNotNull()), ["date", "currency", "country", "pct1", "pct7", "pct30"])
    out = scored.select("date", "currency", "country", "pct1", "pct7", "pct30", "probability", "prediction")
    out.write.mode("overwrite").parquet(f"{folder}/predictions")
    return spark.read.parquet(f"{folder}/predictions")


def research_training(
    spark: SparkSession, data_dir: str, stopping: EarlyStopping = EarlyStopping(), boosting: BoostingParams = BoostingParams()
):
    """Early-stopped research model on the per-series split.

    Fits grow geometrically (200, 400, 800, ... rounds, capped) until the
    patience rule decides on the evaluation curve.  The kept model is the first
    ``best_iteration`` trees of the fit that was evaluated."""
    return research_training_on(spark, research_split(spark, data_dir), stopping, boosting)


def research_training_on(
    spark: SparkSession, split: DataFrame, stopping: EarlyStopping = EarlyStopping(),
    boosting: BoostingParams = BoostingParams(),
):
    """Early-stopped research model on an already split research table."""
    folder = new_run_folder(spark, "research")
    split.write.mode("overwrite").parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    train = train_rows(split)
    features = list(RESEARCH_FEATURES)
    if train.limit(1).count() == 0 or test_rows(split).limit(1).count() == 0:
        return None, split, None
    rounds = min(200, stopping.max_rounds)
    while True:
        model = fit_cached(spark, train, features, BOOSTED, None, boosting, max_iter=rounds)
        curve_df = curve.train_eval_curve(spark, model, split).orderBy("round")
        evals = [r["eval_accuracy"] for r in curve_df.select("eval_accuracy").collect()]
        point = curve.stopping_point(evals, stopping.patience, stopping.max_rounds)
        if point.stopped or rounds >= stopping.max_rounds:
            break
        rounds = min(rounds * 2, stopping.max_rounds)
    return first_rounds(model, point.best_iteration), split, point


def train_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best round, its evaluation accuracy and the rounds run under the
    80-round patience rule (at most 1,200 rounds)."""
    _, _, point = research_training(spark, data_dir)
    schema = "best_iteration int, best_eval_accuracy double, rounds_run int"
    if point is None:
        return spark.createDataFrame([], schema)
    return spark.createDataFrame([(point.best_iteration, point.best_eval_accuracy, point.rounds_run)], schema)


def research_scores(spark: SparkSession, split: DataFrame) -> tuple[DirectionModel | None, DataFrame | None]:
    model, split, _ = research_training_on(spark, split)
    if model is None:
        return None, None
    scored = score(model, test_rows(split), ["currency", "country", "date", "target"])
    return model, scored.withColumn("confident", is_confident("probability"))


RESEARCH_SCHEMA = (
    "currency string, country string, date string, target int, probability double, prediction int, confident boolean"
)


def research_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The research preset end to end: long-history countries, per-series
    split, early-stopped boosting, test rows scored with a confidence flag;
    country counts, reports, importances and the model are written beside."""
    folder = new_run_folder(spark, "research-job")
    rows = min_history_filter(spark, data_dir)
    country_counts(rows).write.mode("overwrite").parquet(f"{folder}/country_counts")
    split = split_per_series(rows, research_split_order(rows))
    model, scored = research_scores(spark, split)
    if model is None:
        return spark.createDataFrame([], RESEARCH_SCHEMA)
    scored = scored.select("currency", "country", "date", "target", "probability", "prediction", "confident")
    scored.write.mode("overwrite").parquet(f"{folder}/scores")
    scored = spark.read.parquet(f"{folder}/scores")
    confident = scored.where("confident")
    evaluation.rounded_accuracy(confident).write.mode("overwrite").parquet(f"{folder}/confident_accuracy")
    evaluation.classification_report(confident).write.mode("overwrite").parquet(f"{folder}/classification_report")
    evaluation.confusion_matrix(confident).write.mode("overwrite").parquet(f"{folder}/confusion_matrix")
    feature_importance(model, spark).write.mode("overwrite").parquet(f"{folder}/feature_importance")
    save_model(spark, model, f"{folder}/models", MODEL_NAME)
    return scored


def feature_importance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of each of the 18 research inputs, summing to 100."""
    model, _, _ = research_training(spark, data_dir)
    if model is None:
        return spark.createDataFrame([], "feature string, importance double, rank int")
    return feature_importance(model, spark)
