"""Fit, save, load and apply price models, each a pipeline of a feature encoder and a regressor."""

import json
from dataclasses import asdict

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor, RegressionModel
from pyspark.sql import DataFrame, SparkSession

from gavel.models.encoding import STANDARD_FEATURES, FeatureSpec, TrainingSet
from gavel.sources.folders import Folder

FEATURES_FILE = "features.json"


def fit_model(training: TrainingSet, regressor: Estimator) -> PipelineModel:
    """Fit on all training rows. The pipeline includes the encoder, so it scores unencoded rows."""
    if not training.size:
        raise ValueError("There are no priced sales to learn from.")
    model = regressor.copy().fit(training.rows)
    regressor_stages = model.stages if isinstance(model, PipelineModel) else [model]
    stages = [*training.encoder.pipeline.stages, *regressor_stages]
    if isinstance(regressor, RandomForestRegressor):
        # Clip to the label range. A forest averages labels, so it only leaves it through rounding.
        min_label, max_label = training.label_range
        clip_expr = (
            f"least(greatest(prediction, {min_label!r}D), {max_label!r}D) AS prediction"
        )
        statement = f"SELECT * EXCEPT (prediction), {clip_expr} FROM __THIS__"
        stages.append(SQLTransformer(statement=statement))
    return PipelineModel(stages)


def get_regressor(model: PipelineModel) -> RegressionModel:
    """Return the fitted regressor stage of a price model."""
    return next(stage for stage in model.stages if isinstance(stage, RegressionModel))


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    folder: str,
    features: FeatureSpec = STANDARD_FEATURES,
) -> str:
    """Save ``model`` as the latest version in ``folder`` and return that version's path."""

    def write_version(version: Folder) -> None:
        model.save(version.path)
        version.write_text(FEATURES_FILE, json.dumps(asdict(features)))

    return Folder(spark, folder).add_version(write_version).path


def load_model(spark: SparkSession, folder: str) -> PipelineModel:
    """Load the latest model version from ``folder``."""
    return PipelineModel.load(_get_latest_version(spark, folder).path)


def load_features(spark: SparkSession, folder: str) -> FeatureSpec:
    """Load the feature spec of the latest model version in ``folder``."""
    spec_json = _get_latest_version(spark, folder).read_text(FEATURES_FILE)
    return FeatureSpec(**json.loads(spec_json)) if spec_json else STANDARD_FEATURES


def score(df: DataFrame, model: Transformer) -> DataFrame:
    """Add ``predicted_unit_price`` and, given a ``quantity`` column, ``predicted_stack_price``.

    Both are null where ``quantity`` is null. ``model`` can be any transformer that adds a
    ``prediction`` column.
    """
    df = df.drop("features")
    price_exprs = ["prediction AS predicted_unit_price"]
    if "quantity" in df.columns:
        price_exprs = [
            "IF(quantity IS NULL, NULL, prediction) AS predicted_unit_price",
            "prediction * quantity AS predicted_stack_price",
        ]
    return model.transform(df).selectExpr(*df.columns, *price_exprs)


def rank_feature_importances(
    model: PipelineModel, training: TrainingSet
) -> list[tuple[str, float]]:
    """Return a tree model's feature importances in descending order, breaking ties by name."""
    importances = get_regressor(model).featureImportances.toArray().tolist()
    named_importances = zip(training.encoder.feature_names, importances, strict=True)
    return sorted(named_importances, key=lambda pair: (-pair[1], pair[0]))


def _get_latest_version(spark: SparkSession, folder: str) -> Folder:
    versions = Folder(spark, folder).versions()
    if not versions:
        raise FileNotFoundError(f"No model has been saved to {folder}.")
    return versions[-1]
