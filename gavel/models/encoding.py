"""Encode rows as feature vectors and prepare a training set for repeated fits."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gavel.operators.signals import PRICE_SIGNAL_COLUMNS
from gavel.runtime import checkpoint, materialize

LABEL_COLUMN = "unit_price"
NUMERIC_FEATURES = ("quantity", *PRICE_SIGNAL_COLUMNS)
ITEM_CATEGORIES = ("quality", "item_class")

MAX_CATEGORIES = 10_000
TASKS_PER_MILLION_ROWS = 25


@dataclass(frozen=True)
class FeatureSpec:
    """The numeric and categorical feature columns of a model.

    Each category adds a dimension to the feature vector and increases the model size. If the total
    exceeds ``max_categories``, fitting the encoder raises an error rather than dropping categories.
    """

    numeric: Sequence[str] = NUMERIC_FEATURES
    categorical: Sequence[str] = ()
    max_categories: int = MAX_CATEGORIES

    @property
    def attributes(self) -> list[str]:
        """Feature columns other than the quantity and price signals, which are always present."""
        return [
            name
            for name in (*self.categorical, *self.numeric)
            if name not in NUMERIC_FEATURES
        ]


STANDARD_FEATURES = FeatureSpec()
FEATURES_WITH_CATEGORIES = FeatureSpec(categorical=ITEM_CATEGORIES)


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted pipeline that adds a ``features`` vector, with its input spec and feature names."""

    pipeline: PipelineModel
    inputs: FeatureSpec
    feature_names: tuple[str, ...]


@dataclass(frozen=True)
class TrainingSet:
    """Checkpointed training rows with a ``features`` column, and the encoder that produced it."""

    rows: DataFrame
    size: int
    label_range: tuple[float, float]
    encoder: FeatureEncoder

    def encoded_as(self, spec: FeatureSpec) -> "TrainingSet":
        """Return a copy of this training set re-encoded with a different feature spec."""
        df = self.rows.drop("features")
        encoder = fit_encoder(df, spec)
        return replace(self, rows=_encode_features(df, encoder), encoder=encoder)


def fit_encoder(df: DataFrame, spec: FeatureSpec = STANDARD_FEATURES) -> FeatureEncoder:
    """Fit an encoder that outputs one-hot categorical features followed by the numeric features.

    One-hot features are named ``column=value`` and sorted by value within each column. A null or
    unseen category is encoded as all zeros, and null numeric attributes are imputed with 0.
    """
    categories = _collect_categories(df, spec) if spec.categorical else []
    imputed_cols = {
        name: f"{name}_or_0" for name in spec.numeric if name in spec.attributes
    }
    select_exprs = [
        f"nvl({name}, 0) AS {alias}" for name, alias in imputed_cols.items()
    ]
    stages = []
    input_cols = [imputed_cols.get(name, name) for name in spec.numeric]
    if categories:
        select_exprs.append(f"{_category_tags_sql(spec.categorical)} AS tags")
        stages = [
            CountVectorizerModel.from_vocabulary(
                categories, "tags", "one_hot", binary=True
            )
        ]
        input_cols.insert(0, "one_hot")
    if select_exprs:
        stages.insert(
            0,
            SQLTransformer(
                statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
            ),
        )
    stages.append(
        VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        )
    )
    return FeatureEncoder(PipelineModel(stages), spec, (*categories, *spec.numeric))


def prepare_training(
    df: DataFrame, spec: FeatureSpec = STANDARD_FEATURES
) -> TrainingSet:
    """Encode the training data once and checkpoint it for reuse across fits."""
    df = materialize(df)
    n_rows, min_label, max_label = df.select(
        count("*"), F.min(LABEL_COLUMN), F.max(LABEL_COLUMN)
    ).first()
    encoder = fit_encoder(df, spec)
    encoded_df = checkpoint(
        _encode_features(_repartition_deterministically(df, n_rows), encoder)
    )
    return TrainingSet(encoded_df, n_rows, (min_label, max_label), encoder)


def _encode_features(df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    return encoder.pipeline.transform(df).select(*df.columns, "features")


def _repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition by ``auction_id`` and sort by it within each partition.

    MLlib samples by partition and row position, so this makes seeded samples reproducible across
    clusters and after executor loss. Every task sends a full set of histograms on each training
    pass; scaling the partition count with the square root of ``n_rows`` balances that cost against
    the scan.
    """
    n_partitions = max(2, math.ceil(TASKS_PER_MILLION_ROWS * math.sqrt(n_rows / 1e6)))
    return df.repartition(n_partitions, "auction_id").sortWithinPartitions("auction_id")


def _category_tags_sql(categorical_cols: Sequence[str]) -> str:
    """Build a SQL expression for the array of a row's ``column=value`` tags."""
    tags = ", ".join(f"'{column}=' || {column}" for column in categorical_cols)
    return f"array_compact(array({tags}))"


def _collect_categories(df: DataFrame, spec: FeatureSpec) -> list[str]:
    columns = spec.categorical
    limit = spec.max_categories
    tags_df = df.selectExpr(f"explode({_category_tags_sql(columns)}) AS tag").distinct()
    categories = [row.tag for row in tags_df.take(limit + 1)]
    if len(categories) > limit:
        raise ValueError(
            f"{', '.join(columns)} have over max_categories={limit} values to encode."
        )
    return sorted(
        categories, key=lambda tag: (columns.index(tag.partition("=")[0]), tag)
    )
