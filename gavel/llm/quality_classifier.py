"""Document quality scoring with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

A text is represented as a set of hashed n-grams of words and of word *shapes*, which generalize to
unseen words. Each binary feature is scaled by its log-count ratio between good and bad examples,
and a linear support vector machine is fitted to the L2-normalized vectors.
"""

from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from gavel.llm.batches import make_text_udf
from gavel.llm.corpus import sample_labelled_documents
from gavel.llm.linear_svm import fit_linear_svm, fit_platt_scaling, sigmoid
from gavel.llm.model_files import get_current_version, read_arrays, write_arrays
from gavel.llm.texts import (
    Runs,
    distinct,
    hash_spans,
    mix64,
    hash_ngrams,
    lengths_to_offsets,
    to_utf8_bytes,
    find_word_spans,
)
from gavel.runtime import materialize
from gavel.sources.folders import Folder

FEATURE_BITS = 20
WORD_NGRAMS = (1, 2)
SHAPE_NGRAMS = (1, 2, 3)
# Additive smoothing: the pseudocount per feature, summed over both classes.
SMOOTHING = 4.0
# Every n-th example is held out from training to calibrate margins into probabilities.
CALIBRATION_STRIDE = 5

_NUM_FEATURES = 1 << FEATURE_BITS
# Lowercase, uppercase, digit and non-ASCII bytes form one class each; punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
for _first, _last in (b"az", b"AZ", b"09", b"\x80\xff"):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the classifier.

    The training set is a random sample of labelled documents, capped at ``max_examples`` whole
    documents or ``max_ngrams`` n-grams in total to bound memory use. ``cost`` is the SVM's C
    parameter, which trades off training errors against large weights.
    """

    max_examples: int = 10_000
    max_ngrams: int = 10_000_000
    cost: float = 1.0


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights, with Platt scaling from margins to log-odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "QualityModel":
        """Load the latest complete version of the model from a folder."""
        return cls(**read_arrays(get_current_version(spark, folder)))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the folder's next version."""
        Folder(spark, folder).add_version(
            lambda version: write_arrays(version, asdict(self))
        )

    def margins(self, features: Runs) -> np.ndarray:
        """Return each text's signed distance from the decision boundary; positive means good."""
        ratios = self.ratios.take(features.values)
        text_indices = features.owners()
        dot_products = np.bincount(
            text_indices, ratios * self.weights.take(features.values), len(features)
        )
        norms = np.sqrt(np.bincount(text_indices, ratios**2, len(features)))
        return dot_products / np.where(norms > 0, norms, 1) + self.bias

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        return pa.array(
            sigmoid(self.slope * self.margins(extract_features(texts)) + self.intercept)
        )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the classifier on text only; ``labels`` has ``doc_id`` and ``label`` (true if good).

    Null or unknown ids and null labels are ignored. With no examples every score is 0.5, and with
    examples of only one class every score is biased towards that class.
    """
    examples = _collect_examples(documents, labels, config)
    is_good = examples["label"].to_numpy()
    # Stratify the split, so that the first examples of a rare class go to the training set.
    rank_in_class = np.where(is_good, np.cumsum(is_good), np.cumsum(~is_good))
    held_out = rank_in_class % CALIBRATION_STRIDE == 0
    model = _fit(
        _to_feature_runs(examples.filter(~held_out)), is_good[~held_out], config.cost
    )
    slope, intercept = fit_platt_scaling(
        model.margins(_to_feature_runs(examples.filter(held_out))), is_good[held_out]
    )
    return replace(model, slope=slope, intercept=intercept)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that the text is good.

    Texts are never truncated, and a null or empty text is scored by the bias alone. Each row is
    scored on its text, regardless of its id. An existing ``score`` column is replaced, and empty
    input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts), "double"
    )
    return documents.withColumn("score", score_udf("text"))


def extract_features(texts: pa.Array) -> Runs:
    """Return the distinct hashed n-grams of each text, in ascending order."""
    text_bytes = to_utf8_bytes(texts, " ")
    starts, ends = find_word_spans(text_bytes)
    words = hash_spans(text_bytes, starts, ends)
    shapes = _compute_word_shapes(text_bytes, starts, ends, words)
    ngram_groups = [hash_ngrams(words, size) for size in WORD_NGRAMS]
    ngram_groups += [hash_ngrams(shapes, size) for size in SHAPE_NGRAMS]
    packed_keys = distinct(
        np.concatenate(
            [
                ngrams.owners() << FEATURE_BITS
                | (ngrams.values >> 64 - FEATURE_BITS).view(np.int64)
                for ngrams in ngram_groups
            ]
        )
    )
    offsets = np.searchsorted(packed_keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return Runs((packed_keys & _NUM_FEATURES - 1).astype(np.int32), offsets)


def _compute_word_shapes(
    text_bytes: Runs, starts: np.ndarray, ends: np.ndarray, words: Runs
) -> Runs:
    """Hash each word's first and last byte class, length bucket, and consecutive-repeat flag."""
    is_repeat = np.append(words.values == np.roll(words.values, 1), False)
    is_repeat[words.offsets] = False
    shapes = (
        _BYTE_CLASSES[text_bytes.values[starts]] << 16
        | _BYTE_CLASSES[text_bytes.values[ends - 1]] << 8
    )
    shapes |= (np.minimum((ends - starts) // 4, 3) << 1 | is_repeat[:-1]).view(
        np.uint64
    )
    return Runs(mix64(shapes), words.offsets)


def _collect_examples(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Collect the capped sample's ``label`` and ``features``, in a reproducible random order."""
    features_udf = make_text_udf(
        lambda texts: extract_features(texts).to_lists(), "array<int>"
    )
    sample = materialize(
        sample_labelled_documents(documents, labels, config.max_examples)
        .select(
            xxhash64("doc_id").alias("turn"),
            "label",
            features_udf("text").alias("features"),
        )
        .withColumn("n_features", F.size("features"))
    )
    sizes = sample.groupBy("turn").agg(F.sum(col("n_features") + 1).alias("size"))
    running_totals = sizes.select(
        "turn", F.sum("size").over(Window.orderBy("turn")).alias("so_far")
    )
    cutoff = running_totals.where(col("so_far") <= config.max_ngrams).select(
        F.max("turn")
    )
    return sample.where(col("turn") <= cutoff.scalar()).toArrow().sort_by("turn")


def _to_feature_runs(examples: pa.Table) -> Runs:
    values = examples["features"].combine_chunks().flatten().to_numpy()
    return Runs(values, lengths_to_offsets(examples["n_features"].to_numpy()))


def _fit(features: Runs, is_good: np.ndarray, cost: float) -> QualityModel:
    ratios = _log_count_ratios(features, is_good)
    scaled = Runs(ratios[features.values], features.offsets)
    for row in scaled:
        row /= np.linalg.norm(row) or 1
    weights, bias = fit_linear_svm(
        features, scaled, np.where(is_good, 1, -1), _NUM_FEATURES, cost
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def _log_count_ratios(features: Runs, is_good: np.ndarray) -> np.ndarray:
    """Return each feature's log-count ratio of good to bad texts, or 0 for an unseen feature.

    Smoothing is split in proportion to class size, so it does not dominate the minority class.
    """
    counts = np.zeros((2, _NUM_FEATURES))
    for row, label in zip(features, is_good.tolist(), strict=True):
        counts[int(label), row] += 1
    class_sizes = counts.sum(axis=1, keepdims=True) + 1
    log_bad, log_good = np.log(counts * class_sizes.sum() / class_sizes + SMOOTHING)
    return (log_good - log_bad).astype(np.float32)
