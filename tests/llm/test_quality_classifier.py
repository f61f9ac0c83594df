"""Test the hinge-loss solver against a grid search, and the classifier on held-out texts."""

from itertools import product

import numpy as np
import pytest

from gavel.llm.linear_svm import TOLERANCE, fit_linear_svm, fit_platt_scaling, sigmoid
from gavel.llm.quality_classifier import (
    TrainingConfig,
    extract_features,
    fit_quality_model,
    score_quality,
)
from gavel.llm.texts import Runs
from tests.builders import collect_column, collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    to_string_array,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def examples(spark):
    docs_df = documents(
        spark, [prose(doc_id) if doc_id % 4 else junk(doc_id) for doc_id in range(600)]
    )
    return docs_df, docs_df.selectExpr("doc_id", "doc_id % 4 != 0 AS label")


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples)


def test_coordinate_descent_converges_to_minimum():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(40, 2))
    labels = np.where(points @ [1, -0.5] + rng.normal(0.3, 0.7, 40) > 0, 1, -1)

    def objective(*params):
        hinge_losses = np.maximum(1 - labels * (points @ params[:2] + params[2]), 0)
        return np.dot(params, params) / 2 + 0.2 * hinge_losses.sum()

    offsets = np.arange(0, 82, 2)
    sparse_features = Runs(np.tile([0, 1], 40), offsets), Runs(points.ravel(), offsets)
    weights, bias = fit_linear_svm(*sparse_features, labels, dimension=2, cost=0.2)
    grid_minimum = min(
        objective(*params) for params in product(np.linspace(-1.5, 1.5, 31), repeat=3)
    )
    assert objective(*weights, bias) <= grid_minimum * (1 + TOLERANCE)


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(4)
    margins = rng.normal(size=20_000)
    labels = rng.random(20_000) < sigmoid(1.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((1.5, -1), abs=0.08)


def test_features_are_binary_and_batch_independent():
    texts = ["a b a b a b", "a b a b a b a b", "b b", *EDGE_CASE_TEXTS]
    batch_features = [
        features.tolist() for features in extract_features(to_string_array(texts))
    ]
    assert batch_features == [
        extract_features(to_string_array([text])).values.tolist() for text in texts
    ]
    assert batch_features[0] == batch_features[1] != batch_features[2]


def test_ratios_favour_class_with_higher_feature_frequency(model):
    prose_features, junk_features = (
        set(features)
        for features in extract_features(to_string_array(["ka ro", "KA RO"]))
    )
    assert (
        model.ratios[list(junk_features)].max()
        < 0
        < model.ratios[list(prose_features)].max()
    )


def test_classifies_unseen_texts_of_any_length(model):
    cases = list(product(range(1000, 1030), (15, 60, 3000)))
    prose_scores, junk_scores = (
        model.predict(to_string_array([make_text(*case) for case in cases]))
        for make_text in (prose, junk)
    )
    assert 0 <= min(junk_scores.to_pylist()) and max(junk_scores.to_pylist()) < 0.3
    assert 0.7 < min(prose_scores.to_pylist()) and max(prose_scores.to_pylist()) <= 1


def test_training_sample_respects_limits_regardless_of_row_order(examples):
    docs_df, labels_df = examples
    capped_model = fit_quality_model(
        docs_df, labels_df, TrainingConfig(max_ngrams=5000)
    )
    assert 500 < np.count_nonzero(capped_model.ratios) <= 5000
    repartitioned_model = fit_quality_model(
        docs_df.repartition(3),
        labels_df,
        TrainingConfig(max_examples=100, max_ngrams=5000),
    )
    assert np.array_equal(capped_model.weights, repartitioned_model.weights)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, *[(20, junk(1))] * 2, (None, prose(1))]
    )
    scores = collect_tuples(
        score_quality(add_conflicting_columns(docs_df, "score label"), model),
        "doc_id",
        "score",
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert scores[1][1] == scores[2][1] and scores[-2] == scores[-1]


def test_fits_model_with_null_or_single_class_labels(examples):
    docs_df, labels_df = examples
    unlabelled_model = fit_quality_model(
        docs_df, labels_df.selectExpr("doc_id", "boolean(NULL) AS label")
    )
    assert set(collect_column(score_quality(docs_df, unlabelled_model), "score")) == {
        0.5
    }
    positive_only_model = fit_quality_model(docs_df, labels_df.where("label"))
    assert (
        min(collect_column(score_quality(docs_df, positive_only_model), "score")) > 0.5
    )
