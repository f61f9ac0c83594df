"""Test language identification on unseen texts with known language proportions."""

import numpy as np
import pytest

from gavel.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from gavel.llm.mixtures import fit_proportions, select_mixtures
from tests.builders import collect_column, collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    prose,
    to_string_array,
    table,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"xa": 200, "xb": 20, "xc": 20}
    rows = [
        (lang, prose(seed, lang=lang))
        for lang in doc_counts
        for seed in range(doc_counts[lang])
    ]
    return fit_language_model(
        table(spark, LABELLED_SCHEMA, [*rows, (None, "a"), ("xd", None), ("xe", "1")])
    )


def make_mixed_language_text(**n_words):
    segments = {lang: prose("unseen", count, lang) for lang, count in n_words.items()}
    text = " ".join(segments.values())
    return text, {
        lang: len(segment.encode()) / len(text.encode())
        for lang, segment in segments.items()
    }


def test_identifies_language_of_unseen_monolingual_texts(model):
    assert model.languages == tuple(SYLLABLES)
    cases = [
        (lang, n_words) for lang in SYLLABLES for n_words in (*range(2, 40), 100_000)
    ]
    texts = [prose(-n_words, n_words, lang).upper() for lang, n_words in cases]
    for (lang, _), prediction in zip(
        cases, model.predict(to_string_array(texts)).to_pylist(), strict=True
    ):
        assert prediction["languages"] == [{"lang": lang, "share": 1}]
        assert prediction["lang_pred"] == lang and 0.9 < prediction["score"] <= 1


@pytest.mark.parametrize(
    "n_words",
    [{"xa": 30, "xb": 90}, {"xa": 2000, "xc": 60}, {"xa": 150, "xb": 50, "xc": 120}],
)
def test_estimates_language_shares_of_mixed_text(model, n_words):
    text, expected_shares = make_mixed_language_text(**n_words)
    (prediction,) = model.predict(to_string_array([text])).to_pylist()
    estimated_shares = {
        entry["lang"]: entry["share"] for entry in prediction["languages"]
    }
    assert estimated_shares == pytest.approx(expected_shares, abs=0.04)
    assert prediction["lang_pred"] == max(expected_shares, key=expected_shares.get)
    assert prediction["score"] == prediction["languages"][0]["share"]


def test_predictions_ignore_single_foreign_word_and_are_batch_independent(model):
    texts = [
        make_mixed_language_text(xa=300, xb=1)[0],
        make_mixed_language_text(xb=40, xc=40)[0],
        *EDGE_CASE_TEXTS,
        "ka" * 14,
    ]
    batch_predictions = model.predict(to_string_array(texts)).to_pylist()
    assert batch_predictions == [
        model.predict(to_string_array([text]))[0].as_py() for text in texts
    ]
    assert len(batch_predictions[0]["languages"]) == 1


def test_fitted_proportions_match_maximum_likelihood_grid_search():
    likelihoods = np.random.default_rng(5).random((2, 90)) ** 4
    shares, log_likelihoods = fit_proportions(
        likelihoods, np.array([60, 30]), np.ones((2, 2))
    )
    grid = np.linspace(0, 1, 1001)[:, None]
    for text_index, (first, second) in enumerate(np.split(likelihoods, [60], axis=1)):
        grid_log_likelihoods = np.log(grid * first + (1 - grid) * second).sum(axis=1)
        assert shares[0, text_index] == pytest.approx(
            grid[grid_log_likelihoods.argmax(), 0], abs=0.01
        )
        assert log_likelihoods[text_index] == pytest.approx(
            grid_log_likelihoods.max(), abs=0.01
        )


def test_penalty_controls_mixture_component_selection():
    log_likelihoods = np.tile(
        np.array([[0] * 9 + [-9], [-9] * 9 + [0], [-9] * 10], np.float32), 2
    )
    shares = select_mixtures(
        log_likelihoods, np.array([10, 10]), penalties=np.array([5.0, 7.0])
    )
    assert shares.T == pytest.approx(np.array([[0.9, 0.1, 0], [1, 0, 0]]), abs=0.001)


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    mixed_text = make_mixed_language_text(xa=150, xb=110, xc=80)[0]
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, (20, mixed_text), *[(21, prose(1))] * 2, (None, prose(2))],
    )
    docs_df = add_conflicting_columns(docs_df, "score lang_pred fields")
    predictions_df = identify_languages(docs_df, model)
    undetermined_rows = collect_tuples(
        predictions_df.where("lang_pred = 'und'"), "doc_id", "score", "fields"
    )
    assert undetermined_rows == [(doc_id, 0, "mine") for doc_id in (0, 1, 2, 3, 5)]
    filtered_df = filter_by_language_score(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_column(filtered_df, "score")[0] == "mine"
    )
    assert [
        doc_id
        for doc_id in collect_column(filtered_df, "doc_id")
        if doc_id not in (6, 7, 8)
    ] == [None, 21, 21]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs_df = documents(spark, [prose(1), "42"])
    tied_model = fit_language_model(
        table(spark, LABELLED_SCHEMA, [("xb", prose(1)), ("xa", prose(1))])
    )
    predictions_df = identify_languages(docs_df, tied_model)
    assert collect_tuples(predictions_df, "lang_pred", "score") == [
        ("und", 0),
        ("xa", 0.5),
    ]
    empty_model = fit_language_model(table(spark, LABELLED_SCHEMA, []))
    assert (
        collect_tuples(identify_languages(docs_df, empty_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_column(filter_by_language_score(docs_df, empty_model), "doc_id") == [
        0
    ]
