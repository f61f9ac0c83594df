"""Test save/load round trips of fitted models."""

import pytest

from gavel.llm.language_id import LanguageModel, fit_language_model
from gavel.llm.quality_classifier import QualityModel, fit_quality_model
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    to_string_array,
    table,
)

TEXTS = to_string_array(
    [*EDGE_CASE_TEXTS, prose("new"), prose("new", lang="xb"), junk(99)]
)


def test_language_model_round_trip_loads_latest_version(spark, tmp_path):
    training_df = table(
        spark,
        "lang string, text string",
        [(lang, prose(1, 500, lang)) for lang in ("xa", "xb")],
    )
    for model in (
        fit_language_model(training_df.limit(0)),
        fit_language_model(training_df),
    ):
        model.save(spark, str(tmp_path))
        loaded_model = LanguageModel.load(spark, str(tmp_path))
        assert loaded_model.languages == model.languages
        assert loaded_model.predict(TEXTS) == model.predict(TEXTS)


def test_quality_model_round_trip_preserves_scores(spark, tmp_path):
    docs_df = documents(
        spark, [prose(doc_id) if doc_id % 2 else junk(doc_id) for doc_id in range(40)]
    )
    labels_df = table(
        spark,
        "doc_id long, label boolean",
        [(doc_id, doc_id % 2 == 1) for doc_id in range(40)],
    )
    model = fit_quality_model(docs_df, labels_df)
    model.save(spark, str(tmp_path))
    assert QualityModel.load(spark, str(tmp_path)).predict(TEXTS) == model.predict(
        TEXTS
    )


def test_incomplete_save_is_not_loaded(spark, tmp_path):
    (tmp_path / "v00000001").mkdir()
    with pytest.raises(FileNotFoundError):
        QualityModel.load(spark, str(tmp_path))
