"""Test the corpus pipeline stages, individually and end to end, on synthetic documents."""

import pytest

import corpus_pipeline
from gavel.llm.corpus import Corpus
from tests.builders import collect_column, collect_tuples
from tests.llm.builders import prose, encode_text, add_conflicting_columns, write_corpus


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path):
    boilerplate = prose("banner", 80)
    benchmark_text = prose("item", 30)
    texts = {
        1: "123 456",
        2: f"{boilerplate}\n{prose(2)}",
        3: f"{boilerplate}\n{prose(3)}",
        4: f"{boilerplate}\n{prose(4)}",
        # Duplicates document 2 only after line deduplication removes the boilerplate.
        5: prose(2),
        6: f"{prose(6)} {benchmark_text}",
        7: prose(7, lang="xb"),
    }
    langs = dict.fromkeys(texts, "xa") | {7: "xb"}
    rows = [
        {"doc_id": doc_id, "text": text, "lang": langs[doc_id]}
        for doc_id, text in texts.items()
    ]
    corpus = write_corpus(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )
    expected_texts = {2: prose(2), 3: prose(3), 4: texts[4], 7: texts[7]}
    expected = [
        (doc_id, len(encode_text("byte_bpe_50k.json", text)) + 1, 0)
        for doc_id, text in expected_texts.items()
    ]
    assert (
        collect_tuples(
            corpus_pipeline.run(spark, corpus), "doc_id", "length", "sequence_id"
        )
        == expected
    )


def test_drops_contaminated_documents_when_line_dedup_alters_quoted_text(
    spark, tmp_path
):
    benchmark_text = "\n".join(
        [prose("first", 6), prose("inner", 30), prose("last", 13)]
    )
    texts = {
        doc_id: f"{prose(doc_id)} {benchmark_text} {prose(-doc_id)}"
        for doc_id in (1, 2, 3)
    } | {4: prose(4)}
    rows = [
        {"doc_id": doc_id, "text": text, "lang": "xa"} for doc_id, text in texts.items()
    ]
    corpus = write_corpus(
        tmp_path, documents=rows, benchmark=[{"item_id": 1, "text": benchmark_text}]
    )
    assert collect_column(corpus_pipeline.run(spark, corpus), "doc_id") == [4]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, odd_corpus, name, stage
):
    source_df = Corpus(spark, odd_corpus).read("documents")
    duplicate_df = source_df.where(f"doc_id = {5 * 2**35}")
    null_id_df = duplicate_df.selectExpr("NULL", "text", "lang", "source", "n_chars")
    conflicting_columns = "score n_lines kept matches length offset count"
    docs_df = add_conflicting_columns(
        source_df.union(duplicate_df).union(null_id_df), conflicting_columns
    )
    result_df = stage(spark, docs_df, odd_corpus).cache()
    doc_ids = collect_column(result_df, "doc_id")
    assert (doc_ids.count(5 * 2**35), doc_ids.count(None)) == (2, 1)
    assert (-5 * 2**35 in doc_ids) == (name != "language_id")
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes
        assert set(collect_tuples(result_df, *conflicting_columns.split())) == {
            ("mine",) * 7
        }


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
