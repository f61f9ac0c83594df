"""Test the corpus queries with their full settings on sample, edge-case and empty corpora."""

import zlib
from collections import defaultdict
from statistics import fmean

import pytest

from gavel.llm import queries, sql
from gavel.llm.__main__ import main
from tests.llm.builders import as_bytes, run_sql, read_table_rows, encode_text
from tests.llm.test_quality_rules import reference_quality_counts
from tests.sql_checks import assert_same_table


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


def join_results_to_documents(query, spark, corpus):
    """Join each document to its quality label and its single query result row on doc_id."""
    result_rows = query(spark, corpus).toArrow().to_pylist()
    results_by_id = {row["doc_id"]: row for row in result_rows}
    labels_by_id = {
        row["doc_id"]: row["quality"] for row in read_table_rows(corpus, "labels")
    }
    doc_rows = read_table_rows(corpus, "documents")
    assert len(result_rows) == len(doc_rows)
    doc_rows.sort(key=lambda row: row["doc_id"])
    return [
        row
        | {"quality": labels_by_id.get(row["doc_id"])}
        | results_by_id[row["doc_id"]]
        for row in doc_rows
    ]


def assign_fold(row, n_folds):
    return zlib.crc32(str(row["doc_id"]).encode()) % n_folds


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.deduplicated_lines, sql.DEDUPLICATED_LINES_SQL),
        (queries.archived_pages, sql.ARCHIVED_PAGES_SQL),
    ],
    ids=["near duplicates", "lines", "archives"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    assert_same_table(query(spark, corpus).toArrow(), run_sql(corpus, statement))


def test_quality_rules_match_reference_counts_and_labels(spark, corpus):
    rows = join_results_to_documents(queries.quality_rule_verdicts, spark, corpus)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert all(
        tuple(row[column] for column in count_columns)
        == reference_quality_counts(row["text"])[:5]
        for row in rows
    )
    eval_rows = [
        row for row in rows if row["quality"] is not None and not row["base_failed"]
    ]
    assert sum(row["kept"] != row["quality"] for row in eval_rows) <= 0.01 * len(
        eval_rows
    )


def test_contamination_flags_exactly_the_documents_containing_benchmark_items(
    spark, corpus
):
    items = [item for item in read_table_rows(corpus, "benchmark") if item["text"]]
    for row in join_results_to_documents(
        queries.benchmark_contamination, spark, corpus
    ):
        text = (row["text"] or "").upper()
        matched_ids = [
            item["item_id"] for item in items if item["text"].upper() in text
        ]
        assert (row["item_ids"], row["contaminated"]) == (
            matched_ids,
            bool(matched_ids),
        )


def test_packed_pieces_cover_all_tokens_and_fill_sequences(spark, corpus):
    pieces = queries.packed_pieces(spark, corpus).orderBy("offset").collect()
    expected = []
    for row in read_table_rows(corpus, "documents"):
        token_ids = [*encode_text("byte_bpe_50k.json", row["text"]), 0]
        for piece_index, end in enumerate(
            range(len(token_ids) % 2048 or 2048, len(token_ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            checksum = zlib.crc32(as_bytes(token_ids[start:end]))
            expected.append((row["doc_id"], piece_index, start, end - start, checksum))
    assert sorted(row[:5] for row in pieces) == sorted(expected)

    sequence_lengths = defaultdict(int)
    for row in pieces:
        assert row.offset == sequence_lengths[row.sequence_id] <= 2048 - row.length
        sequence_lengths[row.sequence_id] += row.length
    assert len(sequence_lengths) <= 1.002 * sum(sequence_lengths.values()) / 2048 + 1


def test_token_files_contain_all_documents_in_order(spark, corpus):
    start = 0
    for row in join_results_to_documents(queries.token_file_index, spark, corpus):
        token_ids = [*encode_text("word_bpe_49k.json", row["text"]), 2]
        assert (row["start"], row["n_tokens"]) == (start, len(token_ids))
        assert row["ids_crc32"] == zlib.crc32(as_bytes(token_ids))
        start += len(token_ids)


def test_low_quality_documents_have_higher_cross_entropy_difference(spark, corpus):
    rows = join_results_to_documents(queries.cross_entropy_scores, spark, corpus)
    bad_scores, good_scores = (
        [row["score"] for row in rows if row["quality"] == label] for label in (0, 1)
    )
    assert sum(good < bad for good in good_scores for bad in bad_scores) >= 0.9 * len(
        good_scores
    ) * len(bad_scores)


def test_language_predictions_are_accurate_on_held_out_documents(spark, corpus):
    rows = join_results_to_documents(queries.predicted_languages, spark, corpus)
    assert all(
        row["held_out"] == (assign_fold(row, 4) == 2) and 0 <= row["score"] <= 1
        for row in rows
    )
    eval_rows = [
        row
        for row in rows
        if row["held_out"] and row["lang"] and row["lang_pred"] != "und"
    ]
    assert sum(row["lang_pred"] != row["lang"] for row in eval_rows) <= 0.01 * len(
        eval_rows
    )


def test_quality_predictions_are_accurate_on_held_out_documents(
    spark, corpus, sample_dir
):
    rows = join_results_to_documents(queries.quality_scores, spark, corpus)
    assert all(row["held_out"] == (assign_fold(row, 5) == 0) for row in rows)
    assert all(row["predicted"] == (0.3 <= row["score"] <= 1) for row in rows)
    if corpus == sample_dir:
        eval_rows = [
            row for row in rows if row["held_out"] and row["quality"] is not None
        ]
        assert fmean(row["predicted"] == row["quality"] for row in eval_rows) > 0.96


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(["benchmark_contamination", odd_corpus, str(tmp_path / "found.parquet")])
    assert sum(row["contaminated"] for row in read_table_rows(tmp_path, "found")) == 1
