"""Test the cuckoo filter, and batch and incremental line deduplication against a Python reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from gavel.llm.cuckoo import CuckooFilter
from gavel.llm.line_dedup import LineIndex, LineDedupConfig, drop_common_lines
from tests.builders import collect_column, collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    prose,
    add_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def run_line_dedup(texts):
    """Return the expected rows for a mapping of document ID to text, using the default config."""

    def normalize_line(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    lines_by_doc = {
        doc_id: (text or "").split("\n") for doc_id, text in sorted(texts.items())
    }
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line[normalize_line(line)].add(doc_id)
    keeper_by_line = {
        line: max(doc_ids)
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(doc_ids) >= 3
    }
    retained_lines = {
        doc_id: [
            line
            for line in lines
            if keeper_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    return [
        (
            doc_id,
            "\n".join(retained_lines[doc_id]),
            len(lines),
            len(lines) - len(retained_lines[doc_id]),
        )
        for doc_id, lines in lines_by_doc.items()
    ]


def random_keys(count, seed):
    return np.random.default_rng(seed).integers(0, 2**64, count, dtype=np.uint64)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    lines = [prose(seed, 6) for seed in range(150)] + [
        "",
        "é" * 19,
        "é" * 20,
        "É" * 20,
    ] * 3
    formatters = [str, str, str.upper, " {}\r".format, " {}".format]
    line_samples = [rng.choices(lines, k=12) for _ in range(60)]
    generated_texts = [
        "\n".join(rng.choice(formatters)(line) for line in sample)
        for sample in line_samples
    ]
    return dict(
        enumerate(
            [*EDGE_CASE_TEXTS, "\n".join(lines[:9] * 5000), *generated_texts], -20
        )
    )


def test_cuckoo_filter_supports_insert_and_remove_with_few_false_positives():
    keys = random_keys(55_000, 1)
    cuckoo = CuckooFilter.from_bytes(CuckooFilter.of(keys).to_bytes())
    assert len(cuckoo.to_bytes()) < 2.5 * len(keys)
    assert (
        cuckoo.contains(keys).all()
        and cuckoo.contains(random_keys(100_000, 2)).sum() < 30
    )
    cuckoo.remove(keys[::2])
    assert cuckoo.contains(keys[1::2]).all() and cuckoo.contains(keys[::2]).sum() < 10
    assert (
        cuckoo.insert(keys[::2])
        and cuckoo.contains(keys).all()
        and len(cuckoo) == len(keys)
    )
    assert not cuckoo.insert(random_keys(10_500, 3))


def test_keys_with_colliding_fingerprints_are_removed_individually():
    colliding_keys = np.array([5 << 48 | i << 40 for i in range(3)], np.uint64)
    cuckoo = CuckooFilter.of(colliding_keys)
    cuckoo.remove(colliding_keys[:2])
    assert cuckoo.contains(colliding_keys[2:]).all() and len(cuckoo) == 1
    with pytest.raises(KeyError):
        cuckoo.remove(colliding_keys[:2])


def test_common_lines_are_kept_only_in_document_with_highest_id(unbroadcast, texts):
    expected = run_line_dedup(texts)
    assert (
        collect_tuples(
            drop_common_lines(documents(unbroadcast, texts.items())), *RESULT_COLUMNS
        )
        == expected
    )
    assert sum(row[3] > 0 for row in expected) > 30


def test_incremental_inserts_and_deletes_match_full_recompute(spark, texts, tmp_path):
    docs_df = documents(spark, texts.items())
    initial_df = docs_df.where("doc_id < 10")
    added_df = docs_df.where("doc_id >= 10")

    def count_filter_entries(index):
        return sum(
            len(CuckooFilter.from_bytes(serialized))
            for serialized in collect_column(index.filters, "filter")
        )

    initial_index = LineIndex.empty(spark, shards=3).insert(initial_df)
    initial_index.insert(docs_df.where("doc_id >= 0")).save(str(tmp_path))
    index_after_insert = LineIndex.load(spark, str(tmp_path))
    assert collect_tuples(
        index_after_insert.deduplicate(docs_df), *RESULT_COLUMNS
    ) == run_line_dedup(texts)
    n_common = index_after_insert.counts.where("count >= 3").count()
    assert (
        count_filter_entries(index_after_insert)
        == n_common
        > count_filter_entries(initial_index)
    )

    index_after_delete = index_after_insert.delete(added_df.drop("text"))
    remaining_texts = {doc_id: text for doc_id, text in texts.items() if doc_id < 10}
    assert collect_tuples(
        index_after_delete.deduplicate(initial_df), *RESULT_COLUMNS
    ) == run_line_dedup(remaining_texts)
    assert collect_tuples(index_after_delete.counts) == collect_tuples(
        initial_index.counts
    )
    assert count_filter_entries(index_after_delete) == count_filter_entries(
        initial_index
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    docs = [(1, "a\nb"), (1, "a\nb"), (2, "a"), (None, "a\nb")]
    docs = add_conflicting_columns(
        documents(spark, docs), "n_lines lost loser keeper fields"
    )
    deduplicated_df = drop_common_lines(
        docs, LineDedupConfig(min_chars=1, min_documents=2)
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text", "n_lines", "lost") == [
        (None, "a\nb", 2, "mine"),
        *[(1, "b", 2, "mine")] * 2,
        (2, "a", 1, "mine"),
    ]


def test_loading_missing_index_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LineIndex.load(spark, str(tmp_path))


def test_deleting_keeper_reassigns_its_lines_to_next_highest_id(unbroadcast):
    docs_df = documents(unbroadcast, ["a\nb\nc", "a\nc", "a\nb\nd"])
    config = LineDedupConfig(min_chars=1, min_documents=2)
    deletes_df = documents(
        unbroadcast, [(2, None), (2, None), (None, None), (99, None)]
    )
    index = LineIndex.empty(unbroadcast, config).insert(docs_df).delete(deletes_df)
    assert collect_tuples(index.counts, "count", "keeper") == [(1, 0), (2, 1), (2, 1)]
    deduplicated_df = index.deduplicate(docs_df.where("doc_id < 2"))
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [(0, "b"), (1, "a\nc")]
