"""Tests for word and n-gram hashing, chunked text UDFs and corpus helpers."""

import numpy as np
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from gavel.llm import texts
from gavel.llm.batches import CHUNK_BYTES, make_text_udf
from gavel.llm.corpus import sample_labelled_documents, flag_documents_by_id
from tests.builders import collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    to_string_array,
    table,
    words_of,
)

TEXT_FRAGMENTS = ["a", "b", "\0", "é", " ", "\n", "\x0b", " ", "abcdefgh", "x" * 31]
TEXT_LISTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), max_size=6
)


def assert_hashes_map_one_to_one(hashes, expected):
    assert hashes.lengths.tolist() == [len(terms) for terms in expected]
    pairs = set(zip(hashes.values.tolist(), sum(expected, []), strict=True))
    assert len(pairs) == len(dict(pairs)) == len({term for _, term in pairs})


@settings(deadline=None)
@given(TEXT_LISTS, st.integers(1, 4))
def test_hashes_match_iff_words_or_ngrams_match(batch, n):
    word_hashes = texts.words(to_string_array(["cut off", *batch])[1:])
    word_lists = list(map(words_of, batch))
    assert_hashes_map_one_to_one(word_hashes, word_lists)
    ngrams = [
        [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        for words in word_lists
    ]
    assert_hashes_map_one_to_one(texts.hash_ngrams(word_hashes, n), ngrams)


def test_normalized_word_hashes_ignore_case_and_punctuation():
    plain_hashes, variant_hashes = texts.hash_normalized_words(
        to_string_array(["straße é 42 x", "“STRASSE”, É—42!!\n¿X?"])
    )
    assert len(plain_hashes) == 4 and plain_hashes.tolist() == variant_hashes.tolist()
    assert len(texts.hash_normalized_words(to_string_array(EDGE_CASE_TEXTS))) == len(
        EDGE_CASE_TEXTS
    )


def test_chunks_cover_input_and_exceed_limit_by_at_most_one_element():
    sizes = np.array([0, 3, 3, 50, 1, 0, 9, 9])
    chunks = texts.chunk_by_size(sizes, 10)
    assert np.concatenate([sizes[chunk] for chunk in chunks]).tolist() == sizes.tolist()
    assert all(sizes[chunk][:-1].sum() < 10 for chunk in chunks)


def test_text_udf_does_not_split_texts_across_chunks(spark):
    sizes = [1, 2 * CHUNK_BYTES, 5, CHUNK_BYTES, 0]
    docs_df = documents(spark, ["x" * size for size in sizes]).coalesce(1)
    lengths_df = docs_df.select(
        "doc_id", make_text_udf(pc.binary_length, "int")("text")
    )
    assert collect_tuples(lengths_df) == list(enumerate(sizes))


def test_labelled_sample_respects_limit_and_handles_duplicate_and_null_labels(spark):
    docs_df = documents(spark, "abcdef")
    label_rows = [(0, 1), (0, 0), (1, 1), (1, 1), (2, None), (None, 1), (3, 0), (99, 1)]
    labels_df = table(spark, "doc_id long, label int", label_rows)
    assert collect_tuples(sample_labelled_documents(docs_df, labels_df, 9)) == [
        (0, "a", 0),
        (1, "b", 1),
        (3, "d", 0),
    ]
    assert (
        sample_labelled_documents(docs_df, labels_df.where("doc_id < 9"), 2).count()
        == 2
    )


def test_ids_are_not_broadcast_above_limit(unbroadcast, monkeypatch):
    docs_df = documents(unbroadcast, "abc")
    ids_df = table(unbroadcast, "doc_id long", [(0,), (0,), (2,)])
    for limit in (2, 1):
        monkeypatch.setattr("gavel.llm.corpus.MAX_BROADCAST_IDS", limit)
        flagged_df = flag_documents_by_id(docs_df, ids_df, "listed")
        assert collect_tuples(flagged_df, "doc_id", "listed") == [
            (0, True),
            (1, False),
            (2, True),
        ]
        plan = flagged_df._jdf.queryExecution().executedPlan().toString()
        assert ("Broadcast" in plan) == (limit == 2)
