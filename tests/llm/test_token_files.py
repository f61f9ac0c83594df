"""Tests for word-level encoding against the reference tokenizers and for token file round trips."""

import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gavel.llm.texts import Runs
from gavel.llm.token_files import (
    MemoryMappedTokens,
    read_token_files,
    write_token_files,
)
from gavel.llm.tokenizing import DocumentEncoder, WordEncoder, tokenizer_path
from tests.builders import collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    as_bytes,
    documents,
    prose,
    to_string_array,
    encode_text,
    add_conflicting_columns,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *" \n\t\r.,!#'s1éΣİ \u0085 　́;\x1c😀",
    "  ",
    "ab",
    "'re",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
TEXT_LISTS = st.lists(st.text() | EDGE_CASE_STRINGS, max_size=5)


def read_tokenizer_json(name):
    return Path(tokenizer_path(name)).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder.load(spark, tokenizer_path(WORDS), end_id=2)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_word_level_encoding_matches_full_text_encoding(name):
    word_encoder = WordEncoder(read_tokenizer_json(name))

    @settings(deadline=None, max_examples=500)
    @given(TEXT_LISTS)
    def assert_encodings_match(texts):
        encoded = word_encoder.encode(to_string_array(texts))
        assert [ids.tolist() for ids in encoded] == [
            encode_text(name, text) for text in texts
        ]

    assert_encodings_match()


def test_hash_collisions_do_not_change_token_ids(monkeypatch):
    def hash_by_length(text, starts, ends):
        return Runs((ends - starts).astype(np.uint64), text.offsets)

    monkeypatch.setattr("gavel.llm.tokenizing.hash_spans", hash_by_length)
    word_encoder = WordEncoder(read_tokenizer_json(BYTES))
    for text in (prose(1), prose(2), prose(1)):
        assert word_encoder.encode(
            to_string_array([text])
        ).values.tolist() == encode_text(BYTES, text)


def test_full_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("gavel.llm.tokenizing.MEMO_BYTES", 500)
    word_encoder = WordEncoder(read_tokenizer_json(BYTES))
    for text in (prose(1), prose(1), prose(2)):
        assert word_encoder.encode(
            to_string_array([text])
        ).values.tolist() == encode_text(BYTES, text)


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(read_tokenizer_json(BYTES))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    text = "one, two.\nthree"
    definition = json.dumps(definition)
    expected = Tokenizer.from_str(definition).encode(text).ids
    assert (
        WordEncoder(definition).encode(to_string_array([text])).values.tolist()
        == expected
    )


def test_round_trip_returns_documents_in_id_order_with_offsets(
    unbroadcast, encoder, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 300_000),
        *(prose(seed) for seed in range(60)),
    ]
    rows = [((i * 37 % 71 - 30) * 2**33, text) for i, text in enumerate(texts)]
    output_dir = tmp_path / "the tokens"
    write_token_files(documents(unbroadcast, rows), str(output_dir), encoder)

    ids_by_doc = {
        doc_id: [*encode_text(WORDS, text), 2] for doc_id, text in sorted(rows)
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), as_bytes(ids))
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]
    assert collect_tuples(read_token_files(unbroadcast, str(output_dir))) == expected

    shards = [np.memmap(path, "<u2", "r") for path in sorted(output_dir.glob("*.ids"))]
    assert len(shards) > 1 and np.concatenate(shards).tolist() == sum(
        ids_by_doc.values(), []
    )
    shard_offsets = [
        np.memmap(path, "<u8", "r") for path in sorted(output_dir.glob("*.offsets"))
    ]
    assert [(offsets[0], offsets[-1]) for offsets in shard_offsets] == [
        (0, len(shard)) for shard in shards
    ]


def test_handles_edge_case_doc_ids_wide_token_ids_and_orphaned_files(spark, tmp_path):
    wide_encoder = DocumentEncoder.load(spark, tokenizer_path(WORDS), end_id=70_000)
    docs_df = documents(spark, [(4, "a"), (4, "a"), (None, "b"), (-1, None)])
    (tmp_path / "shard-00000000-lost.ids").write_bytes(b"half written")
    write_token_files(
        add_conflicting_columns(docs_df, "ids start text_hash"),
        str(tmp_path),
        wide_encoder,
    )
    a_bytes, b_bytes = (as_bytes([*encode_text(WORDS, text), 70_000]) for text in "ab")
    expected = [
        (None, 0, 2, b_bytes),
        (-1, 2, 1, as_bytes([70_000])),
        (4, 3, 2, a_bytes),
        (4, 5, 2, a_bytes),
    ]
    assert collect_tuples(read_token_files(spark, str(tmp_path))) == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), wide_encoder)


def test_memory_mapped_tokens_support_random_access_across_shards(
    unbroadcast, encoder, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, *(prose(seed, 9) for seed in range(30))]
    write_token_files(documents(unbroadcast, texts), str(tmp_path), encoder)
    expected = [[*encode_text(WORDS, text), 2] for text in texts]
    corpus = MemoryMappedTokens(str(tmp_path))
    all_ids = sum(expected, [])
    assert len(list(tmp_path.glob("*.ids"))) > 1 and corpus.n_tokens == len(all_ids)
    assert [corpus.document(i).tolist() for i in range(corpus.n_documents)] == expected
    for start, end in [
        (0, 0),
        (0, len(all_ids)),
        (7, len(all_ids) - 5),
        (len(all_ids), len(all_ids)),
    ]:
        assert corpus.tokens(start, end).tolist() == all_ids[start:end]
    with pytest.raises(IndexError):
        corpus.tokens(0, len(all_ids) + 1)


def test_memory_mapped_tokens_handle_empty_corpus(spark, encoder, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    corpus = MemoryMappedTokens(str(tmp_path))
    assert (corpus.n_documents, corpus.n_tokens, len(corpus.tokens(0, 0))) == (0, 0, 0)
    with pytest.raises(IndexError):
        corpus.document(0)
