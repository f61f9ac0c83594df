"""Corpus fixtures shared by the tests of several operators."""

import pytest

from tests.llm.builders import EDGE_CASE_TEXTS, junk, prose, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Write a synthetic corpus with nulls, duplicates, shared lines, junk and a very long text."""
    boilerplate = prose("banner", 8)
    benchmark_text = prose("item", 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f" {boilerplate.upper()}\r\n{prose(seed)}\n{boilerplate}"
            for seed in range(20)
        ),
        *(junk(seed) for seed in range(12)),
        *[prose("copied", 200)] * 3,
        prose("copied", 199),
        f"{prose('long', 20_000)} {benchmark_text}",
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd corpus"),
        documents=[
            {"doc_id": i * 2**35, "text": text, "lang": "xa" if i % 5 else None}
            for i, text in enumerate(texts, -5)
        ],
        labels=[
            {
                "doc_id": i * 2**35,
                "quality": int(not 24 <= i < 36) if i else None,
                "toxic": 0,
            }
            for i in range(60)
        ],
        benchmark=[{"item_id": 1, "text": benchmark_text}, {"item_id": 2}],
        pages=[
            {
                "page_id": i,
                "url": f"https://example.com/{i}" if i % 2 else None,
                "html": text,
            }
            for i, text in enumerate(texts, -5)
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty corpus"))
