"""Test cross-entropy difference scoring against a pure-Python reference implementation."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from statistics import fmean

import pytest

from gavel.llm.cross_entropy import (
    MatchedModels,
    LanguageModelConfig,
    cross_entropy_difference,
    fit_matched_models,
    score_new_documents,
)
from tests.builders import collect_column, collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    table,
    add_conflicting_columns,
    words_of,
)
from tests.stage_metrics import stages_run


def compute_scores(rows, target_ids, config, new_rows=()):
    word_counts = Counter(word for _, text in rows for word in words_of(text))
    vocabulary = {word for word, count in word_counts.items() if count >= 2}

    def extract_bigrams(text):
        tokens = [
            word if word in vocabulary else "an unknown word" for word in words_of(text)
        ]
        return list(pairwise(["the edge", *tokens, "the edge"]))

    background_counts = Counter(
        bigram for _, text in rows for bigram in extract_bigrams(text)
    )
    target_counts = Counter(
        bigram
        for doc_id, text in rows
        if doc_id in target_ids
        for bigram in extract_bigrams(text)
    )

    def make_loss_fn(bigram_counts):
        scale = target_counts.total() / bigram_counts.total()
        unigram_counts = Counter(word for _, word in bigram_counts.elements())

        def loss(bigram, leave_one_out):
            unigram_prob = (scale * unigram_counts[bigram[1]] + 1) / (
                target_counts.total() + len(vocabulary) + 2
            )
            smoothed_count = (
                scale * (bigram_counts[bigram] - leave_one_out)
                + config.prior * unigram_prob
            )
            return -math.log2(
                smoothed_count / (scale * unigram_counts[bigram[0]] + config.prior)
            )

        return loss

    target_loss = make_loss_fn(target_counts)
    background_loss = make_loss_fn(background_counts)
    bigrams_by_doc = defaultdict(list)
    for doc_id, text in new_rows or rows:
        bigrams_by_doc[doc_id] += extract_bigrams(text)
    scores, is_training_data = {}, not new_rows
    for doc_id, bigrams in bigrams_by_doc.items():
        target_entropy = fmean(
            target_loss(bigram, is_training_data and doc_id in target_ids)
            for bigram in bigrams
        )
        background_entropy = fmean(
            background_loss(bigram, is_training_data) for bigram in bigrams
        )
        scores[doc_id] = pytest.approx(
            (
                len(bigrams),
                target_entropy,
                background_entropy,
                target_entropy - background_entropy,
            ),
            abs=1e-5,
        )
    return scores


def ids(spark, doc_ids):
    return table(spark, "doc_id long", [(doc_id,) for doc_id in doc_ids])


@pytest.mark.parametrize("broadcast_share", [0.0, 0.001, 1.0])
def test_losses_match_reference_for_any_broadcast_share(unbroadcast, broadcast_share):
    texts = [
        *EDGE_CASE_TEXTS,
        prose("long", 8000),
        *(prose(n) if n % 3 else junk(n) for n in range(60)),
    ]
    rows = [
        *enumerate(texts),
        (12, texts[12]),
        (13, prose("more")),
        (None, "x"),
        (None, prose(1)),
    ]
    config = LanguageModelConfig(
        min_word_share=0.0005, prior=50.0, broadcast_share=broadcast_share
    )
    docs_df = add_conflicting_columns(
        documents(unbroadcast, rows), "key in_target score"
    )
    target_df = ids(unbroadcast, [*range(0, 99, 2), 4, None])
    result_df = cross_entropy_difference(docs_df, target_df, config)
    scores = {row[0]: row[1:] for row in collect_tuples(result_df)}
    assert scores == compute_scores(rows, set(range(0, 99, 2)), config)


@pytest.mark.parametrize("min_word_share", [0.0, 0.01, 1.0])
def test_vocabulary_includes_words_seen_twice_for_any_min_word_share(
    unbroadcast, min_word_share
):
    rows = list(
        enumerate(["liked", "liked", "other", "other", "once", prose("filler", 2000)])
    )
    config = LanguageModelConfig(min_word_share=min_word_share)
    result_df = cross_entropy_difference(
        documents(unbroadcast, rows), ids(unbroadcast, [0]), config
    )
    scores = {row[0]: row[1:] for row in collect_tuples(result_df)}
    assert scores[1][-1] < scores[2][-1]
    assert scores == compute_scores(rows, {0}, config)


def test_in_domain_documents_outside_target_set_score_lowest(spark):
    docs_df = documents(
        spark, [prose(doc_id, lang=["xa", "xb"][doc_id % 2]) for doc_id in range(300)]
    )
    scores_df = cross_entropy_difference(docs_df, ids(spark, range(0, 200, 2))).where(
        "doc_id >= 200"
    )
    in_domain, out_of_domain = (
        collect_column(scores_df.where(f"doc_id % 2 = {parity}"), "score")
        for parity in (0, 1)
    )
    assert max(in_domain) < 0 < min(out_of_domain)


def test_empty_target_set_gives_zero_scores(spark):
    docs_df = documents(spark, [prose(1), prose(1), junk(2), None])
    assert (
        collect_column(cross_entropy_difference(docs_df, ids(spark, [])), "score")
        == [0] * 4
    )


@pytest.mark.parametrize("broadcast_share", [0.0, 0.001])
def test_saved_models_score_new_documents_without_leave_one_out(
    spark, tmp_path, broadcast_share
):
    rows = list(enumerate(prose(n) if n % 3 else junk(n) for n in range(60)))
    new_rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(2), prose("new", 8000)]),
        (9, junk(3)),
        (None, "x"),
    ]
    config = LanguageModelConfig(
        min_word_share=0.0005, prior=50.0, broadcast_share=broadcast_share
    )
    target_ids = set(range(0, 60, 2))
    models = fit_matched_models(documents(spark, rows), ids(spark, target_ids), config)
    models.save(spark, str(tmp_path))
    new_docs_df = add_conflicting_columns(
        documents(spark, new_rows), "key in_target score"
    )
    result_df = score_new_documents(
        new_docs_df, MatchedModels.load(spark, str(tmp_path))
    )
    scores = {row[0]: row[1:] for row in collect_tuples(result_df)}
    assert scores == compute_scores(rows, target_ids, config, new_rows)


def test_models_fitted_on_empty_input_give_zero_scores(spark):
    docs_df = documents(spark, [prose(1), None])
    models = fit_matched_models(docs_df.limit(0), ids(spark, [0]))
    assert collect_column(score_new_documents(docs_df, models), "score") == [0, 0]
    assert score_new_documents(docs_df.limit(0), models).isEmpty()


def test_does_not_shuffle_one_record_per_bigram(unbroadcast):
    # Draw words at random so that nearly every bigram is distinct.
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(1000)]
    rows = list(enumerate(" ".join(rng.choices(vocabulary, k=2000)) for _ in range(20)))
    config = LanguageModelConfig(broadcast_share=1.0)
    target_df = ids(unbroadcast, [0])
    with stages_run(unbroadcast) as stages:
        result_rows = collect_tuples(
            cross_entropy_difference(documents(unbroadcast, rows), target_df, config)
        )
    assert {row[0]: row[1:] for row in result_rows} == compute_scores(rows, {0}, config)
    assert max(stage.shuffleWriteRecords() for stage in stages) < 4000


def test_fit_leaves_no_large_shuffle_files(spark):
    def list_shuffle_files():
        files = (
            spark.sparkContext._jsc.sc()
            .env()
            .blockManager()
            .diskBlockManager()
            .getAllFiles()
        )
        return {
            Path(name)
            for name in files.mkString("\n").splitlines()
            if name.endswith(".data")
        }

    files_before = list_shuffle_files()
    fit_matched_models(
        documents(spark, [prose(seed, 8000) for seed in range(8)]), ids(spark, [0])
    )
    assert (
        sum(
            path.stat().st_size
            for path in list_shuffle_files() - files_before
            if path.exists()
        )
        < 20_000
    )
