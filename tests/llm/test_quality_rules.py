"""Test text statistics against a Python reference, and decision lists against known rules."""

import random
import re
from collections import Counter
from itertools import pairwise

from pyspark.sql.functions import col

from gavel.llm.decision_list import Comparison, DecisionList, learn_decision_list
from gavel.llm.quality_rules import apply_quality_rules, learn_quality_rules
from gavel.llm.text_statistics import COUNT_COLUMNS, with_statistics
from gavel.runtime import materialize
from tests.builders import collect_tuples
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    table,
    add_conflicting_columns,
    words_of,
)

EMPTY_DECISION_LIST = DecisionList((), default=True)


def reference_quality_counts(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    word_chars = "".join(words)
    return (
        len(words),
        len(word_chars),
        len(re.findall(r"[#*$%&|<>]", word_chars)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum(word == next_word for word, next_word in pairwise(words)),
        sum(map(str.isupper, word_chars)),
    )


def make_labelled_points(spark, label_fn, count=3000, noise=0.0):
    rng = random.Random(4)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(count)]
    labelled_rows = [
        (*point, label_fn(*point) != (rng.random() < noise)) for point in points
    ]
    return table(spark, "x double, y double, z double, label boolean", labelled_rows)


def test_statistics_match_reference_counts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\n", "\r\n", " ", "<é> "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (7, 8, 9)),
        f"{prose(1, 30_000)} {prose(1, 9)} " * 2,
    ]
    stats_df = with_statistics(documents(spark, texts))
    assert collect_tuples(stats_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *reference_quality_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_rule_thresholds_are_inclusive(spark):
    def make_unique_words(count):
        return " ".join(f"w{i}" for i in range(count))

    texts = [
        make_unique_words(19),
        make_unique_words(20),
        "a " * 30 + make_unique_words(70),
        "a " * 31 + make_unique_words(69),
        None,
    ]
    result_df = apply_quality_rules(documents(spark, texts), EMPTY_DECISION_LIST)
    assert [row.kept for row in result_df.orderBy("doc_id").collect()] == [
        0,
        1,
        1,
        0,
        0,
    ]


def test_learns_known_conjunctions_and_prunes_noise(spark):
    def is_good(x, y, z):
        return not (x > 0.8 or (y <= 0.4 and z > 0.6))

    decision_list = learn_decision_list(
        make_labelled_points(spark, is_good, noise=0.02), ["x", "y", "z"], 20
    )
    feature_sets = {
        frozenset(comparison.statistic for comparison in rule)
        for rule in decision_list.rules
    }
    assert (
        decision_list.default
        and len(decision_list.rules) <= 4
        and any({"y", "z"} <= features for features in feature_sets)
    )
    noise_free_df = make_labelled_points(spark, is_good, count=6000)
    assert (
        noise_free_df.where(decision_list.verdict() != col("label")).count()
        < 0.02 * 6000
    )


def test_rules_predict_minority_class_and_ignore_nulls(spark):
    rows = [(float(x), x >= 90) for x in range(100)] + [(None, False), (99.0, None)]
    examples_df = table(spark, "x double, label boolean", rows)
    decision_list = learn_decision_list(examples_df, ["x"])
    assert decision_list == DecisionList(
        ((Comparison("x", ">", 89.5),),), default=False
    )
    assert decision_list.sql() == "CASE\n  WHEN x > 89.5 THEN True\n  ELSE False\nEND"


def test_inseparable_single_class_or_empty_examples_produce_no_rules(spark):
    inseparable_df = table(
        spark, "x double, label boolean", [(1.0, True), (1.0, False)] * 9
    )
    for examples_df in (
        inseparable_df,
        inseparable_df.where("label"),
        inseparable_df.limit(0),
    ):
        assert learn_decision_list(examples_df, ["x"]) == EMPTY_DECISION_LIST


def test_learned_rules_reject_unlabelled_junk_and_keep_prose(spark):
    docs_df = documents(
        spark, [prose(doc_id) if doc_id % 4 else junk(doc_id) for doc_id in range(400)]
    )
    labels_df = docs_df.where("doc_id < 200").selectExpr(
        "doc_id", "doc_id % 4 != 0 AS label"
    )
    result_rows = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df)
    ).collect()
    assert all(row.kept == (row.doc_id % 4 != 0) for row in result_rows)
    assert all(
        (row.rule is not None) == (not row.kept and not row.base_failed)
        for row in result_rows
    )


def test_rules_learned_on_short_texts_keep_long_prose(spark):
    def make_repetitive_text(seed):
        return " ".join(word for word in prose(seed, 20).split() for _ in range(3))

    docs_df = documents(
        spark,
        [
            prose(doc_id) if doc_id % 4 else make_repetitive_text(doc_id)
            for doc_id in range(100)
        ],
    )
    rules = learn_quality_rules(
        docs_df, docs_df.selectExpr("doc_id", "doc_id % 4 != 0 AS label")
    )
    unseen_df = documents(
        spark, [prose("long", 50_000), make_repetitive_text("unseen")]
    )
    assert collect_tuples(apply_quality_rules(unseen_df, rules), "doc_id", "kept") == [
        (0, True),
        (1, False),
    ]


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    docs_df = documents(
        spark, [(1, prose(1)), (1, prose(1)), (None, prose(2)), (2, "")]
    )
    result_df = apply_quality_rules(
        add_conflicting_columns(docs_df, "n_words kept rule words label"),
        EMPTY_DECISION_LIST,
    )
    expected = [(None, 60, True), (1, 60, True), (1, 60, True), (2, 0, False)]
    assert collect_tuples(result_df, "doc_id", "n_words", "kept") == expected
    assert result_df.first().words == "mine"
    assert apply_quality_rules(docs_df.limit(0), EMPTY_DECISION_LIST).isEmpty()


def test_filter_plan_splits_text_once_without_shuffle_or_python_udf(spark):
    rules = DecisionList(((Comparison("capital_share", ">", 0.5),),), default=True)
    filtered_df = apply_quality_rules(
        materialize(documents(spark, ["a"])), rules
    ).where("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Exchange|Python|Arrow", plan) and plan.count("split(") == 1
