"""Document filtering with two fixed rules plus interpretable rules learned from labelled examples.

Both training and filtering use only DataFrame and SQL functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, try_divide, when

from gavel.llm.corpus import sample_labelled_documents
from gavel.llm.decision_list import DecisionList, learn_decision_list
from gavel.llm.text_statistics import with_statistics
from gavel.runtime import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Features available to learned rules. They are ratios, so a rule applies to texts of any length.
RATIOS = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "echo_share": ("n_echoed_words", "n_words"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules for documents that pass the fixed rules; ``label`` is true for a good document.

    Training uses a random sample of at most ``max_examples`` labelled documents. Without usable
    labels no rules are learned, and only the fixed rules reject documents.
    """
    examples = _with_quality_metrics(
        sample_labelled_documents(documents, labels, max_examples)
    ).where("NOT base_failed")
    return learn_decision_list(
        materialize(examples.select(*RATIOS, "label").hint("rebalance")), list(RATIOS)
    )


def apply_quality_rules(documents: DataFrame, rules: DecisionList) -> DataFrame:
    """Add each text's counts and ratios, ``base_failed``, ``kept`` and the matched learned ``rule``.

    A text fails the fixed rules if it has too few words (including null and empty texts) or too
    many words in repeated n-grams. Texts are never truncated. Each row is evaluated on its text,
    regardless of its id. Existing output columns are replaced, and empty input gives empty output.
    """
    base_passed = ~col("base_failed")
    return _with_quality_metrics(documents).withColumns(
        {
            "kept": base_passed & rules.verdict(),
            "rule": when(base_passed, rules.deciding_rule()),
        }
    )


def _with_quality_metrics(documents: DataFrame) -> DataFrame:
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    ratios = {name: try_divide(*operands) for name, operands in RATIOS.items()}
    return with_statistics(documents).withColumns(
        ratios | {"base_failed": expr(base_failed_sql)}
    )
