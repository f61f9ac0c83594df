"""Learn an ordered list of threshold rules by sequential covering, using Spark aggregations.

Each rule is grown on two thirds of the uncovered examples by greedily adding the condition with
the highest FOIL gain, then pruned on the remaining third (Cohen's IREP*). Only counts and
quantiles are collected to the driver.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, pmod, xxhash64

from gavel.runtime import cached

NUM_QUANTILES = 32
PRUNING_FOLDS = 3


class Comparison(NamedTuple):
    """A human-readable threshold condition, such as ``symbols_per_word > 0.4``."""

    statistic: str
    operator: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {self.operator} {self.threshold!r}"


Rule = tuple[Comparison, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules; the first one whose conditions all hold inverts the ``default`` prediction."""

    rules: tuple[Rule, ...]
    default: bool

    def sql(self) -> str:
        """Return the prediction as SQL that can be reviewed, stored and run without this library."""
        return self._case([str(not self.default)] * len(self.rules), str(self.default))

    def verdict(self) -> Column:
        """Return the prediction column. A condition on a null feature does not match."""
        return expr(self.sql())

    def deciding_rule(self) -> Column:
        """Return the text of the first matching rule for each row, or null if none matches."""
        return expr(
            self._case(
                [f"'{_rule_to_sql(rule)}'" for rule in self.rules], "string(NULL)"
            )
        )

    def _case(self, results: list[str], otherwise: str) -> str:
        branches = zip(self.rules, results, strict=True)
        when_clauses = "".join(
            f"\n  WHEN {_rule_to_sql(rule)} THEN {result}" for rule, result in branches
        )
        return (
            f"CASE{when_clauses}\n  ELSE {otherwise}\nEND"
            if when_clauses
            else otherwise
        )


def learn_decision_list(
    examples: DataFrame, feature_columns: Sequence[str], min_support: int = 2
) -> DecisionList:
    """Learn rules for the minority class of the boolean ``label`` from numeric ``feature_columns``.

    A rule needs at least ``min_support`` true positives and a precision above 0.5 on the pruning
    set. Training stops when no pruning fold yields such a rule. Unlabelled examples are ignored.
    If there are no examples or the classes are balanced, the default prediction is true.
    """
    examples = examples.select(*feature_columns, "label").dropna(subset="label")
    with cached(examples):
        class_sizes, thresholds = _compute_class_sizes_and_thresholds(
            examples, feature_columns
        )
        default = class_sizes[True] >= class_sizes[False]
        with cached(_bin_examples(examples, thresholds, default)) as uncovered:
            rules, n_remaining, fold = [], class_sizes[not default], 0
            while n_remaining >= min_support and fold < PRUNING_FOLDS:
                split = uncovered.withColumn("for_pruning", col("fold") == fold)
                rule, support = _prune_rule(split, _grow_rule(split, thresholds))
                if rule and support >= min_support:
                    # Keep only the last condition per feature and operator, as it is the strictest.
                    rules.append(
                        tuple({condition[:2]: condition for condition in rule}.values())
                    )
                    uncovered = uncovered.where(f"({_rule_to_sql(rule)}) IS NOT TRUE")
                    n_remaining, fold = n_remaining - support, 0
                else:
                    fold += 1
    return DecisionList(tuple(rules), default)


def _rule_to_sql(rule: Rule) -> str:
    return " AND ".join(map(str, rule))


def _compute_class_sizes_and_thresholds(
    examples: DataFrame, feature_columns: Sequence[str]
) -> tuple[Counter[bool], dict[str, list[float]]]:
    """Return class sizes and candidate thresholds about midway between both classes' quantiles."""
    probabilities = ", ".join(
        str(step / NUM_QUANTILES) for step in range(NUM_QUANTILES + 1)
    )
    quantile_exprs = (
        expr(f"percentile_approx(double({name}), array({probabilities})) AS {name}")
        for name in feature_columns
    )
    class_stats = (
        examples.groupBy("label")
        .agg(count("*").alias("size"), *quantile_exprs)
        .collect()
    )
    thresholds = {}
    for name in feature_columns:
        quantiles = sorted(
            {quantile for row in class_stats for quantile in row[name] or ()}
        )
        thresholds[name] = [
            _round_between(low, high) for low, high in pairwise(quantiles)
        ]
    return Counter({row["label"]: row["size"] for row in class_stats}), thresholds


def _round_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest digits that keep it in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (value for value in rounded if abs(value - midpoint) < (high - low) / 4), low
    )


def _bin_examples(
    examples: DataFrame, thresholds: Mapping[str, list[float]], default: bool
) -> DataFrame:
    """Add a positive-class flag, a fold and each feature's bin (the number of thresholds exceeded)."""
    bin_exprs = ", ".join(
        f"'{name}', nvl2({name}, size(filter(array({', '.join(f'{cut!r}D' for cut in cuts)}), "
        f"cut -> {name} > cut)), NULL)"
        for name, cuts in thresholds.items()
    )
    return examples.withColumns(
        {
            "wanted": col("label") != default,
            "fold": pmod(xxhash64(*thresholds), lit(PRUNING_FOLDS)),
            "bins": expr(f"map({bin_exprs})"),
        }
    )


def _grow_rule(examples: DataFrame, thresholds: Mapping[str, list[float]]) -> Rule:
    """Add conditions until the rule covers only positives or no condition improves its precision."""
    rule: Rule = ()
    covered = examples.where("NOT for_pruning")
    while True:
        grouped = covered.select(explode("bins"), "wanted").groupBy(
            "key", "value", "wanted"
        )
        histogram = Counter(
            {row[:3]: row["count"] for row in grouped.count().collect()}
        )
        candidates = list(_compute_foil_gains(histogram, thresholds))
        if not candidates:
            return rule
        # Break ties with the middle threshold, which leaves the widest margin to both classes.
        best_gain, best_condition, _ = max(
            candidates, key=lambda candidate: candidate[0]
        )
        tied = [
            candidate
            for candidate in candidates
            if (candidate[0], candidate[1][:2]) == (best_gain, best_condition[:2])
        ]
        _, condition, false_positives = tied[len(tied) // 2]
        rule = (*rule, condition)
        covered = covered.where(str(condition))
        if not false_positives:
            return rule


def _compute_foil_gains(
    histogram: Counter, thresholds: Mapping[str, list[float]]
) -> Iterator[tuple[float, Comparison, int]]:
    """Yield (FOIL gain, condition, false positives) for each condition that improves precision."""
    for name, cuts in thresholds.items():
        bins = range(len(cuts) + 1)
        positives, negatives = (
            [histogram[name, bin_index, is_positive] for bin_index in bins]
            for is_positive in (True, False)
        )
        n_positives = sum(positives) + histogram[name, None, True]
        n_negatives = sum(negatives) + histogram[name, None, False]
        for split_index, cut in enumerate(cuts, 1):
            for operator, bin_range in (
                (">", slice(split_index, None)),
                ("<=", slice(split_index)),
            ):
                tp = sum(positives[bin_range])
                fp = sum(negatives[bin_range])
                if tp * n_negatives > n_positives * fp:
                    lift = tp * (n_positives + n_negatives) / (n_positives * (tp + fp))
                    yield tp * math.log2(lift), Comparison(name, operator, cut), fp


def _prune_rule(examples: DataFrame, rule: Rule) -> tuple[Rule, int]:
    """Return the prefix with the best holdout precision and its support, if precision exceeds 0.5."""
    if not rule:
        return (), 0
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    counts = examples.selectExpr(
        *(
            f"array(count_if(wanted AND {predicate}), count_if(NOT wanted AND {predicate}))"
            for subset_filter in ("for_pruning", "TRUE")
            for predicate in (
                f"{subset_filter} AND {_rule_to_sql(prefix)}" for prefix in prefixes
            )
        )
    ).first()
    holdout_counts = counts[: len(rule)]
    overall_counts = counts[len(rule) :]
    # A rare pattern may be absent from the pruning set; evaluate on all examples in that case.
    eval_counts = holdout_counts if sum(holdout_counts[-1]) else overall_counts
    precisions = [tp / (tp + fp) for tp, fp in eval_counts]
    best_index = precisions.index(max(precisions))
    return (
        (prefixes[best_index], overall_counts[best_index][0])
        if precisions[best_index] > 0.5
        else ((), 0)
    )
