"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the
other third (incremental reduced error pruning: Fürnkranz and Widmer, 1994).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from salesprep.operators.filters import all_of

Examples = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds[Values: (Column, np.ndarray)](
        self, statistics: Mapping[str, Values]
    ) -> Values:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. Each rule is a conjunction of conditions."""

    rules: tuple[Rule, ...] = ()

    def describe(self) -> list[str]:
        return [" and ".join(map(str, rule)) for rule in self.rules]

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the first matching rule's description, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule, text in zip(self.rules, self.describe()):
            case_expr = case_expr.when(
                all_of(cond.holds(statistics) for cond in rule), text
            )
        return case_expr


def learn_decision_list(
    examples: Examples,
    labels: np.ndarray,
    *,
    min_precision: float = 0.8,
    min_support: int = 2,
) -> DecisionList:
    """Learn rules that cover the positive examples. The examples must be in random order.

    A rule is accepted if it covers at least ``min_support`` new positive examples with a precision
    of at least ``min_precision``. Learning stops when no grow/prune split yields such a rule.
    """
    rules = []
    while labels.any():
        for holdout_fold in range(3):
            rule = _grow_and_prune(examples, labels, holdout_fold, min_precision)
            covered = _coverage_mask(rule, examples, len(labels))
            positives = np.count_nonzero(labels[covered])
            if rule and positives >= max(
                min_support, min_precision * np.count_nonzero(covered)
            ):
                break
        else:
            break
        rules.append(rule)
        examples = _select_examples(examples, ~covered)
        labels = labels[~covered]
    return DecisionList(tuple(rules))


def _grow_and_prune(
    examples: Examples, labels: np.ndarray, holdout_fold: int, min_precision: float
) -> Rule:
    """Grow a rule on two stratified folds and prune it on the holdout fold.

    Trailing conditions are dropped if the holdout examples they exclude have a positive rate of at
    least ``min_precision``.
    """
    rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    is_holdout = rank_in_class % 3 == holdout_fold
    rule = _grow_rule(_select_examples(examples, ~is_holdout), labels[~is_holdout])
    holdout = _select_examples(examples, is_holdout)
    holdout_labels = labels[is_holdout]

    def score_rule(candidate: Rule) -> float:
        covered_labels = holdout_labels[
            _coverage_mask(candidate, holdout, len(holdout_labels))
        ]
        return np.count_nonzero(covered_labels) - min_precision * len(covered_labels)

    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=score_rule,
        default=(),
    )


def _grow_rule(examples: Examples, labels: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until the rule is pure or no gain remains."""
    rule = []
    while labels.any() and not labels.all():
        gain, _, condition = max(
            _find_best_condition(name, values, above, labels)
            for name, values in examples.items()
            for above in (True, False)
        )
        if gain <= 1e-9:
            break
        rule.append(condition)
        covered = condition.holds(examples)
        examples, labels = _select_examples(examples, covered), labels[covered]
    return tuple(rule)


def _find_best_condition(
    name: str, values: np.ndarray, above: bool, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the highest FOIL gain, its relative margin (a tiebreaker) and its condition."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    positives = np.cumsum(labels[order])
    splits = np.flatnonzero((values[:-1] != values[1:]) & (positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, Condition(name, above, 0.0)
    gains = positives[splits] * np.log2(
        positives[splits] / (splits + 1) / labels.mean()
    )
    last_included, first_excluded = values[
        splits[gains.argmax()] + np.arange(2)
    ].tolist()
    margin = abs(last_included - first_excluded) / (
        abs(last_included) + abs(first_excluded)
    )
    return (
        gains.max(),
        margin,
        Condition(name, above, (last_included + first_excluded) / 2),
    )


def _coverage_mask(
    rule: Sequence[Condition], examples: Examples, count: int
) -> np.ndarray:
    return np.all(
        [np.ones(count, bool), *(cond.holds(examples) for cond in rule)], axis=0
    )


def _select_examples(examples: Examples, mask: np.ndarray) -> Examples:
    return {name: values[mask] for name, values in examples.items()}
