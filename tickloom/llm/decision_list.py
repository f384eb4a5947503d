"""Decision lists of threshold rules, learned by sequential covering with reduced-error pruning."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

_GROW_SET_FRACTION = 2 / 3
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on a Spark column or NumPy array of feature values."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """Assigns the label ``verdict`` to rows that satisfy all conditions."""

    conditions: tuple[Condition, ...]
    verdict: str

    def covers(self, df: pd.DataFrame) -> np.ndarray:
        """Return a boolean mask of the rows that satisfy all conditions."""
        masks = (cond.holds(df[cond.statistic].to_numpy()) for cond in self.conditions)
        return reduce(operator.and_, masks, np.ones(len(df), bool))

    def __str__(self) -> str:
        return f"WHEN {' AND '.join(map(str, self.conditions))} THEN '{self.verdict}'"


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules where the first match determines the label. ``str()`` renders them as SQL."""

    rules: tuple[Rule, ...]

    def verdict(self) -> Column:
        """Build a CASE WHEN expression over the feature columns, null if no rule matches."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            predicates = (cond.holds(col(cond.statistic)) for cond in rule.conditions)
            case_expr = case_expr.when(reduce(operator.and_, predicates), rule.verdict)
        return case_expr

    def __str__(self) -> str:
        return (
            "\n  ".join(["CASE", *map(str, self.rules)]) + "\nEND"
            if self.rules
            else "NULL"
        )


def learn_decision_list(
    examples: pd.DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    *,
    min_support: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules for each label in order, removing the covered rows after each accepted rule.

    Each label is a column of ``examples`` containing 1, 0, or NaN if unknown. Each rule is grown
    on two thirds of the remaining labeled rows and pruned on the held-out third. It is accepted if
    it covers at least ``min_support`` positive rows and reaches ``min_precision`` both overall and
    on the holdout set. The result is deterministic for the same rows in the same order.
    """
    rng, rules = np.random.default_rng(0), []
    for label in labels:
        failures = 0
        while failures < _MAX_ATTEMPTS and (examples[label] == 1).sum() >= min_support:
            labeled_df = examples[examples[label].notna()]
            grow_df = labeled_df.groupby(label).sample(
                frac=_GROW_SET_FRACTION, random_state=rng
            )
            prune_df = labeled_df.drop(grow_df.index)
            rule = _prune_rule(_grow_rule(grow_df, features, label), prune_df)
            covered, covered_holdout = (
                df[label][rule.covers(df)] for df in (labeled_df, prune_df)
            )
            is_precise = (
                covered.mean() >= min_precision
                and covered_holdout.mean() >= min_precision
            )
            if rule.conditions and is_precise and covered.sum() >= min_support:
                rules.append(rule)
                examples = examples[~rule.covers(examples)]
                failures = 0
            else:
                failures += 1
    return DecisionList(tuple(rules))


def _grow_rule(df: pd.DataFrame, features: Sequence[str], label: str) -> Rule:
    """Greedily add conditions until no negatives are covered or no information gain remains."""
    conditions = []
    while 0 < df[label].mean() < 1:
        is_positive = df[label].to_numpy() == 1
        splits = [
            split
            for name in features
            for split in _find_best_splits(name, df[name], is_positive)
        ]
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        df = df[condition.holds(df[condition.statistic])]
    return Rule(tuple(conditions), label)


def _find_best_splits(name: str, feature: pd.Series, is_positive: np.ndarray):
    """Yield ``(gain, standardized gap, condition)`` for the best threshold in each direction."""
    values, value_indices = np.unique(feature.to_numpy(float), return_inverse=True)
    if len(values) < 2:
        return
    positives_below = np.cumsum(np.bincount(value_indices, is_positive))[:-1]
    total_below = np.cumsum(np.bincount(value_indices))[:-1]
    counts_by_direction = {
        False: (positives_below, total_below),
        True: (is_positive.sum() - positives_below, len(is_positive) - total_below),
    }
    for above, (positives, covered) in counts_by_direction.items():
        gains = positives * np.log2(
            np.maximum(positives, 1) / covered / is_positive.mean()
        )
        best = gains.argmax()
        low, high = values[best : best + 2]
        gap = (high - low) / feature.std()
        yield round(gains[best], 9), gap, Condition(
            name, above, _rounded_midpoint(low, high)
        )


def _rounded_midpoint(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits within the interval's middle half."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        value for value in candidates if abs(value - midpoint) <= (high - low) / 4
    )


def _prune_rule(rule: Rule, df: pd.DataFrame) -> Rule:
    """Drop trailing conditions if doing so reduces errors on the holdout set ``df``."""

    def score_prefix(length: int) -> tuple[float, int]:
        covered = df[rule.verdict][
            Rule(rule.conditions[:length], rule.verdict).covers(df)
        ]
        return 2 * covered.sum() - len(covered), length

    length = max(range(1, len(rule.conditions) + 1), key=score_prefix, default=0)
    # Keep only the last condition per feature and direction, since it is the strictest.
    strictest = {
        (cond.statistic, cond.above): cond for cond in rule.conditions[:length]
    }
    return Rule(tuple(strictest.values()), rule.verdict)
