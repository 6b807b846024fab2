"""Learn an ordered list of threshold rules by sequential covering.

Each rule is grown and pruned as in Cohen, "Fast effective rule induction" (1995): conditions are added
greedily by information gain on two thirds of the rows, then trailing conditions are pruned as long as
the score on the held-out third does not drop. Covered rows are removed before learning the next rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on a mapping of feature names to arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


class DecisionList(NamedTuple):
    """Conjunctive rules in evaluation order. Rows that match no rule are not flagged."""

    rules: tuple[tuple[Condition, ...], ...] = ()

    @property
    def features(self) -> list[str]:
        return sorted({condition.feature for rule in self.rules for condition in rule})

    def first_match(self, features: dict[str, Column]) -> Column:
        """Return a CASE expression that evaluates to the text of the first matching rule, or null."""
        result = F.when(F.lit(False), F.lit(None).cast("string"))
        for rule in self.rules:
            predicate = rule[0].holds(features)
            for condition in rule[1:]:
                predicate &= condition.holds(features)
            result = result.when(predicate, " AND ".join(map(str, rule)))
        return result


def learn_decision_list(
    features: dict[str, np.ndarray], labels: np.ndarray, min_precision: float = 0.75
) -> DecisionList:
    """Learn a compact decision list that covers the rows where `labels` is true. Rows must be in random order.

    Learning stops at the first rule whose description length outweighs the bits it saves in encoding the
    rows, or whose precision on the holdout set, or on all remaining rows, is below `min_precision`.
    """
    rules = []
    while labels.any():
        rank_in_class = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
        holdout = rank_in_class % 3 == 0
        rule = _grow_rule(_select_rows(features, ~holdout), labels[~holdout])
        rule = _prune_rule(rule, _select_rows(features, holdout), labels[holdout])
        covered = _coverage_mask(rule, features, len(labels))
        is_precise = all(
            labels[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & holdout)
        )
        bits_saved = labels[covered].sum() * np.log2(
            labels[covered].mean() / labels.mean()
        )
        if (
            not rule
            or not is_precise
            or bits_saved <= len(rule) * np.log2(2 * len(features) * len(labels))
        ):
            break
        rules.append(rule)
        features, labels = _select_rows(features, ~covered), labels[~covered]
    return DecisionList(tuple(rules))


def _select_rows(
    features: dict[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in features.items()}


def _coverage_mask(
    rule: Sequence[Condition], features: dict[str, np.ndarray], n_rows: int
) -> np.ndarray:
    return np.logical_and.reduce(
        [
            np.ones(n_rows, dtype=bool),
            *(condition.holds(features) for condition in rule),
        ]
    )


def _grow_rule(
    features: dict[str, np.ndarray], labels: np.ndarray
) -> tuple[Condition, ...]:
    rule = []
    while not labels.all():
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values, labels)
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(features)
        features, labels = _select_rows(features, covered), labels[covered]
    return tuple(rule)


def _find_best_splits(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return a feature's best split in each direction, with its gain and its relative margin as a tiebreaker."""
    levels, level_idx = np.unique(values, return_inverse=True)
    if len(levels) < 2:
        return []
    rows_below = np.cumsum(np.bincount(level_idx))[:-1]
    positives_below = np.cumsum(np.bincount(level_idx, labels))[:-1]
    sides = {
        False: (rows_below, positives_below),
        True: (len(values) - rows_below, labels.sum() - positives_below),
    }
    splits = []
    for above, (n_rows, n_positives) in sides.items():
        gains = n_positives * np.log2(
            np.maximum(n_positives, 1) / n_rows / labels.mean()
        )
        best = int(gains.argmax())
        low, high = levels[best : best + 2].tolist()
        splits.append(
            (
                gains[best],
                (high - low) / (abs(high) + abs(low)),
                Condition(name, above, (low + high) / 2),
            )
        )
    return splits


def _prune_rule(
    rule: tuple[Condition, ...], features: dict[str, np.ndarray], labels: np.ndarray
) -> tuple[Condition, ...]:
    """Return the prefix of `rule` that best separates the classes, preferring the shortest on ties."""

    def score_prefix(length: int) -> float:
        covered = _coverage_mask(rule[:length], features, len(labels))
        return (2 * labels[covered].sum() - covered.sum()) / (covered.sum() + 2)

    return (
        rule[: max(range(1, len(rule) + 1), key=score_prefix)]
        if rule and labels.any()
        else rule
    )
