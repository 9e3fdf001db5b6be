"""Ordered threshold rules, learned by sequential covering with reduced-error pruning (Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# To be accepted, a rule must cover this many examples and reach this precision on held-out examples.
MIN_SUPPORT = 2
MIN_PRECISION = 0.8


@dataclass(frozen=True)
class Condition:
    """A threshold test: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(
        self, values: Mapping[str, Column] | Mapping[str, np.ndarray]
    ) -> Column | np.ndarray:
        """Evaluate the condition on Spark columns or NumPy arrays."""
        value = values[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(
        self, values: Mapping[str, Column] | Mapping[str, np.ndarray]
    ) -> Column | np.ndarray:
        """Evaluate the rule on Spark columns or NumPy arrays."""
        return reduce(and_, (condition.holds(values) for condition in self.conditions))

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray, seed: int = 0
) -> tuple[Rule, ...]:
    """Learn rules that cover the positive examples in ``labels``.

    Each rule is grown on two thirds of the uncovered examples and pruned on the
    remaining third. Learning stops at the first rejected rule.
    """
    rules = []
    remaining = np.random.default_rng(seed).permutation(len(labels))
    while labels[remaining].any():
        # Sort by class so that the grow/prune split is stratified.
        remaining = remaining[np.argsort(~labels[remaining], kind="stable")]
        held_out = np.arange(len(remaining)) % 3 == 2
        conditions = _grow_rule(features, labels, remaining[~held_out])
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, remaining[held_out])
        covered = rule.holds(features)[remaining]
        eval_mask = covered & held_out if (covered & held_out).any() else covered
        if (
            covered.sum() < MIN_SUPPORT
            or labels[remaining[eval_mask]].mean() < MIN_PRECISION
        ):
            break
        rules.append(rule)
        remaining = remaining[~covered]
    return tuple(rules)


def _grow_rule(
    features: Mapping[str, np.ndarray], labels: np.ndarray, indices: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no split has positive gain."""
    conditions = []
    while not labels[indices].all():
        candidates = [
            _find_best_split(name, values[indices], labels[indices])
            for name, values in features.items()
        ]
        gain, _, condition = max(candidates, key=lambda candidate: candidate[:2])
        if gain <= 0:
            break
        conditions.append(condition)
        indices = indices[condition.holds(features)[indices]]
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition | None]:
    """Return ``(gain, relative margin, condition)`` for the split on one statistic with the highest FOIL gain."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    split_points = np.flatnonzero(np.diff(values) > 0)
    if not len(split_points):
        return 0.0, 0.0, None
    n_covered = np.stack([split_points + 1, len(values) - split_points - 1])
    true_positives = np.stack(
        [cum_positives[split_points], cum_positives[-1] - cum_positives[split_points]]
    )
    gains = true_positives * np.log2(
        np.maximum(true_positives, 1) / n_covered / labels.mean()
    )
    above, best_idx = np.unravel_index(np.argmax(gains), gains.shape)
    low = values[split_points[best_idx]]
    high = values[split_points[best_idx] + 1]
    margin = (high - low) / (abs(high) + abs(low))
    return (
        float(gains[above, best_idx]),
        float(margin),
        Condition(name, bool(above), float((low + high) / 2)),
    )


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    indices: np.ndarray,
) -> Rule:
    """Return the prefix of ``conditions`` that scores best on the given examples, preferring the shortest on ties."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[indices][rule.holds(features)[indices]]
        return int(covered_labels.sum() - (~covered_labels).sum())

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
