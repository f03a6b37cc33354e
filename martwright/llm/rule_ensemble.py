"""Sparse rule ensemble (RuleFit), based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Shallow gradient-boosted trees generate candidate rules: each path from a root is a conjunction of thresholds.
Lasso logistic regression then selects and weights a subset, and the result compiles to one column expression.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 64
LEAF_RIDGE = 1.0
TOLERANCE = 1e-5


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return (
            F.col(self.statistic) > self.threshold
            if self.above
            else F.col(self.statistic) <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]
    weight: float

    def column(self) -> Column:
        predicate = reduce(and_, (condition.column() for condition in self.conditions))
        return F.when(predicate, self.weight).otherwise(0.0)

    def __str__(self) -> str:
        return f"{self.weight:+.3f} if {' and '.join(map(str, self.conditions))}"


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float = 0.0
    rules: tuple[Rule, ...] = ()

    def probability(self) -> Column:
        """Return the probability of label 1, computed from columns named after the features."""
        terms = [F.lit(self.intercept), *(rule.column() for rule in self.rules)]
        return 1 / (1 + F.exp(-_balanced_sum(terms)))

    def __str__(self) -> str:
        return "\n".join([f"{self.intercept:+.3f} always", *map(str, self.rules)])


@dataclass(frozen=True)
class RuleLearner:
    """Fits a rule ensemble to an in-memory sample.

    Attributes:
        trees, depth, shrinkage: Boosting parameters. Each tree samples half of the features to diversify the rules.
        min_leaf: Minimum number of rows a rule must cover.
        penalty: L1 regularization strength, relative to the mean log loss. Higher values select fewer rules.
    """

    trees: int = 40
    depth: int = 3
    shrinkage: float = 0.2
    min_leaf: int = 2
    penalty: float = 5e-4
    max_steps: int = 2000
    seed: int = 0

    def fit(
        self, names: Sequence[str], features: np.ndarray, labels: np.ndarray
    ) -> RuleEnsemble:
        """Fit the ensemble. With fewer than two classes, it predicts the smoothed positive rate for every row."""
        log_odds = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return RuleEnsemble(log_odds)
        shortest_by_mask = {}
        for path, mask in sorted(
            self._paths(names, features, labels, log_odds),
            key=lambda node: len(node[0]),
        ):
            shortest_by_mask.setdefault(mask.tobytes(), (path, mask))
        if not shortest_by_mask:
            return RuleEnsemble(log_odds)
        paths, rule_masks = zip(*shortest_by_mask.values())
        intercept, weights = self._lasso(np.column_stack(rule_masks), labels)
        rules = [
            Rule(path, float(weight)) for path, weight in zip(paths, weights) if weight
        ]
        return RuleEnsemble(
            intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
        )

    def _paths(
        self,
        names: Sequence[str],
        features: np.ndarray,
        labels: np.ndarray,
        log_odds: float,
    ) -> Iterator[tuple]:
        """Grow the boosted trees, yielding each non-root node's conditions and the mask of matching rows."""
        thresholds = [_compute_split_thresholds(column) for column in features.T]
        bins = np.array(
            [
                np.searchsorted(bin_edges, column)
                for bin_edges, column in zip(thresholds, features.T)
            ]
        )
        rng = np.random.default_rng(self.seed)
        margin = np.full(len(labels), log_odds)
        for _ in range(self.trees):
            probability = _sigmoid(margin)
            residual = labels - probability
            hessian = probability * (1 - probability)
            sampled_features = rng.permutation(len(names))[: (len(names) + 1) // 2]
            nodes = [((), np.ones(len(labels), bool))]
            while nodes:
                path, mask = nodes.pop()
                split = len(path) < self.depth and self._best_split(
                    bins[sampled_features][:, mask], residual[mask], hessian[mask]
                )
                if not split:
                    margin[mask] += (
                        self.shrinkage
                        * residual[mask].sum()
                        / (hessian[mask].sum() + LEAF_RIDGE)
                    )
                    continue
                feature_idx = sampled_features[split[0]]
                split_bin = split[1]
                for above in (False, True):
                    condition = Condition(
                        names[feature_idx],
                        above,
                        float(thresholds[feature_idx][split_bin]),
                    )
                    non_redundant = [
                        ancestor for ancestor in path if ancestor[:2] != condition[:2]
                    ]
                    nodes.append(
                        (
                            (*non_redundant, condition),
                            mask & ((bins[feature_idx] > split_bin) == above),
                        )
                    )
                    yield nodes[-1]

    def _best_split(
        self, bins: np.ndarray, residual: np.ndarray, hessian: np.ndarray
    ) -> tuple[int, int] | None:
        """Return the feature index and bin with the highest second-order gain, or None if no split reduces the loss."""
        count, grad, hess = (
            np.array([np.bincount(column, weights, BINS) for column in bins]).cumsum(
                axis=1
            )
            for weights in (None, residual, hessian)
        )
        left_score = grad**2 / (hess + LEAF_RIDGE)
        gain = (
            left_score
            + (grad[:, -1:] - grad) ** 2 / (hess[:, -1:] - hess + LEAF_RIDGE)
            - left_score[:, -1:]
        )
        gain[np.minimum(count, len(residual) - count) < self.min_leaf] = 0
        return divmod(int(gain.argmax()), BINS) if gain.max() > TOLERANCE else None

    def _lasso(
        self, rule_masks: np.ndarray, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Run accelerated proximal gradient descent on the centred rules. Duplicate rows become one weighted row."""
        unique_rows, counts = np.unique(
            np.packbits(np.column_stack([rule_masks, labels > 0]), axis=1),
            axis=0,
            return_counts=True,
        )
        unique_rows = np.unpackbits(
            unique_rows, axis=1, count=rule_masks.shape[1] + 1
        ).astype(np.float32)
        sample_weight = (counts / counts.sum()).astype(np.float32)
        target = unique_rows[:, -1].copy()
        means = sample_weight @ unique_rows
        design = unique_rows - means
        design[:, -1] = 1
        step_size = (
            4 / np.linalg.eigvalsh(design.T @ (design * sample_weight[:, None]))[-1]
        )
        soft_threshold = np.append(
            np.full(rule_masks.shape[1], step_size * self.penalty), 0
        ).astype(np.float32)

        weights = lookahead = np.zeros(design.shape[1], np.float32)
        for iteration in range(self.max_steps):
            errors = sample_weight * (
                _sigmoid(np.einsum("pr,r->p", design, lookahead)) - target
            )
            new_weights = lookahead - step_size * np.einsum("p,pr->r", errors, design)
            new_weights = np.sign(new_weights) * np.maximum(
                np.abs(new_weights) - soft_threshold, 0
            )
            delta = new_weights - weights
            weights = new_weights
            if np.abs(delta).max() < TOLERANCE:
                break
            lookahead = weights + iteration / (iteration + 3) * delta
        return float(weights[-1] - means[:-1] @ weights[:-1]), weights[:-1]


def _compute_split_thresholds(column: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values at the quantiles and at the widest gaps, which may separate classes."""
    ordered = np.sort(column)
    distinct = np.unique(ordered)
    quantile_idx = np.searchsorted(
        distinct, ordered[np.arange(1, BINS * 3 // 4) * len(ordered) // (BINS * 3 // 4)]
    )
    gap_idx = np.argsort(-np.diff(distinct), kind="stable")[: BINS // 4]
    lower_idx = np.union1d(quantile_idx[quantile_idx < len(distinct) - 1], gap_idx)
    return np.sort((distinct[lower_idx] + distinct[lower_idx + 1]) / 2)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree to keep the expression depth logarithmic."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]
