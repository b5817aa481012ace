"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of table lookups: one table per binned feature and one per selected feature
pair. The tables are trained by cyclic boosting: each in turn receives a small update from a depth-2
tree that may only split on that table's features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_LEARNING_RATE = 0.08

# Added to each leaf's curvature (Hessian) to shrink updates for leaves with little data.
_L2_REGULARIZATION = 4.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds contributions for one binned feature or a pair of them."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        """Create a zero-initialized term for ``features``, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(cuts) + 1 for cuts in term_edges])
        )

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(cuts, samples[:, i])
            for i, cuts in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the positive-class probability for each row of a feature matrix."""
        logits = np.full(len(samples), self.intercept)
        for term in self.terms:
            logits += term.table.ravel()[term.cells(samples)]
        return _sigmoid(logits)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    bins: int = 48,
    pair_bins: int = 12,
    pairs: int = 8,
    epochs: int = 60,
) -> AdditiveModel:
    """Fit the main effects, then the top ``pairs`` interactions ranked by gain on the residuals.

    With no training samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    logits = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    main_edges = [_compute_bin_edges(values, bins) for values in samples.T]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    _boost(main_effects, samples, labels, logits, epochs)

    def compute_gain(term: Term) -> float:
        slope, curvature = _build_histograms(term, term.cells(samples), labels, logits)
        return (_fit_tree(slope, curvature, depth=2) * slope).sum()

    pair_edges = [_compute_bin_edges(values, pair_bins) for values in samples.T]
    candidates = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(candidates, key=compute_gain, reverse=True)[:pairs]
    _boost(interactions, samples, labels, logits, epochs // 2)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Compute bin edges midway between adjacent values: half by quantile, half equal-width."""
    uniques = np.unique(values)
    steps = np.linspace(0, 1, bins // 2, endpoint=False)
    targets = np.append(
        np.quantile(values, steps), uniques[0] + steps * (uniques[-1] - uniques[0])
    )
    upper_indices = np.unique(np.searchsorted(uniques, targets, "right"))
    upper_indices = upper_indices[upper_indices < len(uniques)]
    return (uniques[upper_indices - 1] + uniques[upper_indices]) / 2


def _boost(
    terms: list[Term],
    samples: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    epochs: int,
) -> None:
    cells_by_term = [term.cells(samples) for term in terms]
    for _ in range(epochs):
        for term, cells in zip(terms, cells_by_term, strict=True):
            step = _LEARNING_RATE * _fit_tree(
                *_build_histograms(term, cells, labels, logits), depth=2
            )
            term.table[:] += step
            logits += step.ravel()[cells]


def _build_histograms(
    term: Term, cells: np.ndarray, labels: np.ndarray, logits: np.ndarray
) -> list[np.ndarray]:
    """Sum the log-likelihood's gradient (slope) and negative Hessian (curvature) per table cell."""
    predicted = _sigmoid(logits)
    return [
        np.bincount(cells, values, term.table.size).reshape(term.table.shape)
        for values in (labels - predicted, predicted * (1 - predicted))
    ]


def _fit_tree(slope: np.ndarray, curvature: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree over a grid of bins and return the Newton step for each cell."""
    if not depth or slope.size == 1:
        return np.full(
            slope.shape, slope.sum() / (curvature.sum() + _L2_REGULARIZATION)
        )
    # An interaction is not visible in either feature alone, so score its first split jointly
    # with a second one.
    find_split = (
        _find_best_interaction_split
        if depth > 1 and sum(n > 1 for n in slope.shape) == 2
        else _find_best_split
    )
    axis, split = find_split(slope, curvature)
    children = zip(
        np.split(slope, [split], axis), np.split(curvature, [split], axis), strict=True
    )
    return np.concatenate([_fit_tree(*child, depth - 1) for child in children], axis)


def _find_best_split(slope: np.ndarray, curvature: np.ndarray) -> tuple[int, int]:
    candidates = []
    for axis in np.flatnonzero(np.array(slope.shape) > 1):
        other_axes = tuple(other for other in range(slope.ndim) if other != axis)
        g = slope.sum(other_axes).cumsum()
        h = curvature.sum(other_axes).cumsum()
        gains = _split_gain(g[:-1], h[:-1]) + _split_gain(
            g[-1] - g[:-1], h[-1] - h[:-1]
        )
        candidates.append((gains.max(), axis, gains.argmax() + 1))
    return max(candidates)[1:]


def _find_best_interaction_split(
    slope: np.ndarray, curvature: np.ndarray
) -> tuple[int, int]:
    def sum_quadrants(values: np.ndarray) -> np.ndarray:
        sums = values.cumsum(0).cumsum(1)
        top_left = sums[:-1, :-1]
        top = sums[:-1, -1:]
        left = sums[-1:, :-1]
        total = sums[-1, -1]
        return np.stack(
            [top_left, top - top_left, left - top_left, total - top - left + top_left]
        )

    gains = _split_gain(sum_quadrants(slope), sum_quadrants(curvature)).sum(axis=0)
    return 0, gains.max(axis=1).argmax() + 1


def _split_gain(slope: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    return slope**2 / (curvature + _L2_REGULARIZATION)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
