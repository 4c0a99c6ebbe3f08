"""Linear, ridge, lasso and elastic-net models with an intercept."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection
from dataclasses import asdict, astuple, dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.constants import create_literal_df
from kerbline.models.design import INTERCEPT, Design, feature_of, parse_level
from kerbline.models.moments import Moments
from kerbline.models.solver import minimise_penalised_quadratic
from kerbline.models.wide import fit_sparse
from kerbline.sources import storage

log = logging.getLogger(__name__)

# A variance this small relative to the squared mean is rounding error in a constant column.
_ZERO_VARIANCE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Penalty:
    """Regularisation parameters, equivalent to MLlib's ``regParam`` and ``elasticNetParam``.

    Let ``b`` be the weights scaled by their features' standard deviations and ``s`` the label's
    standard deviation. A fit minimises
    ``MSE / 2 + strength * (l1_share * sum|b| + (1 - l1_share) * sum(b * b) / (2 * s))``.
    """

    strength: float = 0.0
    l1_share: float = 0.0

    def __post_init__(self) -> None:
        if self.strength < 0 or not 0 <= self.l1_share <= 1:
            raise ValueError(
                f"strength must be at least 0 and l1_share from 0 to 1, got {self}"
            )


LEAST_SQUARES = Penalty()
LASSO = Penalty(strength=1.0, l1_share=1.0)
RIDGE = Penalty(strength=1.0, l1_share=0.0)
ELASTIC_NET = Penalty(strength=1.0, l1_share=0.5)


@dataclass(frozen=True)
class LinearModel:
    """Weights and training means by term, on the original feature scale.

    A model fitted on no rows, or on values whose squares overflow, has no terms and predicts null.
    """

    design: Design
    train_rows: int = 0
    weights: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    train_rmse: float | None = None
    objective: float | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        saved = storage.read_json(spark, path)
        if saved is None:
            raise FileNotFoundError(f"there is no saved model at {path}")
        label, measures, categories = saved.pop("design").values()
        return cls(Design(label, tuple(measures), tuple(categories)), **saved)

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, path, asdict(self))

    def level_weights(self, category: str) -> dict[str, float]:
        """Return the weight of each level of a categorical feature seen in training."""
        category_terms = (term for term in self.weights if feature_of(term) == category)
        return {parse_level(term): self.weights[term] for term in category_terms}

    def figures(self) -> dict:
        """Return the training summary metrics, keyed by the names used in reports."""
        return {
            "train_rows": self.train_rows,
            "train_rmse": self.train_rmse,
            "objective": self.objective,
            "intercept": self.weights.get(INTERCEPT),
            "kept_features": sum(
                w != 0 for term, w in self.weights.items() if term != INTERCEPT
            ),
        }

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [
            {"term": term, "train_mean": self.means[term], "weight": weight}
            for term, weight in self.weights.items()
        ]
        return create_literal_df(
            spark, rows, "term string, train_mean double, weight double"
        )


def fit(
    moments: Moments,
    penalty: Penalty = LEAST_SQUARES,
    without: Collection[str] = (),
    baselines: Collection[str] | None = None,
) -> LinearModel:
    """Fit a linear model from precomputed moments. Only wide designs rescan the trips.

    Constant features, the features in ``without`` and the ``baselines`` get a weight of exactly 0.
    ``baselines`` are the reference-level indicators, by default each category's least frequent.
    """
    if not moments.rows:
        return LinearModel(moments.design)
    *terms, _ = moments.terms
    means = (
        np.array([moments.sums[INTERCEPT, term] for term in moments.terms])
        / moments.rows
    )
    mean_squares = (
        np.array([moments.sums[term, term] for term in moments.terms]) / moments.rows
    )
    if overflowed := [
        term for term, value in zip(moments.terms, mean_squares) if np.isinf(value)
    ]:
        log.warning("the squares of %s overflow, so no model is fitted", overflowed)
        return LinearModel(moments.design, moments.rows)
    variances = mean_squares - means**2
    stddevs = np.sqrt(
        np.where(variances > _ZERO_VARIANCE_TOLERANCE * means**2, variances, 0.0)
    )
    label_stddev = stddevs[-1]

    baselines = _find_rarest_levels(moments) if baselines is None else baselines
    free_idx = [
        idx
        for idx, term in enumerate(terms)
        if label_stddev and stddevs[idx]
        if term not in baselines and feature_of(term) not in without
    ]
    l1 = penalty.strength * penalty.l1_share
    l2 = (penalty.strength - l1) / label_stddev if label_stddev else 0.0
    if not free_idx:
        scaled_weights, mse = np.zeros(0), label_stddev**2
    elif moments.wide_rows is None:
        scaled_weights, mse = _solve_directly(moments, stddevs, free_idx, l1, l2)
    else:
        raw_weights, mse = fit_sparse(
            moments, [terms[idx] for idx in free_idx], *astuple(penalty)
        )
        scaled_weights = raw_weights * stddevs[free_idx]

    weights = np.zeros(len(terms))
    weights[free_idx] += scaled_weights / stddevs[free_idx]
    weights[0] = means[-1] - weights @ means[:-1]
    return LinearModel(
        design=moments.design,
        train_rows=moments.rows,
        weights=dict(zip(terms, weights.tolist())),
        means=dict(zip(terms, means.tolist())),
        train_rmse=math.sqrt(mse),
        objective=float(
            mse / 2
            + l1 * np.abs(scaled_weights).sum()
            + l2 * scaled_weights @ scaled_weights / 2
        ),
    )


def _solve_directly(
    moments: Moments, stddevs: np.ndarray, free_idx: list[int], l1: float, l2: float
) -> tuple[np.ndarray, float]:
    """Return the free terms' weights, scaled by their standard deviations, and the MSE."""
    means = moments.mean_products[0]
    covariance = moments.mean_products - np.outer(means, means)
    correlation = covariance[np.ix_(free_idx, free_idx)] / np.outer(
        stddevs[free_idx], stddevs[free_idx]
    )
    label_cov = covariance[free_idx, -1] / stddevs[free_idx]
    scaled_weights = minimise_penalised_quadratic(
        correlation + l2 * np.eye(len(free_idx)), label_cov, l1
    )
    mse = (
        stddevs[-1] ** 2
        - 2 * scaled_weights @ label_cov
        + scaled_weights @ correlation @ scaled_weights
    )
    return scaled_weights, max(mse, 0.0)


def _find_rarest_levels(moments: Moments) -> set[str]:
    """Return each category's least frequent indicator; ties go to the lexicographically last."""
    baselines = set()
    for category in moments.design.categories:
        category_terms = (
            term for term in reversed(moments.terms) if feature_of(term) == category
        )
        baselines.add(min(category_terms, key=lambda term: moments.sums[term, term]))
    return baselines
