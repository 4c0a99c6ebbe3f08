"""Solve a fit's quadratic objective, with one unknown per term regardless of the row count."""

import numpy as np

# Directions whose relative variance is below this threshold are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11
_TOLERANCE = 1e-9
_MAX_SWEEPS = 10_000


def minimise_penalised_quadratic(
    hessian: np.ndarray, linear_coeffs: np.ndarray, l1: float
) -> np.ndarray:
    """Return the ``b`` minimising ``b'Hb / 2 - linear_coeffs'b + l1 * sum(|b|)`` for Hessian H.

    If ``l1`` is zero, return the minimum-norm solution, so collinear features share their weight.
    Otherwise, coordinate descent (Friedman, Hastie and Tibshirani, 2010) selects the active set.
    """
    if not l1:
        return (
            np.linalg.pinv(hessian, _COLLINEARITY_TOLERANCE, hermitian=True)
            @ linear_coeffs
        )
    weights = np.zeros_like(linear_coeffs)
    tolerance = _TOLERANCE * max(l1, np.abs(linear_coeffs).max(initial=0))
    for _ in range(_MAX_SWEEPS):
        neg_gradient = linear_coeffs - hessian @ weights
        kkt_violation = np.where(
            weights,
            np.abs(neg_gradient - l1 * np.sign(weights)),
            np.abs(neg_gradient) - l1,
        )
        violating_terms = np.flatnonzero(kkt_violation > tolerance)
        if not violating_terms.size:
            return weights
        for term in violating_terms:
            weights[term] = 0.0
            residual_cov = linear_coeffs[term] - hessian[term] @ weights
            weights[term] = (
                np.sign(residual_cov)
                * max(abs(residual_cov) - l1, 0.0)
                / hessian[term, term]
            )
        _optimise_active_set(weights, hessian, linear_coeffs, l1)
    raise ArithmeticError("the penalised fit did not converge")


def _optimise_active_set(
    weights: np.ndarray, hessian: np.ndarray, linear_coeffs: np.ndarray, l1: float
) -> None:
    """Jointly optimise the non-zero weights in place, dropping any that reach zero.

    A feature's indicators are nearly collinear, so coordinate descent alone converges slowly. Under
    exact collinearity, the small damping term gives a very large step, truncated at a zero crossing.
    """
    step_size = 0.0
    while step_size < 1.0:
        active = np.flatnonzero(weights)
        active_hessian = hessian[np.ix_(active, active)]
        start = weights[active]
        neg_gradient = (
            linear_coeffs[active] - l1 * np.sign(start) - active_hessian @ start
        )
        step = np.linalg.solve(
            active_hessian + _COLLINEARITY_TOLERANCE * np.eye(active.size), neg_gradient
        )
        crosses_zero = start * (start + step) < 0
        step_to_zero = np.divide(
            -start, step, out=np.full_like(start, np.inf), where=crosses_zero
        )
        step_size = step_to_zero.min(initial=1.0)
        weights[active] = np.where(
            step_to_zero <= step_size, 0.0, start + step_size * step
        )
