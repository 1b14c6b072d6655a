"""Task-level numerics for fitting a seasonal ARIMA model to a batch of short time series.

Coefficients minimise the conditional sum of squares (Box and Jenkins, 1970) using damped
Gauss-Newton steps. They are parameterised by partial autocorrelations (Monahan, 1984), which keeps
every model stationary and invertible. A ridge penalty shrinks them towards zero, so an
overparameterised model falls back to the plain differenced model.

Arrays hold one series per row. Operations are vectorised, but each row is fitted independently.
"""

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
NOT_CONVERGED = "not_converged"
SHORT_SERIES = "short_series"

MAX_STEPS = 1_000

_MAX_BATCH_VALUES = 100_000
_RIDGE_PENALTY = 8.0
_TOLERANCE = 1e-6


class SarimaOrder(NamedTuple):
    """The model order ``(p, d, q)(P, D, Q, period)``."""

    p: int
    d: int
    q: int
    seasonal_p: int = 0
    seasonal_d: int = 0
    seasonal_q: int = 0
    period: int = 12

    def __str__(self) -> str:
        return "({},{},{})({},{},{},{})".format(*self)

    def polynomials(self) -> list[tuple[int, int, bool]]:
        """Return ``(degree, lag step, is autoregressive)`` for each polynomial of degree > 0."""
        candidates = [
            (self.p, 1, True),
            (self.seasonal_p, self.period, True),
            (self.q, 1, False),
            (self.seasonal_q, self.period, False),
        ]
        return [polynomial for polynomial in candidates if polynomial[0]]

    def difference_lags(self) -> list[int]:
        """Return the lag of each differencing step."""
        return [1] * self.d + [self.period] * self.seasonal_d


def predict_counts(
    series: Sequence[np.ndarray],
    orders: Sequence[SarimaOrder | None],
    horizon: int,
    max_steps: int = MAX_STEPS,
) -> tuple[list[np.ndarray], list[str]]:
    """Return predictions and a fit status for each series, using its corresponding model order.

    A fit that needs more than ``max_steps`` is marked as not converged. A series that has no order
    or cannot be fitted falls back to a naive forecast (the last observed value).
    """
    predictions = [
        np.r_[np.nan, values[:-1], np.repeat(values[-1], horizon)] for values in series
    ]
    statuses = [SHORT_SERIES] * len(series)
    groups: dict[tuple[SarimaOrder, int], list[int]] = {}
    for idx, (values, order) in enumerate(zip(series, orders)):
        if order is not None and len(values) > sum(order.difference_lags()):
            statuses[idx] = NOT_CONVERGED
            if np.isfinite(values).all():
                groups.setdefault((order, len(values)), []).append(idx)

    for (order, n_months), indices in groups.items():
        batch_size = max(1, _MAX_BATCH_VALUES // n_months)
        for batch in (
            indices[i : i + batch_size] for i in range(0, len(indices), batch_size)
        ):
            results = predict(
                np.stack([series[idx] for idx in batch]), order, horizon, max_steps
            )
            for idx, prediction, converged in zip(batch, *results):
                if np.isfinite(prediction[1:]).all():
                    predictions[idx] = prediction
                    statuses[idx] = OK if converged else NOT_CONVERGED
    return predictions, statuses


def predict(
    values: np.ndarray, order: SarimaOrder, horizon: int, max_steps: int = MAX_STEPS
) -> tuple[np.ndarray, np.ndarray]:
    """Return one-step-ahead fitted values followed by ``horizon`` forecasts, and convergence flags.

    The initial months lost to differencing use the previous month's value; the first month is NaN.
    """
    lags = order.difference_lags()
    levels = [values]
    for lag in lags:
        levels.append(levels[-1][:, lag:] - levels[-1][:, :-lag])
    diffs = levels.pop()
    scale = np.sqrt(np.mean(diffs**2, axis=1, keepdims=True))
    params, converged = _fit(diffs / np.where(scale > 0, scale, 1), order, max_steps)

    residuals = _apply_arma_filter(diffs, params, order)
    preds = _apply_arma_filter(
        np.pad(residuals, ((0, 0), (0, horizon))), params, order, invert=True
    )
    for lag in reversed(lags):
        preds = _invert_lag_polynomial(
            np.hstack([levels.pop()[:, :lag], preds]), np.ones((len(preds), 1)), lag
        )

    start = sum(lags)
    preds[:, start : values.shape[1]] -= residuals
    preds[:, 1:start] = values[:, : max(start - 1, 0)]
    preds[:, 0] = np.nan
    return preds, converged


def _fit(
    diffs: np.ndarray, order: SarimaOrder, max_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    n_series = len(diffs)
    n_params = sum(degree for degree, _, _ in order.polynomials())
    params = np.zeros((n_series, n_params))
    damping = np.ones(n_series)
    residuals = diffs.copy()
    active = np.arange(n_series if n_params else 0)

    for _ in range(max_steps):
        if not active.size:
            break
        current = params[active]
        current_residuals = residuals[active]
        jacobian = _jacobian(current_residuals, current, order)
        gradient = (
            jacobian @ current_residuals[..., None]
            + _RIDGE_PENALTY * current[..., None]
        )
        hessian = jacobian @ jacobian.transpose(0, 2, 1)
        hessian += (_RIDGE_PENALTY + damping[active, None, None]) * np.eye(n_params)
        trial = current - np.linalg.solve(hessian, gradient)[..., 0]
        trial_residuals = _apply_arma_filter(diffs[active], trial, order)

        loss = _loss(current_residuals, current)
        trial_loss = _loss(trial_residuals, trial)
        accept = trial_loss <= loss
        params[active[accept]], residuals[active[accept]] = (
            trial[accept],
            trial_residuals[accept],
        )
        damping[active] *= np.where(accept, 0.5, 8)
        active = active[~(accept & (loss - trial_loss <= _TOLERANCE * loss))]
    return params, ~np.isin(np.arange(n_series), active)


def _loss(residuals: np.ndarray, params: np.ndarray) -> np.ndarray:
    return np.sum(residuals**2, axis=1) + _RIDGE_PENALTY * np.sum(params**2, axis=1)


def _apply_arma_filter(
    series: np.ndarray, params: np.ndarray, order: SarimaOrder, invert=False
) -> np.ndarray:
    """Convert differenced values to one-step residuals, or the reverse if ``invert`` is set."""
    for coefficients, _, step, autoregressive in _polynomials(params, order):
        filter_fn = (
            _apply_lag_polynomial
            if autoregressive != invert
            else _invert_lag_polynomial
        )
        series = filter_fn(series, coefficients, step)
    return series


def _jacobian(
    residuals: np.ndarray, params: np.ndarray, order: SarimaOrder
) -> np.ndarray:
    """Return the Jacobian of the residuals, with shape (series, parameter, month)."""
    n_months, blocks = residuals.shape[1], []
    for coefficients, derivative, step, autoregressive in _polynomials(params, order):
        filtered = _invert_lag_polynomial(
            -residuals if autoregressive else residuals, coefficients, step
        )
        lagged = np.zeros((*coefficients.shape, n_months))
        for term, lag in zip(range(coefficients.shape[1]), range(step, n_months, step)):
            lagged[:, term, lag:] = filtered[:, :-lag]
        blocks.append(derivative @ lagged)
    return np.concatenate(blocks, axis=1)


def _polynomials(params: np.ndarray, order: SarimaOrder):
    """Yield each polynomial's coefficients and derivatives, using the Durbin-Levinson recursion."""
    for degree, step, autoregressive in order.polynomials():
        pacf = np.tanh(params[:, :degree])
        params = params[:, degree:]
        coefficients = pacf.copy()
        derivative = np.tile(np.eye(degree), (len(pacf), 1, 1))
        for k in range(1, degree):
            reversed_coefs = coefficients[:, k - 1 :: -1].copy()
            derivative[:, :, :k] -= (
                pacf[:, k, None, None] * derivative[:, :, k - 1 :: -1]
            )
            derivative[:, k, :k] = -reversed_coefs
            coefficients[:, :k] -= pacf[:, k, None] * reversed_coefs
        yield coefficients, derivative * (1 - pacf**2)[..., None], step, autoregressive


def _apply_lag_polynomial(
    series: np.ndarray, coefficients: np.ndarray, step: int
) -> np.ndarray:
    """Apply ``1 - c1 B^step - c2 B^(2 step) - ...``, assuming zeros before the first month."""
    result = series.copy()
    for coefficient, lag in zip(coefficients.T, range(step, series.shape[1], step)):
        result[:, lag:] -= coefficient[:, None] * series[:, :-lag]
    return result


def _invert_lag_polynomial(
    series: np.ndarray, coefficients: np.ndarray, step: int
) -> np.ndarray:
    """Invert `_apply_lag_polynomial`, processing one cycle of ``step`` months at a time."""
    n_series, n_months = series.shape
    cycles = np.hstack([series, np.zeros((n_series, -n_months % step))]).reshape(
        n_series, -1, step
    )
    for cycle in range(1, cycles.shape[1]):
        lagged = cycles[:, cycle - 1 :: -1][:, : coefficients.shape[1]]
        cycles[:, cycle] += np.einsum("sk,skm->sm", coefficients[:, :cycle], lagged)
    return cycles.reshape(n_series, -1)[:, :n_months]
