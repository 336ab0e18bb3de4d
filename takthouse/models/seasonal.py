"""Forecast model for one sensor series: a piecewise linear trend plus daily and weekly seasonality.

This is the additive model of Taylor and Letham, "Forecasting at Scale" (2018), fitted by ridge regression. Outliers
are downweighted, since a single extreme reading can distort a 15-minute mean.
"""

from typing import NamedTuple

import numpy as np

STEPS_PER_DAY = 96
DAILY_HARMONICS = np.arange(1, 5)
WEEKLY_HARMONICS = np.arange(1, 4)

# Trend changepoints, as fractions of the history length relative to its end.
CHANGEPOINTS = np.array([-0.75, -0.5, -0.25])

REWEIGHTING_PASSES = 6
HUBER_LIMIT = 1.5
INTERVAL_COVERAGE = 0.95
INTERVAL_Z_SCORE = 1.96


class SeasonalModel(NamedTuple):
    """Fitted model parameters. Time is measured in 15-minute steps, with the last observation at step 0."""

    history_steps: int
    coefficients: np.ndarray
    uncertainty: np.ndarray
    half_band: float
    train_rmse: float

    def predict(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the point forecast and its lower and upper bounds. The interval widens with leverage."""
        features = _design_matrix(steps, self.history_steps)
        yhat = features @ self.coefficients
        leverage = (
            (features @ self.uncertainty.reshape(features.shape[1], -1)) * features
        ).sum(axis=1)
        margin = self.half_band * np.sqrt(1 + leverage)
        return yhat, yhat - margin, yhat + margin


def fit(steps: np.ndarray, values: np.ndarray) -> SeasonalModel:
    """Fit a model to one series. `steps` must end at 0."""
    history_steps = int(-steps.min())
    features = _design_matrix(steps, history_steps)
    # Scaling by a power of two loses no precision and prevents overflow when squaring large values.
    prescale = np.ldexp(0.5, np.frexp(np.abs(values).max())[1])
    mean = (values / prescale).mean() * prescale
    scale = (values / prescale).std() * prescale or 1.0
    target = (values - mean) / scale
    prior_scales = _prior_scales(history_steps / STEPS_PER_DAY)

    weights, noise_scale = np.ones(len(target)), 1.0
    for _ in range(REWEIGHTING_PASSES):
        coefficients, unscaled_cov = _fit_ridge(
            features, target, weights, noise_scale / prior_scales
        )
        abs_errors = np.abs(target - features @ coefficients)
        noise_scale = max(1.4826 * np.median(abs_errors), 0.01)
        weights = (
            HUBER_LIMIT
            * noise_scale
            / np.maximum(abs_errors, HUBER_LIMIT * noise_scale)
        )
    if np.mean(abs_errors**2) > 1:
        # The robust fit is worse than the mean, so outliers carry signal (e.g. a run flag that is mostly 1). Refit unweighted.
        weights = np.ones(len(target))
        coefficients, unscaled_cov = _fit_ridge(
            features, target, weights, 1 / prior_scales
        )
        abs_errors = np.abs(target - features @ coefficients)

    # In-sample residuals understate the error, so derive the prediction interval from leave-one-out residuals.
    leverage = weights * ((features @ unscaled_cov) * features).sum(axis=1)
    half_width = max(
        np.quantile(abs_errors / np.maximum(1 - leverage, 0.1), INTERVAL_COVERAGE),
        INTERVAL_Z_SCORE * np.median(abs_errors),
    )
    coefficients = coefficients * scale
    coefficients[0] += mean
    return SeasonalModel(
        history_steps,
        coefficients,
        unscaled_cov.ravel(),
        half_width * scale,
        np.sqrt(np.mean(abs_errors**2)) * scale,
    )


def _design_matrix(steps: np.ndarray, history_steps: int) -> np.ndarray:
    scaled_time = (steps / history_steps)[:, None]
    cycles = np.outer(
        steps / STEPS_PER_DAY, np.concatenate([DAILY_HARMONICS, WEEKLY_HARMONICS / 7])
    )
    angles = 2 * np.pi * cycles
    return np.hstack(
        [
            np.ones_like(scaled_time),
            scaled_time,
            np.maximum(scaled_time - CHANGEPOINTS, 0),
            np.sin(angles),
            np.cos(angles),
        ]
    )


def _prior_scales(days: float) -> np.ndarray:
    """Return prior scales in series standard deviations. Trend and weekly priors tighten with under a week of data."""
    seasonal_scales = np.concatenate(
        [1 / DAILY_HARMONICS**2, 0.5 * min(days / 7, 1) ** 2 / WEEKLY_HARMONICS**2]
    )
    return np.concatenate(
        [
            [np.inf, min(days / 7, 1)],
            np.full(len(CHANGEPOINTS), 0.1 * min(days / 7, 1)),
            seasonal_scales,
            seasonal_scales,
        ]
    )


def _fit_ridge(
    features: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    regularization: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    weighted_features = features.T * weights
    unscaled_cov = np.linalg.inv(
        weighted_features @ features + np.diag(regularization**2)
    )
    return unscaled_cov @ (weighted_features @ target), unscaled_cov
