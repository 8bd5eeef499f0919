"""Reference implementations of the time series models, in plain NumPy on a single series."""

import numpy as np


def fit_least_squares(y, p=5, d=1):
    """Fit one series by least squares and return the coefficients, design matrix and residuals."""
    diffs = np.diff(y, d)
    lags = [diffs[p - lag : len(diffs) - lag] for lag in range(1, p + 1)]
    predictors = np.column_stack([np.ones(len(diffs) - p), *lags])
    coef = np.linalg.lstsq(predictors, diffs[p:])[0]
    return coef, predictors, diffs[p:] - predictors @ coef


def predict_next_value(y, coef, d=1):
    predicted_diff = coef[0] + coef[1:] @ np.diff(y, d)[::-1][: len(coef) - 1]
    return predicted_diff - np.diff([*y, 0], d)[-1]


def compute_covariance(ar_coefs, sigma2, size):
    """Return the covariance matrix of ``size`` consecutive values via the Yule-Walker equations."""
    equations = np.eye(len(ar_coefs) + 1)
    for lag in range(len(equations)):
        for ar_lag, coef in enumerate(ar_coefs, start=1):
            equations[lag, abs(lag - ar_lag)] -= coef
    autocovariances = list(
        np.linalg.solve(equations, sigma2 * np.eye(len(equations))[0])
    )
    while len(autocovariances) < size:
        autocovariances.append(
            np.dot(ar_coefs, autocovariances[: -len(ar_coefs) - 1 : -1])
        )
    return np.array(autocovariances)[
        np.abs(np.subtract.outer(range(size), range(size)))
    ]


def compute_exact_loglik(y, mean, *ar_coefs_and_sigma2):
    centred = np.diff(y) - mean
    covariance = compute_covariance(
        ar_coefs_and_sigma2[:-1], ar_coefs_and_sigma2[-1], len(centred)
    )
    quadratic_form = centred @ np.linalg.solve(covariance, centred)
    return -(np.linalg.slogdet(2 * np.pi * covariance)[1] + quadratic_form) / 2


def is_stationary(ar_coefs):
    return np.abs(np.roots([1, *-np.array(ar_coefs)])).max() < 1
