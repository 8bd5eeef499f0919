"""Numerical stability tests on smooth series whose normal equations are numerically singular."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pytest import approx

from deskcast.series import arima, backtest, likelihood
from tests.brute_force import predict_next_value
from tests.support import make_series_df, collect_sorted_tuples

T = np.arange(100)
NOISE = np.random.default_rng(0).normal(size=100)
SERIES = {
    1: np.round(1e6 * 1.02**T, 2),
    2: np.round(100 * 1.1**T, 2),
    3: np.round(5e4 + 2e4 * np.sin(2 * np.pi * T / 11.3), 2),
    4: np.r_[0, 1e7, 2e7, 3e7 + NOISE[3:].cumsum()],
    5: 1e4 * T**2 + NOISE,
    6: np.round(1e5 * 1.01**T, 2),
}


def exact(values):
    return np.array([Fraction(value) for value in values])


def solve_by_gaussian_elimination(matrix, rhs):
    """Solve a linear system in rational arithmetic and return the solution and the pivots."""
    augmented = np.column_stack([matrix, rhs])
    pivots = []
    for k in range(len(augmented)):
        pivots.append(augmented[k, k])
        pivot_row = augmented[k] / augmented[k, k]
        augmented -= np.outer(augmented[:, k], pivot_row)
        augmented[k] = pivot_row
    return augmented[:, -1], pivots


def compute_exact_coefficients(y):
    diffs = np.diff(exact(y))
    lags = [diffs[5 - lag : len(diffs) - lag] for lag in range(1, 6)]
    predictors = np.column_stack([exact([1] * len(lags[0])), *lags])
    return solve_by_gaussian_elimination(
        predictors.T @ predictors, predictors.T @ diffs[5:]
    )[0]


def compute_exact_loglik(y, mean, ar_coefs, sigma2):
    ar_poly = exact([1, *-np.array(ar_coefs)])
    centred = np.diff(exact(y)) - Fraction(mean)
    yule_walker = np.zeros((6, 6), object)
    for lag, ar_lag in np.ndindex(6, 6):
        yule_walker[lag, abs(lag - ar_lag)] += ar_poly[ar_lag]
    autocov, _ = solve_by_gaussian_elimination(yule_walker, exact([1, 0, 0, 0, 0, 0]))
    solution, pivots = solve_by_gaussian_elimination(
        autocov[np.abs(np.subtract.outer(range(5), range(5)))], centred[:5]
    )
    sum_squares = centred[:5] @ solution + sum(
        np.convolve(centred, ar_poly, "valid") ** 2
    )
    log_det_term = len(centred) * math.log(2 * math.pi * sigma2) + sum(
        map(math.log, pivots)
    )
    return -(log_det_term + float(sum_squares) / sigma2) / 2


@pytest.fixture(scope="module", params=[1, 300], ids=["one segment", "many segments"])
def lagged(request, spark):
    return arima.add_lagged_differences(
        make_series_df(spark, SERIES, days=request.param)
    ).cache()


def test_fits_match_exact_arithmetic(lagged):
    actual = collect_sorted_tuples(arima.fit(lagged), "series_id", "status", "coef")
    assert actual == [
        (
            series_id,
            "ok",
            approx(
                list(compute_exact_coefficients(y).astype(float)), rel=1e-6, abs=1e-6
            ),
        )
        for series_id, y in SERIES.items()
    ]


def test_backtest_refits_match_exact_arithmetic(lagged):
    actual = collect_sorted_tuples(
        backtest.walk_forward(lagged), "series_id", "n_history", "predicted"
    )
    assert actual == [
        (
            series_id,
            n,
            approx(
                float(
                    predict_next_value(exact(y[:n]), compute_exact_coefficients(y[:n]))
                ),
                rel=0,
                abs=1e-6,
            ),
        )
        for series_id, y in SERIES.items()
        for n in range(66, 100)
    ]


def test_likelihood_fit_converges_and_reports_exact_loglik(lagged):
    fits = likelihood.fit_summary(likelihood.fit(lagged)).orderBy("series_id").collect()
    assert [fit.converged for fit in fits] == [True] * len(SERIES)
    for fit, y in zip(fits, SERIES.values()):
        assert fit.loglik == approx(
            compute_exact_loglik(y, fit.mean_diff, fit[3:8], fit.sigma2), abs=1e-3
        )
