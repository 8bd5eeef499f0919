"""Test least-squares ARIMA models against a per-series NumPy reference."""

import math

import numpy as np
import pytest
from pytest import approx

from deskcast.series import arima, backtest, diagnostics, forecasts
from deskcast.series.arima import ArimaSpec
from deskcast.series.distribution import estimate_density
from tests.brute_force import predict_next_value, fit_least_squares
from tests.support import (
    MONTHLY_SALES,
    assert_same_rows,
    make_random_walk,
    make_series_df,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def sales(spark):
    return arima.add_lagged_differences(make_series_df(spark, {1: MONTHLY_SALES}))


def test_fit_and_forecast_on_monthly_sales(sales):
    models_df = arima.fit(sales)
    summary = diagnostics.fit_summary(models_df).first()
    assert summary[:3] == (1, 36, "ok")
    assert summary[3:10] == approx(
        (49.014374, -1.201207, -0.763247, -0.462942, -0.190935, 0.136667, 14.077857),
        abs=1e-6,
    )
    assert summary.sigma2 == approx(3978.1157)
    assert forecasts.with_one_step_forecast(models_df).first().forecast == approx(
        556.562233
    )


def test_backtest_on_monthly_sales(sales):
    errors = backtest.compute_backtest_errors(backtest.walk_forward(sales)).first()
    assert errors == approx((1, 13, 13, 6393.199140, 17730.518462))


@pytest.mark.parametrize("p, d, days_apart", [(5, 1, 1500), (2, 0, 5000), (3, 2, 300)])
def test_model_orders_match_reference_on_multi_segment_series(spark, p, d, days_apart):
    y = make_random_walk(60, seed=p)
    spec = ArimaSpec(p, d)
    lagged_df = arima.add_lagged_differences(
        make_series_df(spark, {1: y}, days_apart), spec
    )
    models_df = arima.fit(lagged_df, spec)
    coef, _, expected_residuals = fit_least_squares(y, p, d)

    residuals = collect_sorted_tuples(
        arima.compute_residuals(lagged_df, models_df, spec), "ts", "residual"
    )
    assert [value for _, value in residuals] == approx(list(expected_residuals))

    predictions = collect_sorted_tuples(
        backtest.walk_forward(lagged_df, spec), "n_history", "predicted"
    )
    expected_predictions = {
        n: predict_next_value(y[:n], fit_least_squares(y[:n], p, d)[0], d)
        for n in range(39, 60)
    }
    assert dict(predictions) == approx(expected_predictions)

    extended_y = list(y)
    for _ in range(12):
        extended_y.append(predict_next_value(extended_y, coef, d))
    forecast_rows = collect_sorted_tuples(
        forecasts.forecast_multi_step(models_df, spec), "step", "forecast"
    )
    assert [value for _, value in forecast_rows] == approx(extended_y[60:])


def test_supports_single_series_without_key_columns(spark):
    spec = ArimaSpec(keys=())
    lagged_df = arima.add_lagged_differences(
        make_series_df(spark, {1: MONTHLY_SALES}).drop("series_id"), spec
    )
    errors = backtest.compute_backtest_errors(
        backtest.walk_forward(lagged_df, spec), spec.keys
    )
    assert errors.first().mse == approx(6393.199140)


def test_supports_custom_keys_and_integer_values_with_nulls(spark):
    y = np.round(make_random_walk(40) * 1e6)
    sales_df = make_series_df(spark, {1: y}, days=2).selectExpr(
        "'north' AS region", "series_id AS `product no`", "ts", "int(y) AS y"
    )
    nulls_df = sales_df.selectExpr("region", "`product no`", "date_add(ts, 1)", "NULL")
    spec = ArimaSpec(p=7, keys=("region", "product no"))
    lagged_df = arima.add_lagged_differences(sales_df.union(nulls_df), spec)

    forecast_row = forecasts.forecast_multi_step(
        arima.fit(lagged_df, spec), spec, steps=1
    ).first()
    assert forecast_row[:4] == (
        "north",
        1,
        1,
        approx(predict_next_value(y, fit_least_squares(y, p=7)[0])),
    )
    errors = backtest.compute_backtest_errors(
        backtest.walk_forward(lagged_df, spec), spec.keys
    ).first()
    assert (errors.n_test, errors.n_predicted) == (14, 14)


def test_coefficient_p_values_and_roots_match_reference(spark):
    series = {i: make_random_walk(13 + 9 * i, seed=i) for i in range(8)}
    models_df = arima.fit(
        arima.add_lagged_differences(make_series_df(spark, series | {99: [1.0] * 20}))
    )
    coef_tests = diagnostics.coefficient_tests(models_df).collect()
    roots = diagnostics.roots(models_df).orderBy("root_no").collect()
    assert {row.series_id for row in coef_tests + roots} == set(series)

    for series_id, y in series.items():
        coef, predictors, residuals = fit_least_squares(y)
        covariance = np.mean(residuals**2) * np.linalg.inv(predictors.T @ predictors)
        p_values = [
            math.erfc(abs(z) / math.sqrt(2))
            for z in coef / np.sqrt(np.diag(covariance))
        ]
        assert [
            row.p_value for row in coef_tests if row.series_id == series_id
        ] == approx(p_values)

        expected = sorted(
            np.roots([*-coef[:0:-1], 1]), key=lambda z: (abs(z), z.real, z.imag)
        )
        actual = [row for row in roots if row.series_id == series_id]
        assert [complex(row.real_part, row.imag_part) for row in actual] == approx(
            expected
        )
        assert [row.frequency for row in actual] == approx(
            list(np.angle(expected) / 2 / np.pi)
        )
        assert {row.is_stationary for row in actual} == {abs(expected[0]) > 1}


def test_status_flags_short_and_singular_series(spark):
    series = {
        1: [5.0],
        2: make_random_walk(12),
        3: make_random_walk(13),
        4: [7.7] * 40,
        5: [1e6 + 0.1 * i for i in range(40)],
        6: [1.0, 4.0, 2.0] * 13,
        7: [*make_random_walk(20), math.inf, *make_random_walk(20)],
    }
    summary_df = diagnostics.fit_summary(
        arima.fit(arima.add_lagged_differences(make_series_df(spark, series)))
    )
    rows = summary_df.orderBy("series_id").collect()
    assert [row.status for row in rows] == ["short", "short", "ok", *["singular"] * 4]
    assert all(
        (row.status == "ok") == (value is not None) for row in rows for value in row[3:]
    )


def test_steep_trend_with_low_noise_is_not_singular(spark):
    noise = make_random_walk(80)
    lagged_df = arima.add_lagged_differences(
        make_series_df(spark, {1: noise + 1e8 * np.arange(80)})
    )
    model = arima.fit(lagged_df).first()
    assert model.coef[1:] == approx(list(fit_least_squares(noise)[0][1:]), abs=1e-6)


def test_perfect_fits_have_no_error_statistics(spark):
    periodic = [3.0, 9.5, 4.0, 1.0, 8.0, 2.5] * 6
    plateau = [1.0, 5.0, 2.0, 9.0, 4.0, *[7.0] * 20]
    lagged_df = arima.add_lagged_differences(
        make_series_df(spark, {1: periodic, 2: plateau})
    )
    models_df = arima.fit(lagged_df).cache()

    summary_df = diagnostics.fit_summary(models_df)
    assert (
        collect_sorted_tuples(summary_df, "status", "sigma2", "loglik", "aic")
        == [("ok", 0.0, None, None)] * 2
    )
    coef_tests_df = diagnostics.coefficient_tests(models_df)
    assert set(collect_sorted_tuples(coef_tests_df, "std_err", "z", "p_value")) == {
        (0.0, None, None)
    }
    assert (
        collect_sorted_tuples(diagnostics.roots(models_df), "series_id") == [(1,)] * 5
    )
    assert diagnostics.select_ar_order(models_df).isEmpty()
    assert estimate_density(
        arima.compute_residuals(lagged_df, models_df), ["series_id"], "residual"
    ).isEmpty()


def test_predictions_have_no_leakage_from_future_points_or_other_series(spark):
    y = make_random_walk(50)
    perturbed_y = [*y[:40], *(y[40:] * 1000)]

    def get_early_predictions(series):
        predictions_df = backtest.walk_forward(
            arima.add_lagged_differences(make_series_df(spark, series, 200))
        )
        return predictions_df.where("series_id = 1 AND n_history <= 40").drop("actual")

    assert_same_rows(
        get_early_predictions({1: perturbed_y, 2: y}),
        get_early_predictions({1: y}),
        tolerance=0,
    )


def test_rejects_invalid_model_order():
    with pytest.raises(ValueError, match="at least 1"):
        ArimaSpec(p=0)
