"""ARIMA models refined by exact maximum likelihood.

Least squares conditions on the first p differences; the exact likelihood also models them, which
matters for short series. It depends only on those initial differences and the same QR factor as
least squares. Spark therefore runs the same aggregation, and each fit, including each backtest
refit, iterates on a few dozen values regardless of series length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.arrays import make_batch_udf
from deskcast.operators.segments import join_series_aggregates
from deskcast.series import arima, backtest
from deskcast.series.arima import DEFAULT_SPEC, ArimaSpec
from deskcast.series.diagnostics import (
    compute_information_criteria,
    array_to_columns,
    explode_z_tests,
)
from deskcast.series.newton import maximize_likelihood, shorter_predictors
from deskcast.session import repartition_for_compute


def fit(lagged: DataFrame, spec: ArimaSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit a model with enforced stationarity for each series that has a least-squares model.

    Like the output of ``arima.fit``, the result can be used for forecasts and roots. It adds
    ``mean_diff``, ``loglik`` and ``converged``; the first ``std_err`` is for the mean difference.
    """
    # Each Python operator in a task uses its own worker, so run the optimizer in a separate stage.
    # The models are already partitioned by the keys, so Spark would skip a shuffle on those alone.
    return refine(
        repartition_for_compute(arima.fit(lagged, spec), *spec.keys, "n_points")
    )


def refine(models: DataFrame) -> DataFrame:
    """Maximize the likelihood starting from each least-squares model; drop rows without one."""
    maximize_udf = make_batch_udf(
        maximize_likelihood,
        "mean_diff double, coef array<double>, std_err array<double>, sigma2 double,"
        " loglik double, converged boolean",
    )
    passthrough_cols = models.drop(
        "coef", "std_err", "sigma2", "sigma2_by_order"
    ).columns
    valid_models = models.where(F.col("status") == "ok")
    return valid_models.select(
        *passthrough_cols,
        maximize_udf("factor", "opening", "coef", F.col("sigma2") == 0),
    )


def fit_summary(models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the estimates, convergence flag and information criteria per series."""
    estimates = models.select(
        *spec.keys,
        "n_points",
        "mean_diff",
        *_get_ar_weight_columns(spec),
        "sigma2",
        "loglik",
        "converged",
    )
    n_differences = F.col("n_points") - spec.d
    return estimates.withColumns(
        compute_information_criteria(F.col("loglik"), spec.p + 2, n_differences)
    )


def coefficient_tests(models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute z-tests for converged models, using standard errors from the likelihood's Hessian."""
    estimates = F.array("mean_diff", *_get_ar_weight_columns(spec))
    converged = models.where("converged").withColumn("coef", estimates)
    return explode_z_tests(converged, spec.keys, ["mean_diff", *spec.weights])


def residuals(
    lagged: DataFrame, models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the ``fitted`` value and ``residual`` for every point that has a difference.

    The first p differences use the model's best predictor for the number of lags available.
    """
    predictors_udf = make_batch_udf(shorter_predictors, "predictors array<double>")
    predictors = models.select(
        *spec.keys, "segments", predictors_udf("mean_diff", "coef")
    )
    n_lags = F.least(F.col("position") - spec.d - 1, F.lit(spec.p)).cast("int")
    return (
        join_series_aggregates(
            lagged.where(F.col("position") > spec.d), predictors, spec.keys
        )
        .fillna(0.0, spec.lags)
        .withColumn(
            "coef", F.slice("predictors", n_lags * (spec.p + 1) + 1, spec.p + 1)
        )
        .withColumn("fitted", arima.predict_one_step(spec))
        .transform(arima.as_residuals, spec)
    )


def walk_forward(
    lagged: DataFrame,
    spec: ArimaSpec = DEFAULT_SPEC,
    train_fraction: float = backtest.TRAIN_FRACTION,
) -> DataFrame:
    """Return the expanding-window refit and its prediction for each test point that has a model."""
    return refine(backtest.fit_expanding_window(lagged, spec, train_fraction)).select(
        *spec.keys,
        "ts",
        "n_history",
        "actual",
        F.col("prev1").alias("previous"),
        "mean_diff",
        *_get_ar_weight_columns(spec),
        "converged",
        arima.predict_one_step(spec).alias("predicted"),
    )


def _get_ar_weight_columns(spec: ArimaSpec) -> list[Column]:
    return array_to_columns("coef", ["intercept", *spec.weights])[1:]
