"""Predefined time series queries over a folder of source tables.

Queries that write a table use a new folder under ``spark.checkpoint.dir``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcast.functions.dates import timestamp_ntz_lit
from deskcast.operators.segments import with_position_and_lags
from deskcast.operators.splits import with_chronological_split
from deskcast.series import (
    arima,
    backtest,
    diagnostics,
    files,
    forecasts,
    likelihood,
    points,
)
from deskcast.series.arima import DEFAULT_SPEC
from deskcast.series.autocorrelation import compute_autocorrelation
from deskcast.series.distribution import estimate_density, describe
from deskcast.series.points import SERIES_KEYS
from deskcast.session import make_temp_path
from deskcast.sources.readers import read_table
from deskcast.sources.tables import store


def series_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw CSV lines into typed points and write them to a table."""
    parsed = files.parse_points(read_table(spark, folder, "series_lines"))
    return store(parsed, make_temp_path(spark, "series-points"))


def series_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every CSV line that yields no point, with its rejection reason."""
    lines = read_table(spark, folder, "series_lines")
    rejects = files.get_rejected_lines(lines, files.parse_points(lines))
    return store(rejects, make_temp_path(spark, "series-quarantine"))


def series_revision_upsert(
    spark: SparkSession, folder: str, second_load_from: datetime = datetime(2019, 1, 1)
) -> DataFrame:
    """Build the current points table by upserting two loads, then replaying the second."""
    observations = read_table(spark, folder, "series_points")
    is_second_load = F.col("loaded_at") >= timestamp_ntz_lit(second_load_from)
    table = points.open_points_table(spark, make_temp_path(spark, "current-points"))
    for load_filter in (~is_second_load, is_second_load, is_second_load):
        points.merge_deliveries(table, observations.where(load_filter))
    return table.read()


def series_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each series' missing values, revisions and gaps."""
    return points.build_quality_report(read_table(spark, folder, "series_points"))


def series_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each series."""
    return describe(
        with_position_and_lags(_read_current_points(spark, folder), SERIES_KEYS),
        SERIES_KEYS,
        "y",
        count_as="n_points",
    )


def series_first_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five points of each series."""
    return points.first_points(_read_current_points(spark, folder))


def series_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' autocorrelation at every lag, with significance bands."""
    return compute_autocorrelation(_read_current_points(spark, folder))


def series_difference_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each point with its first difference and five lagged differences."""
    lagged = _read_lagged_points(spark, folder)
    return lagged.select(
        *SERIES_KEYS, "ts", "y", "diff", *DEFAULT_SPEC.lags, "is_complete"
    )


def series_chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split each series chronologically into a training set (the first 66%) and a test set."""
    numbered = with_position_and_lags(_read_current_points(spark, folder), SERIES_KEYS)
    split = with_chronological_split(numbered, backtest.TRAIN_FRACTION)
    return split.select(*SERIES_KEYS, "ts", "y", "position", "is_test")


def arima_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ARIMA(5,1,0) to each series and store the coefficients and fit criteria."""
    return store(
        diagnostics.fit_summary(_fit_models(spark, folder)),
        make_temp_path(spark, "arima-models"),
    )


def arima_coefficient_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each fitted coefficient differs significantly from zero."""
    return diagnostics.coefficient_tests(_fit_models(spark, folder))


def arima_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's AR roots, which indicate cycles and unstable fits."""
    return diagnostics.roots(_fit_models(spark, folder))


def arima_order_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare AR orders 0 to 5 for each series and flag the best."""
    return diagnostics.select_ar_order(_fit_models(spark, folder))


def arima_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each model's in-sample one-step residuals."""
    return _compute_residuals(spark, folder).drop("segment", "n_points")


def arima_residual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for each model's residuals."""
    return describe(
        _compute_residuals(spark, folder),
        SERIES_KEYS,
        "residual",
        count_as="n_residuals",
    )


def arima_residual_density(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the density of each model's residuals on a grid."""
    return estimate_density(_compute_residuals(spark, folder), SERIES_KEYS, "residual")


def arima_next_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the next value of each series."""
    last_y = F.col("recent")[0].alias("last_y")
    forecast = forecasts.with_one_step_forecast(_fit_models(spark, folder))
    return forecast.select(*SERIES_KEYS, "last_ts", last_y, "status", "forecast")


def arima_multi_step_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each series twelve steps ahead, with 95% prediction intervals."""
    return forecasts.forecast_multi_step(_fit_models(spark, folder))


def arima_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test point from a model refitted on all earlier points."""
    return backtest.walk_forward(_read_lagged_points(spark, folder)).drop("previous")


def arima_backtest_error(spark: SparkSession, folder: str) -> DataFrame:
    """Score each series' backtest against a naive last-value baseline."""
    return backtest.compute_backtest_errors(
        backtest.walk_forward(_read_lagged_points(spark, folder))
    )


def arima_likelihood_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Refine each series' model by exact maximum likelihood."""
    return likelihood.fit_summary(
        likelihood.fit(_read_lagged_points(spark, folder))
    ).drop("aic", "bic", "hqic")


def arima_likelihood_coefficient_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether each maximum-likelihood estimate differs significantly from zero."""
    return likelihood.coefficient_tests(
        likelihood.fit(_read_lagged_points(spark, folder))
    )


def arima_likelihood_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum-likelihood models' one-step residuals, starting at the second point."""
    lagged = _read_lagged_points(spark, folder)
    return likelihood.residuals(lagged, likelihood.fit(lagged)).drop(
        "segment", "n_points"
    )


def arima_likelihood_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each test point from a full maximum-likelihood refit on all earlier points."""
    return likelihood.walk_forward(_read_lagged_points(spark, folder)).drop("previous")


def arima_likelihood_backtest_error(spark: SparkSession, folder: str) -> DataFrame:
    """Score each series' maximum-likelihood backtest against a naive last-value baseline."""
    return backtest.compute_backtest_errors(
        likelihood.walk_forward(_read_lagged_points(spark, folder))
    ).drop("n_test")


def _read_current_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.get_current_points(read_table(spark, folder, "series_points"))


def _read_lagged_points(spark: SparkSession, folder: str) -> DataFrame:
    return arima.add_lagged_differences(_read_current_points(spark, folder))


def _fit_models(spark: SparkSession, folder: str) -> DataFrame:
    return arima.fit(_read_lagged_points(spark, folder))


def _compute_residuals(spark: SparkSession, folder: str) -> DataFrame:
    lagged = _read_lagged_points(spark, folder)
    return arima.compute_residuals(lagged, arima.fit(lagged))
