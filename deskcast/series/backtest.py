"""Walk-forward backtests that predict each test point from a model refit on all earlier points.

A refit needs only the QR factor of the preceding rows, so all refits of all series come from
updating that factor incrementally instead of rescanning the history for each one.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.functions.metrics import squared_error
from deskcast.operators.splits import with_chronological_split
from deskcast.series import arima
from deskcast.series.arima import DEFAULT_SPEC, ArimaSpec
from deskcast.series.factors import with_prefix_factor
from deskcast.series.points import SERIES_KEYS

TRAIN_FRACTION = 0.66


def fit_expanding_window(
    lagged: DataFrame, spec: ArimaSpec, train_fraction: float
) -> DataFrame:
    """Return each test point with a least-squares model fit on its ``n_history`` earlier points."""
    split = with_chronological_split(lagged, train_fraction)
    test_points = with_prefix_factor(
        split, spec.keys, arima.build_regression_row(spec), spec.width, "is_test"
    )
    fit_inputs = test_points.selectExpr("*", "position - 1 AS n_history", "y AS actual")
    return arima.solve(fit_inputs, spec, "n_history")


def walk_forward(
    lagged: DataFrame,
    spec: ArimaSpec = DEFAULT_SPEC,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """Return ``actual``, ``previous`` and ``predicted`` (null without a model) per test point."""
    return fit_expanding_window(lagged, spec, train_fraction).select(
        *spec.keys,
        "ts",
        "n_history",
        "actual",
        F.col("prev1").alias("previous"),
        arima.predict_one_step(spec).alias("predicted"),
    )


def compute_backtest_errors(
    predictions: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Compute the MSE of the model and of a naive previous-value baseline for each series."""
    actual = F.col("actual")
    predicted = F.col("predicted")
    naive_forecast = F.when(predicted.isNotNull(), F.col("previous"))
    return predictions.groupBy(*keys).agg(
        F.count("*").alias("n_test"),
        F.count(predicted).alias("n_predicted"),
        F.avg(squared_error(actual, predicted)).alias("mse"),
        F.avg(squared_error(actual, naive_forecast)).alias("naive_mse"),
    )
