"""Out-of-sample forecasts for each series, computed from the model table alone."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.functions.arrays import make_batch_udf
from deskcast.functions.numbers import Z_95
from deskcast.series.arima import DEFAULT_SPEC, ArimaSpec, predict_one_step


def with_one_step_forecast(
    models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add the one-step-ahead ``forecast`` for each series, or null if it has no model."""
    recent_exprs = [f"recent[{lag}]" for lag in range(spec.depth)]
    next_rows = models.selectExpr(
        "*",
        *(f"{expr} AS {name}" for expr, name in zip(recent_exprs, spec.earlier_values)),
        *(
            f"{spec.difference(recent_exprs[lag:])} AS {name}"
            for lag, name in enumerate(spec.lags)
        ),
    )
    return next_rows.select(*models.columns, predict_one_step(spec).alias("forecast"))


def forecast_multi_step(
    models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC, steps: int = 12
) -> DataFrame:
    """Recursively forecast ``steps`` points ahead, with 95% prediction intervals."""
    forecast_udf = make_batch_udf(
        partial(_compute_forecast_and_variance_growth, d=spec.d, steps=steps),
        "path array<double>, growth array<double>",
    )
    paths = models.where(F.col("status") == "ok").select(
        "*", forecast_udf("coef", "recent")
    )
    exploded = paths.select(
        "*", F.posexplode(F.arrays_zip("path", "growth")).alias("index", "at")
    )
    forecast = F.col("at.path")
    std_err = F.sqrt(F.col("sigma2") * F.col("at.growth"))
    return exploded.select(
        *spec.keys,
        (F.col("index") + 1).alias("step"),
        forecast.alias("forecast"),
        std_err.alias("std_err"),
        (forecast - Z_95 * std_err).alias("lower"),
        (forecast + Z_95 * std_err).alias("upper"),
    )


def _compute_forecast_and_variance_growth(
    coef: np.ndarray, recent: np.ndarray, d: int, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forecast path and its variance growth (cumulative squared impulse response)."""
    intercept = np.tile(coef[:, :1], steps)
    impulse = np.eye(1, steps)
    path = _run_ar_recursion(coef[:, 1:], recent[:, ::-1], intercept, d)
    impulse_response = _run_ar_recursion(coef[:, 1:], np.zeros_like(recent), impulse, d)
    return path, np.cumsum(impulse_response * impulse_response, axis=1)


def _run_ar_recursion(
    weights: np.ndarray, levels: np.ndarray, inputs: np.ndarray, d: int
) -> np.ndarray:
    p = weights.shape[1]
    differences = np.diff(levels, d, axis=1)
    for step_input in inputs.T:
        next_diff = step_input + (weights[:, ::-1] * differences[:, -p:]).sum(axis=1)
        differences = np.column_stack([differences, next_diff])
    path = differences[:, p:]
    for order in reversed(range(d)):
        path = np.diff(levels, order, axis=1)[:, -1:] + np.cumsum(path, axis=1)
    return path
