"""Fit ARIMA(p, d, 0) models to all series at once using conditional least squares.

Without a moving-average term, the model regresses each difference on an intercept and its lags
(Box and Jenkins, 1970). Each segment's regression rows are reduced to a small triangular QR factor,
and each model is solved from its series' merged factors, regardless of the series length.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.arrays import make_batch_udf, collect_ordered
from deskcast.operators.segments import (
    join_series_aggregates,
    aggregate_per_series,
    with_position_and_lags,
)
from deskcast.series.factors import compute_qr_factor
from deskcast.series.points import SERIES_KEYS
from deskcast.session import limit_arrow_batches

# A column's residual norm below this fraction of its full norm is rounding error, treated as 0.
_SINGULARITY_TOLERANCE = 1e-13
# Variation below this, relative to the values, is double-precision round-off. This lets a linear
# series be detected as linear even though its decimal increments are not exactly representable.
_ROUNDOFF_TOLERANCE = 2e-15


@dataclass(frozen=True)
class ArimaSpec:
    """Model specification: ``p`` lags of the ``d``-th differences, fitted per ``keys`` group.

    ``spacing`` only controls the segment size; see ``partition_by_segment``.
    """

    p: int = 5
    d: int = 1
    keys: tuple[str, ...] = SERIES_KEYS
    spacing: timedelta | None = None

    def __post_init__(self) -> None:
        if self.p < 1 or self.d < 0:
            raise ValueError(
                "An ARIMA model needs p of at least 1 and d of at least 0."
            )

    @property
    def depth(self) -> int:
        """The number of preceding points required for one prediction."""
        return self.p + self.d

    @property
    def min_points(self) -> int:
        """The minimum number of points that gives more regression rows than coefficients."""
        return self.depth + self.p + 2

    @property
    def width(self) -> int:
        """The number of values in a regression row."""
        return self.p + 3

    @property
    def lags(self) -> list[str]:
        """The column names of the lagged differences, most recent first."""
        return [f"lag{lag}" for lag in range(1, self.p + 1)]

    @property
    def weights(self) -> list[str]:
        """The names of the autoregressive coefficients."""
        return [f"ar{lag}" for lag in range(1, self.p + 1)]

    @property
    def earlier_values(self) -> list[str]:
        """The column names of the lagged values, most recent first."""
        return [f"prev{lag}" for lag in range(1, self.depth + 1)]

    def difference(self, values: Sequence[str]) -> str:
        """Return SQL for the ``d``-th difference at ``values[0]``, given values newest first."""
        coefficients = (
            (-1) ** lag * math.comb(self.d, lag) for lag in range(self.d + 1)
        )
        return f"({' + '.join(f'{coef} * {value}' for coef, value in zip(coefficients, values))})"


DEFAULT_SPEC = ArimaSpec()


def add_lagged_differences(
    points: DataFrame, spec: ArimaSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add the position, difference and lag columns that all model operators take as input.

    ``is_complete`` flags the rows used in the regression: those with ``diff`` and all lags present.
    ``opening`` holds the first p differences of the series.
    """
    head_exprs = [f"get(head, {index})" for index in range(spec.depth)]
    initial_diffs = ", ".join(
        spec.difference(head_exprs[end::-1]) for end in range(spec.d, spec.depth)
    )
    lagged = with_position_and_lags(
        points, spec.keys, spec.depth, spec.spacing, opening=f"array({initial_diffs})"
    )
    value_columns = ["y", *spec.earlier_values]
    diff_columns = ["diff", *spec.lags]
    return lagged.selectExpr(
        "*",
        *(
            f"{spec.difference(value_columns[lag:])} AS {name}"
            for lag, name in enumerate(diff_columns)
        ),
        f"position > {spec.depth} AS is_complete",
    )


def build_regression_row(spec: ArimaSpec) -> Column:
    """Build an array of the constant 1, the lags, the difference and the previous level.

    The level is used to estimate round-off error in the other values. An incomplete row is all
    zeros, so it does not affect the QR factor.
    """
    values = ", ".join(["1D", *spec.lags, "diff", "prev1"])
    return F.expr(f"IF(is_complete, array({values}), array_repeat(0D, {spec.width}))")


def fit(lagged: DataFrame, spec: ArimaSpec = DEFAULT_SPEC) -> DataFrame:
    """Fit one model per series, with the output columns described in ``solve``.

    Forecasts start from ``last_ts`` and ``recent``, which holds the latest values, newest first.
    """
    limit_arrow_batches(lagged.sparkSession)
    latest_columns = {f"last_{name}": name for name in ["y", *spec.earlier_values[:-1]]}
    latest_exprs = {
        alias: f"IF(position = n_points, {name}, NULL)"
        for alias, name in latest_columns.items()
    }
    initial_diff_exprs = {
        f"opening{index}": f"opening[{index}]" for index in range(spec.p)
    }
    segments = lagged.groupBy(*spec.keys, "segment").agg(
        F.count("*").alias("size"),
        collect_ordered(build_regression_row(spec), by="ts").alias("rows"),
        F.max("ts").alias("ts"),
        *(
            F.expr(f"max({sql}) AS {name}")
            for name, sql in (latest_exprs | initial_diff_exprs).items()
        ),
    )
    series = aggregate_per_series(
        segments.withColumn("factor", compute_qr_factor(F.col("rows"), spec.width)),
        spec.keys,
        F.sum("size").alias("n_points"),
        F.max("ts").alias("last_ts"),
        F.array(*map(F.max, latest_columns)).alias("recent"),
        F.array(*map(F.max, initial_diff_exprs)).alias("opening"),
        collect_ordered("factor", by="segment").alias("factor"),
    )
    merged_factors = series.withColumn(
        "factor", compute_qr_factor(F.col("factor"), spec.width)
    )
    return solve(merged_factors, spec, "n_points")


def solve(merged_factors: DataFrame, spec: ArimaSpec, count_column: str) -> DataFrame:
    """Solve least squares from each row's ``factor``, whose point count is in ``count_column``.

    Adds ``status`` ('ok', 'short' or 'singular') and these columns, which are null unless it is
    'ok': ``coef`` (intercept first), ``std_err``, the mean squared residual ``sigma2``, and
    ``sigma2_by_order`` for the models with 0 to p lags fitted on the same rows.
    """
    least_squares_udf = make_batch_udf(
        _solve_least_squares,
        "coef array<double>, std_err array<double>, sigma2 double, sigma2_by_order array<double>",
    )
    is_short = f"{count_column} < {spec.min_points}"
    status = f"CASE WHEN {is_short} THEN 'short' WHEN sigma2 IS NULL THEN 'singular' ELSE 'ok' END"
    solved = merged_factors.select("*", least_squares_udf("factor", F.expr(is_short)))
    return solved.selectExpr("*", f"{status} AS status")


def predict_one_step(spec: ArimaSpec) -> Column:
    """Return the one-step prediction from ``coef`` and a row's lagged differences and values."""
    ar_terms = " + ".join(
        f"coef[{i}] * {lag}" for i, lag in enumerate(spec.lags, start=1)
    )
    # Invert the differencing: subtract the lagged values' terms from the predicted difference.
    return F.expr(
        f"coef[0] + {ar_terms} - {spec.difference(['0', *spec.earlier_values])}"
    )


def compute_residuals(
    lagged: DataFrame, models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute ``fitted`` and ``residual`` for the complete rows of each series that has a model."""
    valid_models = models.where(F.col("status") == "ok").select(
        *spec.keys, "segments", "coef", "sigma2"
    )
    fitted = F.when(F.col("sigma2") > 0, predict_one_step(spec)).otherwise(F.col("y"))
    return (
        join_series_aggregates(lagged.where("is_complete"), valid_models, spec.keys)
        .withColumn("fitted", fitted)
        .transform(as_residuals, spec)
    )


def as_residuals(fitted: DataFrame, spec: ArimaSpec) -> DataFrame:
    """Project lagged rows with a ``fitted`` column to the residuals table schema."""
    residual = F.expr("y - fitted AS residual")
    return fitted.select(
        *spec.keys, "segment", "n_points", "ts", "y", "fitted", residual
    )


def reshape_factors(factors: np.ndarray) -> np.ndarray:
    """Reshape a batch of flattened factors into square matrices."""
    width = math.isqrt(factors.shape[1])
    return factors.reshape(-1, width, width)


def _solve_least_squares(
    factors: np.ndarray, is_short: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Solve a batch of least-squares problems by vectorized back substitution."""
    matrices = reshape_factors(factors)
    column_norms = np.linalg.norm(matrices, axis=1)
    n_coef = matrices.shape[1] - 2
    tolerances = np.maximum(
        _SINGULARITY_TOLERANCE * column_norms,
        _ROUNDOFF_TOLERANCE * column_norms[:, -1:],
    )
    tolerances[:, 0] = 0

    inverse = np.zeros((len(matrices), n_coef, n_coef))
    for k in reversed(range(n_coef)):
        partial_sum = np.einsum("nj,nji->ni", matrices[:, k, :n_coef], inverse)
        inverse[:, k] = (np.eye(n_coef)[k] - partial_sum) / matrices[:, k, k, None]
    # Distance of each predictor from the span of the others, used to detect collinearity.
    orthogonal_norms = 1 / np.linalg.norm(inverse, axis=2)
    is_solvable = (orthogonal_norms > tolerances[:, :n_coef]).all(axis=1)
    is_solvable &= ~is_short & np.isfinite(column_norms).all(axis=1)

    target = matrices[:, : n_coef + 1, n_coef]
    coef = np.einsum("nij,nj->ni", inverse, target[:, :n_coef])
    coef[
        np.abs(coef) * column_norms[:, :n_coef]
        < _SINGULARITY_TOLERANCE * column_norms[:, n_coef, None]
    ] = 0
    rss_by_order = np.cumsum(target[:, :0:-1] ** 2, axis=1)[:, ::-1]
    rss_by_order[rss_by_order <= tolerances[:, n_coef, None] ** 2] = 0
    rss_by_order[~is_solvable] = coef[~is_solvable] = np.nan
    variances = rss_by_order / np.rint(column_norms[:, :1] ** 2)
    return (
        coef,
        np.sqrt(variances[:, -1:]) / orthogonal_norms,
        variances[:, -1],
        variances,
    )
