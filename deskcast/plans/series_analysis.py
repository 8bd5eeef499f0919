"""Time series jobs that fit models and compute diagnostics from raw CSV lines or typed points."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.plans.loads import load_dated_series
from deskcast.series import arima, backtest, diagnostics, files, likelihood
from deskcast.series.arima import DEFAULT_SPEC, ArimaSpec
from deskcast.series.autocorrelation import compute_autocorrelation
from deskcast.series.distribution import estimate_density, describe
from deskcast.series.forecasts import with_one_step_forecast
from deskcast.series.points import SERIES_KEYS, first_points
from deskcast.session import materialize
from deskcast.sources.tables import store, store_all


def run_series_analysis(
    lines: DataFrame,
    output_dir: str,
    spec: ArimaSpec = DEFAULT_SPEC,
    exact_likelihood: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Analyse every series in ``lines`` and return an overview with one row per series.

    Overwrites these tables under ``output_dir``: ``points``, ``quarantine``, ``first_points``,
    ``autocorrelation``, ``fit_summary``, ``coefficient_tests``, ``roots``, ``residuals``,
    ``residual_summary``, ``residual_density``, ``backtest`` and finally ``overview``. A series that
    is too short or singular gets a status but no model. Models are fitted by least squares. With
    ``exact_likelihood`` they are then refined by maximum likelihood, and the summary and backtest
    omit entries without a model. Lines contain periods like ``2-07``, or dates in ``date_format``.
    """
    if date_format:
        points = load_dated_series(lines, date_format, output_dir)
    else:
        points = store(files.parse_points(lines), f"{output_dir}/points")
        store(files.get_rejected_lines(lines, points), f"{output_dir}/quarantine")
    lagged = materialize(arima.add_lagged_differences(points, spec))
    all_series = models = materialize(arima.fit(lagged, spec))
    if exact_likelihood:
        models = materialize(likelihood.refine(models))
    build_model_tables = (
        _build_likelihood_tables if exact_likelihood else _build_least_squares_tables
    )

    tables = store_all(
        output_dir,
        first_points=first_points(points),
        autocorrelation=compute_autocorrelation(points),
        roots=diagnostics.roots(models, spec),
        **build_model_tables(lagged, models, spec),
    )
    tables |= store_all(
        output_dir,
        residual_summary=describe(
            tables["residuals"], SERIES_KEYS, "residual", count_as="n_residuals"
        ),
        residual_density=estimate_density(tables["residuals"], SERIES_KEYS, "residual"),
    )
    forecasts = with_one_step_forecast(models, spec).select(
        *SERIES_KEYS, "coef", "forecast"
    )
    overview = (
        all_series.select(*SERIES_KEYS, "n_points", "status")
        .join(forecasts, "series_id", "left")
        .join(tables["residual_summary"], "series_id", "left")
        .join(backtest.compute_backtest_errors(tables["backtest"]), "series_id", "left")
        .select(
            *SERIES_KEYS,
            "n_points",
            "status",
            *diagnostics.array_to_columns("coef", ["intercept", *spec.weights]),
            F.col("std").alias("residual_std"),
            F.col("forecast").alias("next_value"),
            F.zeroifnull("n_predicted").alias("n_predicted"),
            "mse",
        )
    )
    return store(overview, f"{output_dir}/overview")


def run_likelihood_diagnostics(
    points: DataFrame, output_dir: str, spec: ArimaSpec = DEFAULT_SPEC
) -> DataFrame:
    """Fit each series once by maximum likelihood, compute diagnostics, and return the overview.

    Overwrites these tables under ``output_dir``: ``fit_summary``, ``next_values``,
    ``coefficient_tests``, ``roots``, ``residuals``, ``residual_summary``, ``residual_density`` and
    finally ``overview``. Short and singular series are excluded. A fit that did not converge is
    reported with the best estimates found and has no coefficient tests.
    """
    keys = list(spec.keys)
    lagged = materialize(arima.add_lagged_differences(points, spec))
    models = materialize(likelihood.fit(lagged, spec))
    tables = store_all(
        output_dir,
        fit_summary=likelihood.fit_summary(models, spec),
        next_values=with_one_step_forecast(models, spec).select(
            *keys, F.expr("forecast AS next_value")
        ),
        coefficient_tests=likelihood.coefficient_tests(models, spec),
        roots=diagnostics.roots(models, spec),
        residuals=likelihood.residuals(lagged, models, spec),
    )
    tables |= store_all(
        output_dir,
        residual_summary=describe(
            tables["residuals"], keys, "residual", count_as="n_residuals"
        ),
        residual_density=estimate_density(tables["residuals"], keys, "residual"),
    )
    residual_stats = tables["residual_summary"].drop("n_residuals")
    overview = tables["fit_summary"]
    for metrics_df in (
        tables["roots"].groupBy(*keys).agg(F.min("modulus").alias("min_modulus")),
        residual_stats.toDF(
            *keys, *(f"residual_{name}" for name in residual_stats.drop(*keys).columns)
        ),
        tables["residual_density"]
        .groupBy(*keys)
        .agg(F.max("density").alias("peak_density")),
        tables["next_values"],
    ):
        overview = overview.join(metrics_df, keys, "left")
    return store(overview, f"{output_dir}/overview")


def _build_least_squares_tables(
    lagged: DataFrame, models: DataFrame, spec: ArimaSpec
) -> dict[str, DataFrame]:
    return {
        "fit_summary": diagnostics.fit_summary(models, spec),
        "coefficient_tests": diagnostics.coefficient_tests(models, spec),
        "residuals": arima.compute_residuals(lagged, models, spec),
        "backtest": backtest.walk_forward(lagged, spec),
    }


def _build_likelihood_tables(
    lagged: DataFrame, models: DataFrame, spec: ArimaSpec
) -> dict[str, DataFrame]:
    return {
        "fit_summary": likelihood.fit_summary(models, spec),
        "coefficient_tests": likelihood.coefficient_tests(models, spec),
        "residuals": likelihood.residuals(lagged, models, spec),
        "backtest": likelihood.walk_forward(lagged, spec),
    }
