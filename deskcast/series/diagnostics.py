"""Diagnostics for fitted ARIMA models."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.arrays import make_batch_udf
from deskcast.functions.numbers import Z_95
from deskcast.series.arima import DEFAULT_SPEC, ArimaSpec


def array_to_columns(array_col: str, names: Sequence[str]) -> list[Column]:
    """Split an array column into one named column per element."""
    return [F.col(array_col)[index].alias(name) for index, name in enumerate(names)]


def compute_information_criteria(
    loglik: Column, n_parameters: Column | int, n_rows: Column
) -> dict[str, Column]:
    """Compute the Akaike, Bayesian and Hannan-Quinn information criteria. Lower is better."""
    return {
        "aic": -2 * loglik + 2 * n_parameters,
        "bic": -2 * loglik + n_parameters * F.ln(n_rows),
        "hqic": -2 * loglik + 2 * n_parameters * F.ln(F.ln(n_rows)),
    }


def fit_summary(models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the coefficients, implied mean difference and information criteria per series."""
    n_rows = F.col("n_points") - spec.depth
    mean_denominator = F.expr(
        " - ".join(["1", *(f"coef[{lag}]" for lag in range(1, spec.p + 1))])
    )
    return models.select(
        *spec.keys,
        "n_points",
        "status",
        *array_to_columns("coef", ["intercept", *spec.weights]),
        F.try_divide(F.col("coef")[0], mean_denominator).alias("mean_diff"),
        "sigma2",
        _compute_loglik(F.col("sigma2"), n_rows).alias("loglik"),
    ).withColumns(compute_information_criteria(F.col("loglik"), spec.p + 2, n_rows))


def coefficient_tests(models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute a z-test against 0 and a 95% confidence interval for each model coefficient."""
    valid_models = models.where(F.col("status") == "ok")
    return explode_z_tests(valid_models, spec.keys, ["intercept", *spec.weights])


def explode_z_tests(
    models: DataFrame, keys: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Explode the ``coef`` and ``std_err`` arrays into one two-sided z-test per term."""
    z_tests_udf = make_batch_udf(
        _compute_z_tests, "z array<double>, p_value array<double>"
    )
    with_tests = models.select(
        "*", F.lit(list(terms)).alias("term"), z_tests_udf("coef", "std_err")
    )
    exploded = with_tests.select(
        *keys, F.inline(F.arrays_zip("term", "coef", "std_err", "z", "p_value"))
    )
    margin = Z_95 * F.col("std_err")
    return exploded.withColumns(
        {"ci_low": F.col("coef") - margin, "ci_high": F.col("coef") + margin}
    )


def roots(models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC) -> DataFrame:
    """Return the roots of each model's lag polynomial, numbered by ascending modulus.

    A complex pair represents an oscillation of ``frequency`` cycles per step. A modulus of 1 or
    less means the differenced series is non-stationary, so forecasts diverge.
    """
    roots_udf = make_batch_udf(
        _compute_roots,
        "modulus array<double>, real_part array<double>, imag_part array<double>",
    )
    model_roots = models.where(F.col("status") == "ok").select(
        *spec.keys, roots_udf("coef")
    )
    zipped = F.arrays_zip("modulus", "real_part", "imag_part")
    sorted_roots = F.sort_array(
        F.filter(zipped, lambda root: root["modulus"].isNotNull())
    )
    return model_roots.select(
        "*", F.posexplode(sorted_roots).alias("index", "root")
    ).select(
        *spec.keys,
        (F.col("index") + 1).alias("root_no"),
        "root.real_part",
        "root.imag_part",
        "root.modulus",
        (F.atan2("root.imag_part", "root.real_part") / (2 * math.pi)).alias(
            "frequency"
        ),
        (F.array_min("modulus") > 1).alias("is_stationary"),
    )


def select_ar_order(models: DataFrame, spec: ArimaSpec = DEFAULT_SPEC) -> DataFrame:
    """Compare AR orders 0 to p on the same rows and flag the lowest AIC, excluding perfect fits."""
    n_rows = F.col("n_points") - spec.depth

    def build_candidate(sigma2: Column, order: Column) -> Column:
        criteria = compute_information_criteria(
            _compute_loglik(sigma2, n_rows), order + 2, n_rows
        )
        return F.struct(
            criteria["aic"].alias("aic"),
            order.alias("ar_order"),
            sigma2.alias("sigma2"),
            criteria["bic"].alias("bic"),
        )

    candidates = models.where(F.col("sigma2") > 0).select(
        *spec.keys, F.transform("sigma2_by_order", build_candidate).alias("candidates")
    )
    is_best = F.col("ar_order") == F.array_min("candidates")["ar_order"]
    return candidates.select("*", F.inline_outer("candidates")).select(
        *spec.keys, "ar_order", "sigma2", "aic", "bic", is_best.alias("is_best")
    )


def _compute_loglik(sigma2: Column, n_rows: Column) -> Column:
    return -n_rows / 2 * (F.ln(2 * math.pi * sigma2) + 1)


def _compute_z_tests(
    coef: np.ndarray, std_err: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    z = np.where(std_err > 0, coef / std_err, np.nan)
    return z, np.vectorize(math.erfc, otypes=[float])(np.abs(z) / math.sqrt(2))


def _compute_roots(coef: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute roots as reciprocal companion matrix eigenvalues; NaN per trailing zero weight."""
    weights = coef[:, 1:]
    degrees = ((weights != 0) * np.arange(1, weights.shape[1] + 1)).max(axis=1)
    ar_roots = np.full(weights.shape, np.nan, complex)
    for degree in np.unique(degrees[degrees > 0]):
        mask = degrees == degree
        companion = np.tile(np.eye(degree, k=-1), (mask.sum(), 1, 1))
        companion[:, 0] = weights[mask, :degree]
        ar_roots[mask, :degree] = 1 / np.linalg.eigvals(companion)
    # Adding 0.0 turns -0.0 into 0.0, which keeps the angle of a negative real root at +pi.
    return np.abs(ar_roots), ar_roots.real + 0.0, ar_roots.imag + 0.0
