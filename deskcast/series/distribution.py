"""Summary statistics and kernel density estimates for each series."""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.arrays import make_array_udf, collect_ordered, sum_arrays
from deskcast.operators.segments import join_series_aggregates, aggregate_per_series

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
GRID_POINTS = 1000

# For longer series, each quartile is first bounded using approximate percentiles. The margin is ten
# times the sketch's error, so the bounds always contain both values the quartile is interpolated from.
LONG_SERIES_THRESHOLD = 10_000
_SKETCH_ACCURACY = 10_000
_QUANTILE_MARGIN = 10 / _SKETCH_ACCURACY


def describe(
    df: DataFrame, keys: Sequence[str], column: str, count_as: str
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of a sequenced column.

    Spark's exact percentile keeps each distinct value of a group in memory. In long series, values
    outside the bounds of all three quartiles are first snapped to an adjacent bound. This preserves
    their order, and therefore the quartiles, while leaving under 1% of the distinct values.
    """
    probabilities = [
        p + sign * _QUANTILE_MARGIN for p in QUARTILES.values() for sign in (-1, 1)
    ]
    is_long = F.col("n_points") > LONG_SERIES_THRESHOLD
    value = F.col(column)
    approx_edges = F.percentile_approx(column, probabilities, _SKETCH_ACCURACY).alias(
        "edges"
    )
    with_edges = join_series_aggregates(
        df,
        aggregate_per_series(df.where(is_long), keys, approx_edges),
        keys,
        how="left",
    )
    snapped = F.when(is_long, _snap_to_edges(value, F.col("edges"))).otherwise(value)
    quartiles = F.percentile(snapped, list(QUARTILES.values()))
    return with_edges.groupBy(*keys).agg(
        F.count("ts").alias(count_as),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("std"),
        F.min(column).alias("min"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max(column).alias("max"),
    )


def estimate_density(
    df: DataFrame, keys: Sequence[str], column: str, grid_points: int = GRID_POINTS
) -> DataFrame:
    """Estimate a column's Gaussian kernel density for each non-constant, segmented series.

    The bandwidth follows Scott's rule (1992), and the grid extends half the value range past each
    end. Kernels are summed within each segment, so only the partial sums are merged per series.
    """
    collected = df.groupBy(*keys, "segment").agg(
        collect_ordered(column, by="ts").alias("values")
    )
    # Both consumers below reuse this shuffle, so the values are computed only once.
    segments = collected.hint("rebalance")
    grids = _build_density_grids(segments, keys, grid_points)
    sum_kernels_udf = make_array_udf(partial(_sum_kernels, grid_points=grid_points))
    kernel_sums = (
        join_series_aggregates(segments, grids, keys)
        .withColumn("curve", sum_kernels_udf("values", "start", "step", "bandwidth"))
        .groupBy(*keys, "count", "bandwidth", "start", "step")
        .agg(sum_arrays("curve").alias("curve"))
    )
    normalizer = F.col("count") * F.col("bandwidth") * math.sqrt(2 * math.pi)
    return kernel_sums.select(
        "*", F.posexplode_outer("curve").alias("grid_no", "height")
    ).select(
        *keys,
        "grid_no",
        (F.col("start") + F.col("grid_no") * F.col("step")).alias("x"),
        (F.col("height") / normalizer).alias("density"),
    )


def _build_density_grids(
    segments: DataFrame, keys: Sequence[str], grid_points: int
) -> DataFrame:
    values = segments.selectExpr("*", "segment AS ts", "explode_outer(values) AS value")
    low = F.min("value")
    high = F.max("value")
    count = F.count("value")
    return aggregate_per_series(
        values,
        keys,
        count.alias("count"),
        (F.stddev_samp("value") * F.pow(count, -0.2)).alias("bandwidth"),
        (low - (high - low) / 2).alias("start"),
        (2 * (high - low) / (grid_points - 1)).alias("step"),
    ).where((F.col("step") > 0) & (F.col("bandwidth") > 0))


def _snap_to_edges(value: Column, edges: Column) -> Column:
    last = 2 * len(QUARTILES) - 1
    snapped = F.when(value < edges[0], edges[0]).when(value > edges[last], edges[last])
    for upper in range(1, last, 2):
        snapped = snapped.when(
            (value > edges[upper]) & (value < edges[upper + 1]), edges[upper]
        )
    return snapped.otherwise(value)


def _sum_kernels(
    values: np.ndarray, start: float, step: float, bandwidth: float, grid_points: int
) -> np.ndarray:
    grid = start + step * np.arange(grid_points)
    exponents = np.subtract.outer(values / bandwidth, grid / bandwidth)
    exponents *= exponents
    exponents *= -0.5
    return np.exp(exponents, out=exponents).sum(axis=0)
