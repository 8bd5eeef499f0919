"""QR factors of each series' regression rows, merged across segments.

The triangular factor R of a QR decomposition is sufficient to solve least squares for any number of
rows, and factoring stacked factors gives the factor of their combined rows (TSQR, Demmel et al.,
2012). Unlike the normal equations, this does not square the condition number, so very smooth series
retain their precision. A ``factor`` is stored as a square matrix in row-major order.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.arrays import make_array_udf, collect_ordered
from deskcast.operators.segments import join_segments
from deskcast.session import limit_arrow_batches


def compute_qr_factor(rows: Column, width: int) -> Column:
    """Compute the R factor of an array of rows of length ``width``, or of an array of factors."""
    return make_array_udf(partial(_compute_flat_factor, width=width))(F.flatten(rows))


def with_prefix_factor(
    df: DataFrame, keys: Sequence[str], values: Column, width: int, flag_col: str
) -> DataFrame:
    """Return each flagged row with the ``factor`` of all preceding ``values`` in its series.

    Once ``flag_col`` is true, it must stay true to the end of the series. Earlier rows contribute
    to the factors but are not returned. Only one factor per segment is shuffled for the merge.
    """
    limit_arrow_batches(df.sparkSession)
    group_cols = [*keys, "segment", flag_col]
    segment_values = df.groupBy(*group_cols).agg(
        collect_ordered(values, by="ts").alias("values")
    )
    sort_key = F.struct("segment", flag_col)
    prefix_factors_udf = make_array_udf(partial(_compute_prefix_factors, width=width))
    initial_factors = (
        segment_values.withColumn("factor", compute_qr_factor(F.col("values"), width))
        .groupBy(*keys)
        .agg(
            collect_ordered(F.struct("segment", flag_col, "factor"), by=sort_key).alias(
                "parts"
            )
        )
        .withColumn("before", prefix_factors_udf(F.flatten("parts.factor")))
        .select(*keys, "before", F.posexplode("parts").alias("number", "part"))
        .where(F.col("part")[flag_col])
        .select(
            *keys,
            "part.segment",
            F.slice("before", F.col("number") * width**2 + 1, width**2),
        )
        .toDF(*keys, "segment", "start")
    )

    passthrough_cols = (f"`{name}`" for name in df.columns if name not in group_cols)
    row = F.struct(*passthrough_cols, values.alias("_values"))
    collected = (
        df.where(flag_col).groupBy(*keys, "segment").agg(collect_ordered(row, by="ts"))
    )
    update_factors_udf = F.arrow_udf(_update_factors_by_row, "array<array<double>>")
    return (
        join_segments(collected.toDF(*keys, "segment", "rows"), initial_factors, keys)
        .withColumn("factor", update_factors_udf("start", F.flatten("rows._values")))
        .select(*keys, "segment", F.inline_outer(F.arrays_zip("rows", "factor")))
        .select(*keys, "segment", "rows.*", "factor")
        .drop("_values")
    )


def _compute_flat_factor(values: np.ndarray, width: int) -> np.ndarray:
    # Zero padding does not affect the factor and keeps it square with fewer rows than columns.
    padded = np.append(values, np.zeros(width * width))
    return np.linalg.qr(padded.reshape(-1, width), mode="r").ravel()


def _compute_prefix_factors(factors: np.ndarray, width: int) -> np.ndarray:
    prefix_factors = [np.zeros(width * width)]
    for factor in factors.reshape(-1, width * width)[:-1]:
        prefix_factors.append(
            _compute_flat_factor(np.append(prefix_factors[-1], factor), width)
        )
    return np.concatenate(prefix_factors)


def _update_factors_by_row(start: pa.Array, values: pa.Array) -> pa.Array:
    """Compute the factor preceding each row, vectorized across all segments in the batch."""
    width = math.isqrt(len(start[0]))
    current = np.array(start.flatten()).reshape(-1, width, width)
    rows = np.asarray(values.flatten()).reshape(-1, 1, width)
    sizes = values.value_lengths().to_numpy() // width
    offsets = np.append(0, sizes.cumsum())
    prefix_factors = np.empty((len(rows), width, width))
    for step in range(sizes.max()):
        active = np.flatnonzero(sizes > step)
        row_indices = offsets[active] + step
        prefix_factors[row_indices] = current[active]
        current[active] = np.linalg.qr(
            np.hstack([current[active], rows[row_indices]]), mode="r"
        )
    factors = pa.FixedSizeListArray.from_arrays(prefix_factors.ravel(), width * width)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), factors.cast(pa.list_(pa.float64()))
    )
