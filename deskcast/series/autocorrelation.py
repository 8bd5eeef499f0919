"""Autocorrelation function (ACF) of each series."""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.arrays import make_array_udf, collect_ordered
from deskcast.functions.numbers import Z_95, Z_99
from deskcast.operators.segments import (
    join_series_aggregates,
    aggregate_per_series,
    with_position_and_lags,
)
from deskcast.series.points import SERIES_KEYS

# Maximum number of points collected into a single array.
BLOCK_POINTS = 4096
_FREQUENCIES_PER_BAND = 32


def compute_autocorrelation(
    points: DataFrame, keys: Sequence[str] = SERIES_KEYS, max_lag: int | None = None
) -> DataFrame:
    """Compute the ACF and its significance bands for lags 1 to the length of each series.

    Values are centred on the series mean and lagged products are normalized by the total sum of
    squares, so the ACF is 0 at the last lag. A constant series has a null ACF. Lags beyond
    ``max_lag`` are excluded, and their computation is skipped where that is cheaper.
    """
    last_lag = 2**31 - 2 if max_lag is None else max_lag
    sequenced = with_position_and_lags(points, keys)
    is_short = F.col("n_points") <= BLOCK_POINTS
    acf_blocks = _compute_single_block_acf(
        sequenced.where(is_short), keys, last_lag
    ).unionByName(_compute_multi_block_acf(sequenced.where(~is_short), keys, last_lag))
    # The arrays cover lags 0 to n - 1. Lag 0 is uninformative, so its row is reused for lag n.
    lag = F.col("gap") * BLOCK_POINTS + F.col("pos")
    exploded = acf_blocks.select("*", F.posexplode_outer("curve")).where(
        lag < F.col("n_points")
    )
    result = exploded.select(
        *keys,
        F.when(lag == 0, F.col("n_points")).otherwise(lag).cast("int").alias("lag"),
        F.when(F.isnan("col"), None)
        .when(lag == 0, 0.0)
        .otherwise(F.col("col"))
        .alias("acf"),
        (Z_95 / F.sqrt("n_points")).alias("band95"),
        (Z_99 / F.sqrt("n_points")).alias("band99"),
    )
    return result.where(F.col("lag") <= last_lag)


def _compute_single_block_acf(
    df: DataFrame, keys: Sequence[str], last_lag: int
) -> DataFrame:
    collected = df.groupBy(*keys, "n_points").agg(
        collect_ordered("y", by="ts").alias("values")
    )
    acf = make_array_udf(partial(_correlate_directly, last_lag=last_lag))("values")
    return collected.select(
        *keys, "n_points", F.lit(0).alias("gap"), acf.alias("curve")
    )


def _compute_multi_block_acf(
    df: DataFrame, keys: Sequence[str], last_lag: int
) -> DataFrame:
    """Compute the ACF of long series in blocks, using an FFT distributed over two shuffles.

    Each block is transformed independently. The spectra are grouped by frequency band and
    correlated at every block offset (``gap``), then grouped by offset and inverted to give the
    lags starting at ``gap * BLOCK_POINTS``. The cost is O(n log n), and no task holds a full series.
    """
    series_cols = [*keys, "n_points"]
    norm = F.when(F.min("y") < F.max("y"), F.sqrt(F.var_pop("y") * F.count("y")))
    series_stats = aggregate_per_series(
        df, keys, F.avg("y").alias("mean"), norm.alias("norm")
    )
    normalized = F.try_divide(F.col("y") - F.col("mean"), "norm")
    n_blocks = F.ceil(F.col("n_points") / BLOCK_POINTS)

    blocks = (
        join_series_aggregates(df, series_stats, keys)
        .groupBy(
            *series_cols, F.floor((F.col("position") - 1) / BLOCK_POINTS).alias("block")
        )
        .agg(collect_ordered(normalized, by="position").alias("values"))
        .withColumn("values", make_array_udf(_compute_spectrum)("values"))
    )
    bands = (
        blocks.select(
            *series_cols,
            "block",
            _explode_chunks(F.lit(2 * _FREQUENCIES_PER_BAND), "band"),
        )
        .groupBy(*series_cols, "band")
        .agg(F.flatten(collect_ordered("piece", by="block")).alias("values"))
        .withColumn("values", make_array_udf(_correlate_blocks)("values", n_blocks))
    )
    return (
        bands.select(
            *series_cols,
            "band",
            _explode_chunks((F.size("values") / n_blocks).cast("int"), "gap"),
        )
        .where(F.col("gap") <= last_lag // BLOCK_POINTS)
        .groupBy(*series_cols, "gap")
        .agg(F.flatten(collect_ordered("piece", by="band")).alias("values"))
        .select(
            *series_cols,
            "gap",
            make_array_udf(_invert_spectrum)("values").alias("curve"),
        )
    )


def _explode_chunks(chunk_size: Column, index_col: str) -> Column:
    starts = F.sequence(F.lit(1), F.size("values"), chunk_size)
    chunks = F.transform(starts, lambda start: F.slice("values", start, chunk_size))
    return F.posexplode(chunks).alias(index_col, "piece")


def _correlate_directly(values: np.ndarray, last_lag: int) -> np.ndarray:
    if values.min() == values.max():
        return np.full(len(values), np.nan)
    centred = values - values.mean()
    centred /= np.abs(centred).max()
    products = np.correlate(
        np.pad(centred, (0, min(last_lag, len(values) - 1))), centred, "valid"
    )
    return products / products[0]


def _compute_spectrum(values: np.ndarray) -> np.ndarray:
    """Return the zero-padded FFT of a block as interleaved real and imaginary parts."""
    return np.fft.rfft(values, 2 * BLOCK_POINTS).view(float)


def _correlate_blocks(spectra: np.ndarray, n_blocks: int) -> np.ndarray:
    cross_block_fft = np.fft.fft(
        spectra.view(complex).reshape(n_blocks, -1), 2 * n_blocks, axis=0
    )
    cross_spectra = np.fft.ifft(cross_block_fft * cross_block_fft.conj(), axis=0)
    # Each lag also has a contribution from the next block offset. That is a shift by half the
    # padded length, which flips the sign of every other frequency bin.
    phase_shift = (-1.0) ** np.arange(cross_spectra.shape[1])
    return (
        (cross_spectra[:n_blocks] + phase_shift * cross_spectra[1 : n_blocks + 1])
        .ravel()
        .view(float)
    )


def _invert_spectrum(spectrum: np.ndarray) -> np.ndarray:
    return np.fft.irfft(spectrum.view(complex))[:BLOCK_POINTS]
