"""Exact-size train/test splits that depend only on the keys, not on row order or partitioning."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskcast.functions.numbers import share_of_count
from deskcast.session import materialize


def with_holdout(df: DataFrame, key: str, test_fraction: float, seed: int) -> DataFrame:
    """Set ``is_test`` on exactly ``test_fraction`` of the rows, rounded up.

    ``key`` must be a unique integer column. The rows with the lowest key hashes form the test set.
    The hash threshold is found one byte at a time from 256-bin histograms (radix select), so the
    rows are neither sorted nor shuffled. Only the keys are materialized, and they are scanned once
    per byte (five times for ten billion rows).
    """
    key_hash = F.xxhash64(F.lit(seed), F.col(key).cast("long"))
    keys_df = materialize(df.select(key))
    candidates, n_remaining = keys_df, None
    for shift in range(56, -1, -8):
        histogram = sorted(
            candidates.groupBy(F.shiftright(key_hash, shift)).count().collect()
        )
        if n_remaining is None:
            n_remaining = math.ceil(
                Fraction(str(test_fraction)) * sum(count for _, count in histogram)
            )
        if n_remaining == 0:
            return df.withColumn("is_test", F.lit(False))
        for prefix, count in histogram:
            if count >= n_remaining:
                break
            n_remaining -= count
        if count == n_remaining:
            break
        candidates = keys_df.where(F.shiftright(key_hash, shift) == prefix)
    return df.withColumn("is_test", F.shiftright(key_hash, shift) <= prefix)


def with_daily_holdout(
    df: DataFrame, keys: Sequence[str], date_col: str, test_fraction: float, seed: int
) -> DataFrame:
    """Set ``is_test`` on exactly ``test_fraction`` of each group's days, rounded up.

    Each group has one row per ``date_col`` value, so the date range bounds the window size.
    """
    hash_window = Window.partitionBy(*keys).orderBy(
        F.xxhash64(F.lit(seed), *keys, date_col), date_col
    )
    full_window = hash_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_test = share_of_count(
        F.count("*").over(full_window), test_fraction, round_up=True
    )
    return df.withColumn("is_test", F.row_number().over(hash_window) <= n_test)


def with_chronological_split(points: DataFrame, train_fraction: float) -> DataFrame:
    """Set ``is_test`` where ``position`` is past the first ``train_fraction`` of the series."""
    n_train = share_of_count(F.col("n_points"), train_fraction)
    return points.withColumn("is_test", F.col("position") > n_train)
