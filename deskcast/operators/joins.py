"""Join helpers for tables with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 1_000_000


def skew_safe_left_join(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join ``parents``, unique on ``key``, to ``children`` whose keys may be skewed.

    Adaptive query execution can split skewed partitions on either side of an inner join, but not on
    the right side of a left join. Unmatched parents are therefore found separately, with an anti
    join against the distinct child keys.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def can_broadcast(keys: DataFrame) -> bool:
    """Check whether a narrow key table can be broadcast, using its row count, not an estimate."""
    return keys.count() <= MAX_BROADCAST_KEYS


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a narrow lookup table if small; otherwise rely on a skew-aware shuffle join."""
    return F.broadcast(lookup) if can_broadcast(lookup) else lookup


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose keys are not in ``keys_df``, if that can be done without a shuffle.

    This is an optimization ahead of an aggregation and must not be relied on for correctness. When
    ``keys_df`` has more than ``MAX_BROADCAST_KEYS`` rows, ``df`` is returned unfiltered: a shuffle
    join of raw rows would cost more than aggregating them and would send a hot key to one task.
    """
    if not can_broadcast(keys_df):
        return df
    return df.join(F.broadcast(keys_df.select(*keys)), list(keys), "left_semi")
