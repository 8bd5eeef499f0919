"""Efficient preparation of MLlib input for reproducible seeded training."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_PARTITIONS = 4
_ROWS_PER_PARTITION = 100_000


def feature_array(columns: Sequence[str]) -> Column:
    """Combine non-null numeric columns into an array of doubles."""
    values = ", ".join(f"double(`{name}`)" for name in columns)
    return F.expr(f"array({values})")


def with_feature_vector(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector from non-null numeric columns. Faster than ``VectorAssembler``."""
    return df.withColumn("features", array_to_vector(feature_array(columns)))


def repartition_for_training(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Deterministically repartition and sort ``n_rows`` rows by their unique ``keys``.

    MLlib generates random numbers per partition, so a seeded model is reproducible only if every
    partition holds the same rows in the same order, regardless of the cluster or input file layout.
    """
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_rows / _ROWS_PER_PARTITION))
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
