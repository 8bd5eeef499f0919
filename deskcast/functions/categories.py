"""Encoders for categorical columns with a fixed set of levels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def indicator_column_name(prefix: str, level: str) -> str:
    """Return the column name for a level, e.g. ``step_bov_pv`` for ``("step", "BOV-PV")``."""
    return f"{prefix}_{level.lower().replace('-', '_')}"


def one_hot_encode(
    category: Column, levels: Sequence[str], prefix: str, drop_first: bool = False
) -> dict[str, Column]:
    """Return one 0/1 indicator column per level. Null and unknown values encode as all zeros.

    With ``drop_first``, the levels are sorted and the first becomes the all-zero baseline.
    """
    encoded_levels = sorted(levels)[1:] if drop_first else levels
    return {
        indicator_column_name(prefix, level): category.eqNullSafe(level).cast("int")
        for level in encoded_levels
    }


def ordinal_encode(category: str, levels: Sequence[str]) -> Column:
    """Return the value's 1-based index in ``levels``, or null for null and unknown values."""
    return F.nullifzero(F.array_position(F.lit(list(levels)), F.col(category))).cast(
        "int"
    )
