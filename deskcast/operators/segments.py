"""Ordered time series operations that avoid loading a whole series into one task.

A series is identified by ``keys`` and has at most one value ``y`` per ``ts``, a date or timestamp.
It is split into segments spanning ``SEGMENT_STEPS`` times the interval between points. Window
functions over points run within a segment. Cross-segment state (counts, trailing values) is
computed from one summary row per segment and joined back, so points are shuffled only once.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.arrays import collect_ordered
from deskcast.session import repartition_for_compute

SEGMENT_STEPS = 4096


def partition_by_segment(
    points: DataFrame, keys: Sequence[str], interval: timedelta | None = None
) -> DataFrame:
    """Return the keys, ``ts``, ``y`` as a double and ``segment``, partitioned by keys and segment.

    Rows with a null key, ``ts`` or ``y`` are dropped. ``interval`` is the approximate minimum time
    between points, defaulting to a day for dates and a minute for timestamps. It bounds the segment
    size and does not affect results.
    """
    if "segment" in keys:
        raise ValueError(
            "The name segment is taken by the series operators; rename that key."
        )
    columns = [*map(_quote_identifier, keys), "ts"]
    # Explicitly filtering null join keys keeps the plan identical for every consumer of this
    # shuffle, so Spark can reuse the exchange.
    valid_df = points.where(
        " AND ".join(f"{name} IS NOT NULL" for name in (*columns, "y"))
    )
    typed_df = valid_df.selectExpr(*columns, "double(y) AS y")
    is_daily = dict(typed_df.dtypes)["ts"] == "date"
    span = SEGMENT_STEPS * (
        interval or (timedelta(days=1) if is_daily else timedelta(minutes=1))
    )
    epoch_seconds = (
        "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01', CAST(ts AS TIMESTAMP_NTZ))"
    )
    segment = F.expr(f"coalesce(floor({epoch_seconds} / {span.total_seconds()}D), 0)")
    return repartition_for_compute(
        typed_df.withColumn("segment", segment), *keys, "segment"
    )


def with_position_and_lags(
    points: DataFrame,
    keys: Sequence[str],
    depth: int = 0,
    interval: timedelta | None = None,
    **head_exprs: str,
) -> DataFrame:
    """Number the points of each series chronologically and add ``depth`` lag columns.

    Adds ``segment``, ``position`` (1-based), ``n_points`` and the lagged values ``prev1`` to
    ``prev<depth>``, which are null before the start of the series. Each extra keyword argument adds
    a column from a SQL expression over ``head``, the array of the series' first ``depth`` values.
    """
    segmented_df = partition_by_segment(points, keys, interval)
    segment_window = _window_spec_sql([*keys, "segment"], "ts")
    series_window = _window_spec_sql(keys, "segment")
    full_window = (
        f"{series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    # Segments are never empty, so the last ``depth`` values span at most ``depth`` segments.
    lookback_window = (
        f"{series_window} ROWS BETWEEN {max(depth, 1)} PRECEDING AND 1 PRECEDING"
    )

    values = collect_ordered("y", by="ts")
    summaries = segmented_df.groupBy(*keys, "segment").agg(
        # Reference both columns to prevent column pruning, which would cause a second shuffle.
        F.expr("count(ts, y) AS size"),
        F.slice(values, 1, depth).alias("first"),
        F.slice(F.reverse(values), 1, depth).alias("last"),
    )
    segment_context = summaries.selectExpr(
        *map(_quote_identifier, keys),
        "segment",
        f"sum(size) OVER ({series_window}) - size AS offset",
        f"sum(size) OVER ({full_window}) AS n_points",
        f"slice(flatten(collect_list(first) OVER ({full_window})), 1, {depth}) AS head",
        f"slice(flatten(reverse(collect_list(last) OVER ({lookback_window}))), 1, {depth}) AS lead_in",
    ).selectExpr("*", *(f"{sql} AS {name}" for name, sql in head_exprs.items()))

    lags = range(1, depth + 1)
    lagged_df = segmented_df.selectExpr(
        "*",
        f"row_number() OVER ({segment_window}) AS slot",
        *(f"lag(y, {lag}) OVER ({segment_window}) AS prev{lag}" for lag in lags),
    )
    return join_segments(lagged_df, segment_context, keys).selectExpr(
        *map(_quote_identifier, keys),
        "segment",
        "ts",
        "y",
        "offset + slot AS position",
        "n_points",
        *(
            f"coalesce(prev{lag}, get(lead_in, {lag} - slot)) AS prev{lag}"
            for lag in lags
        ),
        *head_exprs,
    )


def aggregate_per_series(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate segmented rows to one row per series, for use with ``join_series_aggregates``."""
    segment_range = F.expr(
        "struct(min_by(segment, ts) AS first, max_by(segment, ts) AS last)"
    )
    return df.groupBy(*keys).agg(*aggregates, segment_range.alias("segments"))


def join_series_aggregates(
    df: DataFrame, aggregates_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``aggregate_per_series`` output to segmented rows, salting the join by segment."""
    per_segment = aggregates_df.withColumn(
        "segment", F.explode(F.sequence("segments.first", "segments.last"))
    )
    return join_segments(df, per_segment.drop("segments"), keys, how)


def join_segments(
    df: DataFrame, per_segment: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join one row per segment. ``df`` is already partitioned and is not reshuffled."""
    return df.join(per_segment.hint("merge"), [*keys, "segment"], how)


def _window_spec_sql(partition_cols: Sequence[str], order_by: str) -> str:
    columns = ", ".join(map(_quote_identifier, partition_cols))
    return (
        f"PARTITION BY {columns} ORDER BY {order_by}"
        if partition_cols
        else f"ORDER BY {order_by}"
    )


def _quote_identifier(name: str) -> str:
    return f"`{name}`"
