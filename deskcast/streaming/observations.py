"""Streaming forecasts over the series observations feed."""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from deskcast.functions.numbers import is_finite
from deskcast.series import arima
from deskcast.series.forecasts import with_one_step_forecast
from deskcast.series.points import SERIES_KEYS
from deskcast.sources.tables import partition_by_id_range
from deskcast.streaming.feeds import TableStream, open_stream_table

SERIES_PER_PARTITION = 4096

# Spark spends milliseconds on each state entry it passes to Python, regardless of size, so this
# many consecutive ids share a state key. Existing checkpoints depend on this value.
_SERIES_PER_STATE_KEY = 64
# PySpark pads every output row with an empty state row, which costs far more than a point, so pack
# this many points per row. Keep it small: Arrow batches are limited by row count, not by bytes.
_POINTS_PER_ROW = 16
_POINT_DTYPE = np.dtype(
    [("series_id", "<i8"), ("day", "<i4"), ("loaded", "<i8"), ("y", "<f8")]
)

_PointArrays = dict[str, np.ndarray]


def series_forecasts(
    deliveries: DataFrame, folder: str, series_per_partition: int = SERIES_PER_PARTITION
) -> TableStream:
    """Forecast the next value of each series, refitting on every new, late or revised point.

    A late point shifts all subsequent lags, so a changed series is refitted on its full history.
    That history is kept in state, bounded by the date range: 28 bytes per date with a value.
    """
    partitioning = partition_by_id_range("series_id", series_per_partition)
    table = open_stream_table(deliveries.sparkSession, folder, partitioning)

    def refit_and_upsert(points: DataFrame) -> None:
        dated_points = points.selectExpr(
            "series_id", "date_from_unix_date(day) AS ts", "y"
        )
        forecasts = with_one_step_forecast(
            arima.fit(arima.add_lagged_differences(dated_points))
        )
        table.upsert(
            forecasts.select(*SERIES_KEYS, "n_points", "last_ts", "status", "forecast"),
            SERIES_KEYS,
        )

    valid_points = (
        deliveries.where(is_finite("y"))
        .dropna(subset=["series_id", "ts", "loaded_at"])
        .selectExpr(
            "series_id",
            "unix_date(ts) AS day",
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', loaded_at) AS loaded",
            "y",
        )
    )
    # Deduplicate before the shuffle so that a heavily revised series does not cause skew.
    deduplicated = valid_points.mapInPandas(_deduplicate_batches, valid_points.schema)
    keyed_points = deduplicated.selectExpr(
        "*", f"series_id div {_SERIES_PER_STATE_KEY} AS entry"
    )
    changed_series = keyed_points.groupBy("entry").applyInPandasWithState(
        _update_series_state,
        "series_id array<long>, day array<int>, y array<double>",
        ", ".join(f"{name} binary" for name in _POINT_DTYPE.names),
        "update",
        GroupStateTimeout.NoTimeout,
    )
    changed_points = changed_series.selectExpr("inline(arrays_zip(series_id, day, y))")
    return TableStream(changed_points, refit_and_upsert, table, folder)


def _to_point_arrays(rows: pd.DataFrame) -> _PointArrays:
    return {
        name: rows[name].to_numpy(_POINT_DTYPE[name]) for name in _POINT_DTYPE.names
    }


def _get_latest_points(*parts: _PointArrays) -> _PointArrays:
    """Return the most recently loaded point per series and day; ties go to the larger value."""
    points = {
        name: np.concatenate([part[name] for part in parts])
        for name in _POINT_DTYPE.names
    }
    order = np.lexsort([*points.values()][::-1])
    series_ids = points["series_id"][order]
    days = points["day"][order]
    is_latest = np.ones(len(order), bool)
    is_latest[:-1] = (series_ids[:-1] != series_ids[1:]) | (days[:-1] != days[1:])
    return {name: values[order[is_latest]] for name, values in points.items()}


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return (
        pd.DataFrame(_get_latest_points(_to_point_arrays(batch))) for batch in batches
    )


def _update_series_state(
    _: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new points into a key's state and yield all points of the affected series only."""
    state_fields = zip(_POINT_DTYPE.names, state.get if state.exists else repeat(b""))
    points = {
        name: np.frombuffer(values, _POINT_DTYPE[name]) for name, values in state_fields
    }
    changed_ids = np.empty(0, _POINT_DTYPE["series_id"])
    for new_points in map(_to_point_arrays, batches):
        points, changed_ids = _get_latest_points(points, new_points), np.union1d(
            changed_ids, new_points["series_id"]
        )
    state.update(tuple(values.tobytes() for values in points.values()))
    is_changed = np.isin(points["series_id"], changed_ids)
    output_columns = ("series_id", "day", "y")
    yield pd.DataFrame(
        {
            name: _chunk_values(points[name][is_changed].tolist())
            for name in output_columns
        }
    )


def _chunk_values(values: list) -> list[list]:
    return [
        values[start : start + _POINTS_PER_ROW]
        for start in range(0, len(values), _POINTS_PER_ROW)
    ]
