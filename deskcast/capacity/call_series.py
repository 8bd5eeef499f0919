"""Time series forecasts of daily calls and hourly steps per desk, independent of the plan."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.functions.dates import hour_start, timestamp_ntz_lit
from deskcast.series import arima, backtest
from deskcast.series.forecasts import with_one_step_forecast

_PER_DESK = arima.ArimaSpec(keys=("desk_id",))
_HOURLY_PER_DESK = arima.ArimaSpec(keys=("desk_id",), spacing=timedelta(hours=1))


def backtest_daily_calls(daily_calls: DataFrame, as_of: datetime) -> DataFrame:
    """Return the walk-forward errors and next-day forecast of each desk's daily calls.

    The ``as_of`` date is excluded because it is incomplete.
    """
    complete_days = daily_calls.where(F.col("call_date") < as_of.date())
    points = complete_days.selectExpr("desk_id", "call_date AS ts", "calls AS y")
    lagged = arima.add_lagged_differences(points, _PER_DESK)
    errors = backtest.compute_backtest_errors(
        backtest.walk_forward(lagged, _PER_DESK), _PER_DESK.keys
    )
    forecasts = with_one_step_forecast(arima.fit(lagged, _PER_DESK), _PER_DESK)
    return forecasts.join(errors, "desk_id").selectExpr(
        "desk_id",
        "n_points",
        "n_predicted",
        "mse",
        "naive_mse",
        "forecast AS next_calls",
    )


def count_hourly_steps(
    steps: DataFrame, items: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the steps opened before ``as_of`` (``y``) per desk and hour (``ts``).

    Steps are pre-aggregated per item, so an item in a retry loop sends one row per hour to the join.
    """
    opened_steps = steps.where(F.col("opened_at") < timestamp_ntz_lit(as_of))
    item_counts = opened_steps.groupBy(
        "item_id", hour_start("opened_at").alias("ts")
    ).count()
    counts_with_desk = item_counts.join(items.select("item_id", "desk_id"), "item_id")
    return counts_with_desk.groupBy("desk_id", "ts").agg(F.sum("count").alias("y"))


def backtest_hourly_steps(hourly_steps: DataFrame) -> DataFrame:
    """Backtest ``count_hourly_steps`` output, refitting on all earlier hours for each test hour."""
    return backtest.walk_forward(
        arima.add_lagged_differences(hourly_steps, _HOURLY_PER_DESK), _HOURLY_PER_DESK
    )
