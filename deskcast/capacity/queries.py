"""Predefined capacity queries over a folder of source tables.

Queries that persist a table write it to a new folder under ``spark.checkpoint.dir``.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcast.capacity import history, workload
from deskcast.capacity.call_series import (
    backtest_daily_calls,
    count_hourly_steps,
    backtest_hourly_steps,
)
from deskcast.capacity.hindcast import (
    get_hindcast_cutoff,
    compute_hindcast_errors,
    get_items_as_of,
)
from deskcast.capacity.history import DailyHistory
from deskcast.functions.dates import ForecastHorizon, timestamp_ntz_lit
from deskcast.functions.numbers import finite
from deskcast.session import make_temp_path
from deskcast.sources.readers import EXTRACT_TIME, FolderSource, read_table
from deskcast.sources.tables import ParquetTable, store


def daily_item_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and manual closed items per desk and approval date."""
    return history.aggregate_daily_volume(read_table(spark, folder, "work_items"))


def daily_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count the verification queue's calls per desk and day."""
    return history.aggregate_daily_calls(read_table(spark, folder, "inbound_calls"))


def daily_decision_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count workload decisions and distinct decided items per desk and day."""
    return history.aggregate_daily_decisions(read_table(spark, folder, "decisions"))


def monthly_item_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count closed items and working days per desk and month, for comparison with the plan."""
    return history.aggregate_monthly_volume(daily_item_volume(spark, folder))


def daily_share_of_month(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compute each day's share of monthly volume for completed months."""
    return history.compute_daily_shares(daily_item_volume(spark, folder), as_of)


def trailing_manual_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each desk's share of manual items over a trailing 28-day window."""
    return history.compute_manual_rates(daily_item_volume(spark, folder))


def capacity_hindcast_error(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backtest the random forest and baseline forecasts on the last three completed months."""
    items, closures = (
        read_table(spark, folder, name) for name in ("work_items", "item_closures")
    )
    volume_at_cutoff = history.aggregate_daily_volume(
        get_items_as_of(items, closures, get_hindcast_cutoff(as_of))
    )
    return compute_hindcast_errors(
        _load_daily_history(spark, folder).with_stored_volume(), as_of, volume_at_cutoff
    )


def daily_workload_refresh(
    spark: SparkSession, folder: str, second_load_from: datetime = datetime(2019, 10, 1)
) -> DataFrame:
    """Build the table of daily calls and decisions, then incrementally load the later rows."""
    calls, decisions = (
        read_table(spark, folder, name) for name in ("inbound_calls", "decisions")
    )
    is_second_load = F.col("loaded_at") >= timestamp_ntz_lit(second_load_from)
    summary = workload.DailyWorkload(spark, make_temp_path(spark, "daily-workload"))
    for load_id, predicate in {
        "first": ~is_second_load,
        "second": is_second_load,
    }.items():
        summary.apply(calls.where(predicate), decisions.where(predicate), load_id)
    return summary.table.read()


def approx_monthly_decided_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct items decided per desk and month from stored daily sketches."""
    sketches = workload.build_daily_item_sketches(
        read_table(spark, folder, "decisions")
    )
    return workload.estimate_monthly_decided_items(
        store(sketches, make_temp_path(spark, "item-sketches"))
    )


def call_volume_backtest(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backtest and forecast each desk's daily calls with the ARIMA model."""
    return backtest_daily_calls(daily_call_volume(spark, folder), as_of)


def hourly_step_walk_forward(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Backtest hour-ahead forecasts of the workflow steps that arrive at each desk."""
    steps, items = (
        read_table(spark, folder, name) for name in ("item_steps", "work_items")
    )
    return backtest_hourly_steps(count_hourly_steps(steps, items, as_of)).drop(
        "previous"
    )


def _load_daily_history(spark: SparkSession, folder: str) -> DailyHistory:
    return DailyHistory.of(FolderSource(spark, folder))
