"""Queries that run each stream to completion by replaying a stored table.

The feed and the output table are written to new directories under ``spark.checkpoint.dir``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskcast.functions.dates import ForecastHorizon
from deskcast.session import make_temp_path
from deskcast.sources.readers import EXTRACT_TIME, read_table
from deskcast.streaming import attempts, calls, observations, plan_batches, reviews
from deskcast.streaming.feeds import replay_as_stream


def stream_daily_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain daily call counts from a feed with late and duplicate records."""
    feed = _feed(spark, folder, "inbound_calls")
    return calls.daily_call_counts(
        feed, make_temp_path(spark, "daily-calls")
    ).catch_up()


def stream_call_band_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Raise an alert when a desk's calls exceed the upper bound of the active forecast."""
    feed = _feed(spark, folder, "inbound_calls")
    published = read_table(spark, folder, "published_forecasts")
    return calls.stream_band_alerts(
        feed, published, make_temp_path(spark, "call-alerts")
    ).catch_up()


def stream_reviewer_productivity(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each desk's daily reviewer count and items per reviewer from the review feed."""
    feed = _feed(spark, folder, "reviews")
    return reviews.daily_productivity(
        feed, make_temp_path(spark, "daily-productivity")
    ).catch_up()


def stream_plan_batches(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Maintain the queue of desks whose current plan batch has no forecast yet."""
    stream = plan_batches.stream_forecast_queue(
        _feed(spark, folder, "monthly_plan"),
        read_table(spark, folder, "published_forecasts"),
        ForecastHorizon(as_of),
        make_temp_path(spark, "forecast-queue"),
    )
    return stream.catch_up()


def stream_series_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Refit and forecast each series whenever a new, late or revised observation arrives."""
    feed = _feed(spark, folder, "series_points")
    return observations.series_forecasts(
        feed, make_temp_path(spark, "series-forecasts")
    ).catch_up()


def _feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return replay_as_stream(read_table(spark, folder, table), table)
