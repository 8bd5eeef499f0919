"""Streaming queries over the inbound calls feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.capacity import history, publications
from deskcast.session import materialize
from deskcast.sources.tables import partition_by_month, partition_by_year
from deskcast.streaming.feeds import TableStream, open_stream_table

_DAILY_KEYS = ["desk_id", "call_date"]


def daily_call_counts(calls: DataFrame, folder: str) -> TableStream:
    """Maintain raw and deduplicated call counts per desk and day."""
    table = open_stream_table(
        calls.sparkSession, folder, partition_by_month("call_date")
    )
    queue_calls = history.filter_queue_calls(calls).select(*_DAILY_KEYS, "call_id")
    distinct_calls = (
        queue_calls.dropna(subset="call_id")
        .dropDuplicates()
        .toDF(*_DAILY_KEYS, "new_id")
    )
    counts = (
        queue_calls.unionByName(distinct_calls, allowMissingColumns=True)
        .groupBy(*_DAILY_KEYS)
        .agg(
            F.count("call_id").alias("calls"), F.count("new_id").alias("distinct_calls")
        )
    )
    return TableStream(
        counts, lambda batch_df: table.upsert(batch_df, _DAILY_KEYS), table, folder
    )


def stream_band_alerts(
    calls: DataFrame, forecasts: DataFrame, folder: str
) -> TableStream:
    """Maintain alerts for days when a desk's calls exceed the effective forecast's upper bound.

    Bounds are computed once from the published ``forecasts`` when the stream is created.
    """
    bands = publications.with_call_band(publications.publication_days(forecasts))
    effective_bands = publications.newest_per_day(
        bands.where(F.col("published_date") <= F.col("forecast_date")), ["calls_upper"]
    )
    bounds = materialize(
        effective_bands.withColumnRenamed("forecast_date", "call_date")
    )
    alerts = open_stream_table(
        calls.sparkSession, folder, partition_by_year("call_date")
    )
    is_exceeded = F.col("calls") > F.round("calls_upper", publications.BOUND_DECIMALS)

    def upsert_batch(batch_df: DataFrame) -> None:
        joined = batch_df.join(bounds, _DAILY_KEYS).select(
            *_DAILY_KEYS, "calls", "batch_id", "calls_upper"
        )
        alerts.upsert(
            joined.withColumn("is_exceeded", is_exceeded),
            _DAILY_KEYS,
            keep="is_exceeded",
        )

    totals = history.aggregate_daily_calls(calls.where(F.col("call_id").isNotNull()))
    return TableStream(totals, upsert_batch, alerts, folder)
