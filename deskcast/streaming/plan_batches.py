"""Streaming forecast queue over the monthly plan feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.capacity.plan import PLAN_METRIC, last_publications
from deskcast.functions.dates import ForecastHorizon
from deskcast.functions.numbers import is_finite
from deskcast.session import materialize
from deskcast.streaming.feeds import TableStream, open_stream_table


def stream_forecast_queue(
    plan: DataFrame, published: DataFrame, horizon: ForecastHorizon, folder: str
) -> TableStream:
    """Track desks whose current batch has no forecast yet, with their plan's horizon coverage.

    Batches are compared with a snapshot of ``published`` taken when the stream is created, so
    each restart also dequeues desks whose forecasts have been published in the meantime.
    """
    is_valid_plan_row = (
        (F.col("metric") == PLAN_METRIC)
        & F.col("month_start").isin(horizon.month_starts)
        & is_finite("plan_value")
    )
    desk_plans = (
        plan.where("is_current")
        .groupBy("desk_id")
        .agg(
            F.max("batch_id").alias("batch_id"),
            F.size(
                F.collect_set(F.when(is_valid_plan_row, F.col("month_start")))
            ).alias("planned_months"),
            F.sum(F.when(is_valid_plan_row, F.col("plan_value"))).alias(
                "horizon_target"
            ),
        )
    )
    last_published = materialize(
        last_publications(published).select("desk_id", "last_batch")
    )
    queue = open_stream_table(plan.sparkSession, folder)
    is_waiting = ~F.col("batch_id").eqNullSafe(F.col("last_batch"))

    def upsert(updates: DataFrame) -> None:
        with_status = updates.join(last_published, "desk_id", "left").withColumn(
            "is_waiting", is_waiting
        )
        queue.upsert(with_status.drop("last_batch"), ["desk_id"], keep="is_waiting")

    if queue.exists():
        upsert(queue.read())
    return TableStream(desk_plans, upsert, queue, folder)
