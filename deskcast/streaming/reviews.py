"""Streaming productivity metrics over the review feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.capacity.staffing import desk_days, is_full_day
from deskcast.session import materialize
from deskcast.sources.tables import partition_by_month
from deskcast.streaming.feeds import TableStream, open_stream_table

_DAILY_KEYS = ["desk_id", "review_date"]


def daily_productivity(reviews: DataFrame, folder: str) -> TableStream:
    """Compute the number of full-day reviewers and their items per reviewer, by desk and day.

    Their individual counts are stored in ``<folder>/reviewers``. Counts only increase, so
    neither table needs deletes.
    """
    table, reviewer_table = (
        open_stream_table(
            reviews.sparkSession, folder, partition_by_month("review_date"), name
        )
        for name in ("table", "reviewers")
    )

    def upsert(updates: DataFrame) -> None:
        # Materialize because an upsert references its input twice. Only the first reference hits
        # the cached batch; the second would restore, update and commit the aggregation state again.
        full_days = materialize(updates.where(is_full_day()))
        reviewer_table.upsert(full_days, [*_DAILY_KEYS, "reviewer"])
        affected_rows = reviewer_table.read_near(full_days).join(
            full_days, _DAILY_KEYS, "left_semi"
        )
        table.upsert(desk_days(affected_rows), _DAILY_KEYS)

    dated_reviews = reviews.withColumn("review_date", F.to_date("review_ts"))
    distinct_reviews = (
        dated_reviews.select(*_DAILY_KEYS, "reviewer", "item_id")
        .dropna()
        .dropDuplicates()
    )
    item_counts = distinct_reviews.groupBy(*_DAILY_KEYS, "reviewer").agg(
        F.count("*").alias("n_items")
    )
    return TableStream(
        item_counts, upsert, table, folder, side_tables=(reviewer_table,)
    )
