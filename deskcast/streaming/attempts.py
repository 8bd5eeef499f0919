"""Streaming query over the contact attempts feed."""

from pyspark.sql import DataFrame

from deskcast.operators.joins import broadcast_if_small
from deskcast.priority.eligibility import (
    CallingRules,
    attempt_totals,
    callable_if_untried,
)
from deskcast.session import materialize
from deskcast.sources.tables import partition_by_id_range
from deskcast.streaming.feeds import TableStream, open_stream_table

ITEMS_PER_PARTITION = 65_536


def stream_callable_items(
    attempts: DataFrame, items: DataFrame, rules: CallingRules, folder: str
) -> TableStream:
    """Maintain the table of callable items, removing those that reach the attempt limit.

    State is kept only for items that were initially eligible. Each folder is tied to one set of
    ``items`` and one as-of time, so use a new folder each day.
    """
    candidates = materialize(
        callable_if_untried(items, rules).select("item_id", "desk_id", "approval_date")
    )
    partitioning = partition_by_id_range("item_id", ITEMS_PER_PARTITION)
    table = open_stream_table(attempts.sparkSession, folder, partitioning)

    def upsert_batch(totals: DataFrame) -> None:
        if not table.exists():
            table.replace(
                candidates.selectExpr(
                    "item_id", "desk_id", "bigint(NULL) total_attempts"
                )
            )
        updates = candidates.join(totals, "item_id").selectExpr(
            "item_id",
            "desk_id",
            "total_attempts",
            f"{rules.attempt_condition} AS is_eligible",
        )
        table.upsert(updates, ["item_id"], keep="is_eligible")

    candidate_ids = candidates.select("item_id")
    candidate_attempts = attempts.join(
        broadcast_if_small(candidate_ids), "item_id", "left_semi"
    )
    return TableStream(attempt_totals(candidate_attempts), upsert_batch, table, folder)
