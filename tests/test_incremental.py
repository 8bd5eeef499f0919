"""Incremental loads and micro-batches lose no data, and their reads do not grow with history."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from deskcast.capacity.history import VERIFICATION_QUEUE, WORKLOAD_DECISION_TYPES
from deskcast.capacity.workload import DailyWorkload
from deskcast.sources.readers import read_table
from deskcast.sources.tables import ParquetTable
from deskcast.streaming import calls, observations, reviews
from deskcast.streaming.feeds import read_feed, replay_as_stream
from tests.support import (
    AS_OF,
    make_arrow_table,
    make_source_df,
    stop_before_commit,
    collect_sorted_tuples,
)

TODAY = AS_OF.date()


def make_fact_row(day: date, record_id: int) -> dict:
    """Build a row valid for the call, decision, review and series tables (one series per month)."""
    return {
        **dict.fromkeys(("call_id", "decision_id", "item_id"), record_id),
        **dict.fromkeys(("call_date", "submit_date", "ts"), day),
        "queue": VERIFICATION_QUEUE,
        "submission_type": WORKLOAD_DECISION_TYPES[0],
        "review_ts": datetime(day.year, day.month, day.day),
        "reviewer": "made-up login",
        "series_id": observations.SERIES_PER_PARTITION * (12 * day.year + day.month),
        "y": float(record_id),
    }


def make_fact_history(days: int) -> list[dict]:
    return [
        make_fact_row(TODAY - timedelta(days_ago), record_id)
        for days_ago in range(days)
        for record_id in range(12)
    ]


@pytest.fixture
def stored_rows_read(monkeypatch):
    """Record the row count of each ParquetTable read, before any filter is applied."""
    row_counts, original_read = [], ParquetTable._read

    def counting_read(table, folders):
        row_counts.append(original_read(table, folders).count())
        return original_read(table, folders)

    monkeypatch.setattr(ParquetTable, "_read", counting_read)
    return row_counts


def load(spark, output_dir, delivery_id, rows):
    workload = DailyWorkload(spark, str(output_dir))
    workload.apply(
        *(
            make_source_df(spark, table, rows)
            for table in ("inbound_calls", "decisions")
        ),
        delivery_id,
    )
    return workload.table


def test_interrupted_load_can_be_retried_after_later_loads(spark, tmp_path):
    day1, day2, day3 = (date(2019, 10, day) for day in (1, 2, 3))
    interrupted_rows = [
        make_fact_row(day1, 1),
        make_fact_row(day1, 2),
        make_fact_row(day2, 1),
    ]
    load(spark, tmp_path, "opening", [make_fact_row(day1, 1)])
    for table in ("ledger", "table"):
        with stop_before_commit(tmp_path / table, version=2):
            load(spark, tmp_path, "stopped", interrupted_rows)
    load(spark, tmp_path, "later", [make_fact_row(day1, 3), make_fact_row(day3, 1)])
    load(spark, tmp_path, "empty", [])
    expected = [(1, day1, 4, 4, 3), (1, day2, 1, 1, 1), (1, day3, 1, 1, 1)]
    for delivery_id, rows in (
        ("stopped", interrupted_rows),
        ("opening", [make_fact_row(day1, 1)]),
    ):
        assert (
            collect_sorted_tuples(load(spark, tmp_path, delivery_id, rows).read())
            == expected
        )


def test_load_reads_only_affected_partitions(spark, tmp_path, stored_rows_read):
    def count_rows_read(days):
        load(spark, tmp_path / str(days), "history", make_fact_history(days))
        stored_rows_read.clear()
        load(spark, tmp_path / str(days), "late", [make_fact_row(TODAY, 99)])
        return sum(stored_rows_read)

    assert 0 < count_rows_read(20) == count_rows_read(200)


@pytest.mark.parametrize(
    "table, open_stream, changed_rows",
    [
        ("inbound_calls", calls.daily_call_counts, 2),
        ("reviews", reviews.daily_productivity, 1),
        ("series_points", observations.series_forecasts, 1),
    ],
)
def test_micro_batch_cost_is_independent_of_history_length(
    spark, tmp_path, stored_rows_read, table, open_stream, changed_rows
):
    def measure_batch_cost(days):
        feed_dir = tmp_path / f"feed{days}"
        feed_dir.mkdir()
        pq.write_table(
            make_arrow_table(table, make_fact_history(days)),
            feed_dir / "history.parquet",
        )
        stream = open_stream(
            read_feed(spark, str(feed_dir), table, 1), str(tmp_path / str(days))
        )
        rows_before = collect_sorted_tuples(stream.catch_up())
        late_rows = [make_fact_row(TODAY + timedelta(offset), 99) for offset in (-3, 1)]
        pq.write_table(make_arrow_table(table, late_rows), feed_dir / "late.parquet")
        stored_rows_read.clear()
        query = stream.start("1 second")
        query.processAllAvailable()
        query.stop()
        state_operators = [
            operator
            for progress in query.recentProgress
            for operator in progress.stateOperators
        ]
        cost = sum(stored_rows_read), sum(
            operator.numRowsUpdated for operator in state_operators
        )
        assert (
            len(set(collect_sorted_tuples(stream.table.read())) - set(rows_before))
            == changed_rows
        )
        return cost

    assert measure_batch_cost(20) == measure_batch_cost(200)


def test_replay_splits_one_load_time_into_batches_and_expires_old_writes(
    spark, tmp_path
):
    calls_df = make_source_df(spark, "inbound_calls", make_fact_history(5)).coalesce(1)
    stream = calls.daily_call_counts(
        replay_as_stream(calls_df, "inbound_calls"), str(tmp_path)
    )
    assert (
        collect_sorted_tuples(stream.catch_up(expire=True), "distinct_calls")
        == [(12,)] * 5
    )
    assert len(list(tmp_path.glob("table/versions/*.json"))) == 3
    assert stream.table.unused_folders() == []
