"""Test the capacity planning rules on hand-checkable inputs, and the workload aggregates."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pytest import approx

from deskcast.capacity import duckdb_sql, history, queries, workload
from deskcast.sources.readers import read_table
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples


def test_manual_rate_is_mean_of_ratios_excluding_latest_day(spark):
    daily_counts = [(1, 1, 1), (2, 2, 1), (28, 5, None), (29, 10, 1), (30, 9, 9)]
    volume_df = spark.createDataFrame(
        [(1, date(2019, 3, day), total, manual) for day, total, manual in daily_counts],
        "desk_id int, approval_date date, volume long, manual_volume long",
    )
    assert collect_sorted_tuples(history.compute_manual_rates(volume_df)) == [
        (1, date(2019, 3, 30), 2, approx(0.3))
    ]


def test_workload_loads_are_idempotent(spark, tmp_path, dirty_extract):
    source_dfs = [
        read_table(spark, dirty_extract, name)
        for name in ("inbound_calls", "decisions")
    ]
    for year in (2019, 2018, 2019):
        summary = workload.DailyWorkload(spark, str(tmp_path))
        batch_dfs = (df.where(F.year("loaded_at") == year) for df in source_dfs)
        summary.apply(*batch_dfs, f"loaded in {year}")
    expected = run_sql(duckdb_sql.DAILY_WORKLOAD_REFRESH, dirty_extract)
    assert_same_rows(summary.table.read(), expected)


@pytest.mark.parametrize("tables", ["extract", "dirty_extract"])
def test_monthly_estimates_are_close_to_exact_counts(request, spark, tables):
    folder = request.getfixturevalue(tables)
    exact = collect_sorted_tuples(
        spark.createDataFrame(run_sql(duckdb_sql.EXACT_MONTHLY_DECIDED_ITEMS, folder))
    )
    estimated = collect_sorted_tuples(
        queries.approx_monthly_decided_items(spark, folder)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == approx(
        [row[3] for row in exact], rel=0.03, abs=1
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    decisions_df = spark.range(900_000).selectExpr(
        "1 AS desk_id",
        "id % 300001 AS item_id",
        "make_date(2019, 1, 1 + id % 2) AS submit_date",
        "'Approval Review' AS submission_type",
    )
    sketches_df = workload.build_daily_item_sketches(decisions_df)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 20_000
    (monthly_row,) = workload.estimate_monthly_decided_items(sketches_df).collect()
    assert monthly_row.decided_items == approx(300_001, rel=0.03)
