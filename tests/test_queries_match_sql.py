"""Compare every SQL-expressible query with DuckDB, on a regular and a very dirty extract."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deskcast.capacity import duckdb_sql as capacity_sql
from deskcast.capacity import queries as capacity
from deskcast.plans import duckdb_sql as plans_sql
from deskcast.plans import queries as plans
from deskcast.priority import duckdb_sql as priority_sql
from deskcast.priority import queries as priority
from deskcast.series import duckdb_sql as series_sql
from deskcast.series import queries as series
from deskcast.streaming import duckdb_sql as streaming_sql
from deskcast.streaming import queries as streaming
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    plans.series_analysis_job: plans_sql.SERIES_ANALYSIS_OVERVIEW,
    plans.source_snapshot: plans_sql.SNAPSHOT_DIRT_REPORT,
    series.series_file_load: series_sql.SERIES_FILE_LOAD,
    series.series_file_rejects: series_sql.SERIES_FILE_REJECTS,
    series.series_revision_upsert: series_sql.SERIES_REVISION_UPSERT,
    series.series_quality_report: series_sql.SERIES_QUALITY_REPORT,
    series.series_summary: series_sql.SERIES_SUMMARY,
    series.series_first_points: series_sql.SERIES_FIRST_POINTS,
    series.series_autocorrelation: series_sql.SERIES_AUTOCORRELATION,
    series.series_difference_lags: series_sql.SERIES_DIFFERENCE_LAGS,
    series.series_chronological_split: series_sql.SERIES_CHRONOLOGICAL_SPLIT,
    series.arima_fit: series_sql.ARIMA_FIT,
    series.arima_order_selection: series_sql.ARIMA_ORDER_SELECTION,
    series.arima_residuals: series_sql.ARIMA_RESIDUALS,
    series.arima_residual_summary: series_sql.ARIMA_RESIDUAL_SUMMARY,
    series.arima_residual_density: series_sql.ARIMA_RESIDUAL_DENSITY,
    series.arima_next_forecast: series_sql.ARIMA_NEXT_FORECAST,
    series.arima_multi_step_forecast: series_sql.ARIMA_MULTI_STEP_FORECAST,
    series.arima_walk_forward: series_sql.ARIMA_WALK_FORWARD,
    series.arima_backtest_error: series_sql.ARIMA_BACKTEST_ERROR,
    capacity.daily_item_volume: capacity_sql.DAILY_ITEM_VOLUME,
    capacity.daily_call_volume: capacity_sql.DAILY_CALL_VOLUME,
    capacity.daily_decision_volume: capacity_sql.DAILY_DECISION_VOLUME,
    capacity.monthly_item_volume: capacity_sql.MONTHLY_ITEM_VOLUME,
    capacity.daily_share_of_month: capacity_sql.DAILY_SHARE_OF_MONTH,
    capacity.trailing_manual_rate: capacity_sql.TRAILING_MANUAL_RATE,
    capacity.daily_workload_refresh: capacity_sql.DAILY_WORKLOAD_REFRESH,
    capacity.call_volume_backtest: capacity_sql.CALL_VOLUME_BACKTEST,
    priority.training_label_check: priority_sql.TRAINING_LABEL_CHECK,
    streaming.stream_daily_calls: streaming_sql.DAILY_CALL_COUNTS,
    streaming.stream_call_band_alerts: streaming_sql.BAND_ALERTS,
    streaming.stream_reviewer_productivity: streaming_sql.DAILY_PRODUCTIVITY,
    streaming.stream_plan_batches: streaming_sql.FORECAST_QUEUE,
    streaming.stream_series_forecast: streaming_sql.SERIES_FORECASTS,
    series.arima_coefficient_tests: series_sql.ARIMA_COEFFICIENT_INTERVALS,
    priority.approx_attribute_summary: priority_sql.ATTRIBUTE_COUNTS_AND_RANGES,
}

# Columns that cannot be expressed in SQL. Other tests cover them.
COLUMNS_NOT_IN_SQL = {
    series.arima_coefficient_tests: ["p_value"],
    priority.approx_attribute_summary: ["q1", "median", "q3"],
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently as one leaves most cores idle."""

    def run_query(query, extract_dir):
        return (
            query(spark, extract_dir).drop(*COLUMNS_NOT_IN_SQL.get(query, [])).toArrow()
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                run_query, case["query"], request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["extract", "dirty_extract"])
@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(request, results, query, tables):
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(tables))
    assert expected.num_rows > 0
    assert_same_rows(results[query, tables].result(), expected)
