"""DuckDB reference queries for each streaming table after its feed is fully processed.

The tests run these over the source tables and compare the output with the Spark results.
"""

from deskcast.capacity.duckdb_sql import (
    CALL_FORECAST_BAND,
    DAILY_CALL_VOLUME,
    NEW_BATCH_GATE,
    PLAN_MONTHLY_TOTALS,
    QUEUE_CALLS,
)
from deskcast.priority.duckdb_sql import ELIGIBLE_ITEMS
from deskcast.series.duckdb_sql import WITH_MODELS

DAILY_CALL_COUNTS = f"""
SELECT desk_id, call_date, count(call_id) AS calls, count(DISTINCT call_id) AS distinct_calls
FROM {QUEUE_CALLS} GROUP BY ALL
"""

BAND_ALERTS = f"""
SELECT desk_id, call_date, calls, batch_id, calls_upper
FROM ({DAILY_CALL_VOLUME}) JOIN (
    SELECT DISTINCT ON (desk_id, forecast_date)
        desk_id, forecast_date AS call_date, batch_id, calls_upper
    FROM ({CALL_FORECAST_BAND}) WHERE published_date <= forecast_date
    ORDER BY published_date DESC, batch_id DESC
) USING (desk_id, call_date)
WHERE calls > 0 AND calls > round(calls_upper, 6)
"""

DAILY_PRODUCTIVITY = """
SELECT desk_id, review_date, count(*) AS n_reviewers, sum(n)::BIGINT AS n_items,
    sum(n) / count(*) AS items_per_reviewer
FROM (
    SELECT desk_id, review_ts::DATE AS review_date, reviewer, count(DISTINCT item_id) AS n
    FROM reviews WHERE reviewer IS NOT NULL AND review_ts IS NOT NULL GROUP BY ALL HAVING n > 10
) GROUP BY ALL
"""

CALLABLE_ITEMS = f"SELECT item_id, desk_id, total_attempts FROM ({ELIGIBLE_ITEMS})"

FORECAST_QUEUE = f"""
SELECT desk_id, current_batch AS batch_id, count(month_target)::INT AS planned_months,
    sum(month_target) AS horizon_target
FROM ({NEW_BATCH_GATE}) LEFT JOIN (
    FROM ({PLAN_MONTHLY_TOTALS}) WHERE month_start IN ('2019-12-01', '2020-01-01', '2020-02-01')
) USING (desk_id)
WHERE should_run GROUP BY ALL
"""

SERIES_FORECASTS = f"""
{WITH_MODELS} SELECT series_id, n_points, ts AS last_ts, status, forecast FROM models
"""
