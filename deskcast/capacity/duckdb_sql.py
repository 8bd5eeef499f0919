"""DuckDB reference SQL for the capacity queries as of 2019-10-15.

The queries read views named after the source tables. Tests compare Spark results against them.
"""

from deskcast.series.duckdb_sql import MODELS

QUEUE_CALLS = """(
    FROM inbound_calls WHERE queue = 'Verification Active Answer' AND call_date IS NOT NULL
)"""

_WORKLOAD_DECISIONS = """(
    FROM decisions WHERE submit_date IS NOT NULL
        AND submission_type IN ('Approval Review', 'Cancellation Review', 'Escalation Review')
)"""

_PUBLICATION_DAYS = """(
    SELECT desk_id, batch_id, published_date, forecast_date,
        avg(volume) FILTER (isfinite(volume)) AS volume,
        avg(calls) FILTER (isfinite(calls)) AS calls,
        avg(decisions) FILTER (isfinite(decisions)) AS decisions
    FROM published_forecasts GROUP BY ALL
)"""

_WEEK_START = "forecast_date - ((isodow(forecast_date) + 1) % 7)::INT"

DAILY_ITEM_VOLUME = """
SELECT desk_id, approval_date, count(*) AS volume, sum(is_manual::INT)::BIGINT AS manual_volume
FROM work_items WHERE is_active = false AND approval_date >= '2017-01-01' GROUP BY ALL
"""

DAILY_CALL_VOLUME = f"""
SELECT desk_id, call_date, count(call_id) AS calls FROM {QUEUE_CALLS} GROUP BY ALL
"""

DAILY_DECISION_VOLUME = f"""
SELECT desk_id, submit_date, count(decision_id) AS decisions,
    count(DISTINCT item_id) AS decided_items
FROM {_WORKLOAD_DECISIONS} GROUP BY ALL
"""

_MONTH_DAYS = f"""(
    SELECT *, strftime(approval_date, '%a') AS weekday,
        (sum(volume) OVER same_month)::BIGINT AS month_total,
        count(*) OVER same_month AS observed_days
    FROM ({DAILY_ITEM_VOLUME})
    WINDOW same_month AS (PARTITION BY desk_id, year(approval_date), month(approval_date))
)"""

MONTHLY_ITEM_VOLUME = f"""
SELECT DISTINCT desk_id, date_trunc('month', approval_date)::DATE AS month_start, month_total,
    observed_days
FROM {_MONTH_DAYS}
"""

DAILY_SHARE_OF_MONTH = f"""
SELECT desk_id, approval_date, strftime(approval_date, '%Y-%m') AS year_month, weekday, volume,
    month_total, observed_days, volume / month_total AS share
FROM {_MONTH_DAYS} WHERE approval_date < '2019-10-01'
"""

TRAILING_MANUAL_RATE = f"""
SELECT desk_id, latest_date, count(ratio) AS n_days, avg(ratio) AS manual_rate
FROM (
    SELECT desk_id, max(approval_date) OVER (PARTITION BY desk_id) AS latest_date,
        if(approval_date BETWEEN latest_date - 28 AND latest_date - 1, manual_volume / volume, NULL)
            AS ratio
    FROM ({DAILY_ITEM_VOLUME})
) GROUP BY ALL
"""

DRIVER_TRAINING_DAYS = f"""
SELECT target, desk_id, approval_date AS work_date,
    if(target = 'calls', volume, manual_volume) AS driver, observed_days,
    (weekday = 'Mon')::INT AS is_mon, (weekday = 'Sat')::INT AS is_sat,
    (weekday = 'Sun')::INT AS is_sun, (weekday = 'Thu')::INT AS is_thu,
    (weekday = 'Tue')::INT AS is_tue, (weekday = 'Wed')::INT AS is_wed, label
FROM {_MONTH_DAYS} JOIN (
    SELECT 'calls' AS target, desk_id, call_date AS approval_date, calls AS label
    FROM ({DAILY_CALL_VOLUME})
    UNION ALL SELECT 'decisions', desk_id, submit_date, decisions FROM ({DAILY_DECISION_VOLUME})
) USING (desk_id, approval_date)
WHERE driver IS NOT NULL
"""

REVIEWER_DAILY_ITEMS = """
SELECT desk_id, review_ts::DATE AS review_date, reviewer, count(DISTINCT item_id) AS n_items,
    count(DISTINCT item_id) > 10 AS is_full_day
FROM reviews WHERE reviewer IS NOT NULL AND review_ts::DATE BETWEEN '2019-04-16' AND '2019-10-14'
GROUP BY ALL
"""

REVIEWER_PRODUCTIVITY = f"""
SELECT desk_id, count(rate) AS n_days, avg(rate) AS productivity
FROM (
    SELECT desk_id, review_date,
        avg(n_items) FILTER (is_full_day AND isodow(review_date) < 6) AS rate
    FROM ({REVIEWER_DAILY_ITEMS}) GROUP BY ALL
) GROUP BY ALL
"""

PLAN_MONTHLY_TOTALS = """
SELECT desk_id, month_start, count(*) AS plan_rows,
    sum(plan_value) FILTER (isfinite(plan_value)) AS month_target
FROM monthly_plan WHERE is_current AND metric = 'gross TILA #' AND month_start IS NOT NULL
GROUP BY ALL
"""

NEW_BATCH_GATE = """
SELECT desk_id, current_batch, last_batch, last_published,
    current_batch IS NOT NULL AND current_batch IS DISTINCT FROM last_batch AS should_run
FROM (
    SELECT desk_id, max(batch_id) FILTER (is_current) AS current_batch FROM monthly_plan GROUP BY 1
) FULL JOIN (
    SELECT DISTINCT ON (desk_id) desk_id, batch_id AS last_batch, published_date AS last_published
    FROM published_forecasts ORDER BY published_date DESC, batch_id DESC
) USING (desk_id)
"""

FORECAST_CALENDAR = f"""
SELECT days.*, month_target
FROM (
    SELECT desk_id, forecast_date, date_trunc('month', forecast_date)::DATE AS month_start,
        if(month(forecast_date) = 2, 28, 31) AS days_in_month,
        strftime(forecast_date, '%a') AS weekday, isodow(forecast_date) > 5 AS is_weekend,
        {_WEEK_START} AS week_start, week(forecast_date + 2)::INT AS week
    FROM (
        SELECT desk_id, DATE '2019-12-01' + unnest(range(91))::INT AS forecast_date
        FROM monthly_plan WHERE is_current GROUP BY desk_id
    )
) days LEFT JOIN ({PLAN_MONTHLY_TOTALS}) USING (desk_id, month_start)
"""

PLAN_SPREAD_BY_WEEKDAY = f"""
SELECT desk_id, forecast_date, month_target, raw_share,
    raw_share * (2 - sum(raw_share) OVER same_month) AS share,
    raw_share / sum(raw_share) OVER same_month AS exact_share,
    month_target * share AS volume, month_target * exact_share AS exact_volume
FROM ({FORECAST_CALENDAR}) LEFT JOIN (
    SELECT desk_id, weekday, avg(share) AS raw_share FROM ({DAILY_SHARE_OF_MONTH}) GROUP BY ALL
) USING (desk_id, weekday)
WINDOW same_month AS (PARTITION BY desk_id, month_start)
"""

CAPACITY_FORECAST_BASELINE = f"""
WITH ratios AS (
    SELECT target, desk_id, isodow(work_date) AS dow, sum(label) / nullif(sum(driver), 0) AS ratio
    FROM ({DRIVER_TRAINING_DAYS}) GROUP BY ALL
), days AS (
    SELECT desk_id, forecast_date, volume, manual_rate, volume * manual_rate AS manual_volume,
        volume * c.ratio AS calls, manual_volume * d.ratio AS decisions, productivity
    FROM (SELECT *, isodow(forecast_date) AS dow FROM ({PLAN_SPREAD_BY_WEEKDAY}))
    LEFT JOIN ({TRAILING_MANUAL_RATE}) USING (desk_id)
    LEFT JOIN ({REVIEWER_PRODUCTIVITY}) USING (desk_id)
    LEFT JOIN (FROM ratios WHERE target = 'calls') c USING (desk_id, dow)
    LEFT JOIN (FROM ratios WHERE target = 'decisions') d USING (desk_id, dow)
)
SELECT *, round_even(round(decisions / productivity, 9), 0) AS daily_headcount,
    sum(decisions) OVER (PARTITION BY desk_id, {_WEEK_START}) AS weekly_decisions,
    round_even(round(weekly_decisions / productivity / 5, 9), 0) AS weekly_headcount
FROM days
"""

CALL_FORECAST_BAND = f"""
SELECT desk_id, batch_id, published_date, forecast_date, isodow(forecast_date) > 5 AS is_weekend,
    calls,
    stddev_samp(calls) OVER (PARTITION BY desk_id, batch_id, published_date, is_weekend)
        AS deviation,
    if(calls - 1.64 * deviation > 0, calls - 1.64 * deviation, 0) AS calls_lower,
    calls + 1.64 * deviation AS calls_upper
FROM {_PUBLICATION_DAYS}
"""

CALL_BAND_COVERAGE = f"""
SELECT b.desk_id, is_weekend, count(*) AS n_compared,
    count(*) FILTER (a.calls < round(calls_lower, 6)) AS n_below,
    count(*) FILTER (a.calls >= round(calls_lower, 6) AND a.calls > round(calls_upper, 6))
        AS n_above,
    (n_compared - n_below - n_above) / n_compared AS coverage
FROM ({CALL_FORECAST_BAND}) b
JOIN ({DAILY_CALL_VOLUME}) a ON a.desk_id = b.desk_id AND call_date = forecast_date
WHERE calls_upper IS NOT NULL AND forecast_date < '2019-10-15' GROUP BY 1, 2
"""

DAILY_HEADCOUNT = f"""
SELECT desk_id, batch_id, published_date, forecast_date, decisions, productivity,
    round_even(round(decisions / productivity, 9), 0) AS headcount
FROM {_PUBLICATION_DAYS} LEFT JOIN ({REVIEWER_PRODUCTIVITY}) USING (desk_id)
"""

WEEKLY_HEADCOUNT = f"""
SELECT weeks.*, productivity,
    round_even(round(weekly_decisions / productivity / 5, 9), 0) AS headcount
FROM (
    SELECT desk_id, batch_id, published_date, {_WEEK_START} AS week_start,
        week({_WEEK_START} + 2)::INT AS week, count(*) AS days_in_week,
        (count(*) < 7)::INT AS is_partial_week, sum(decisions) AS weekly_decisions
    FROM {_PUBLICATION_DAYS} GROUP BY ALL
) weeks LEFT JOIN ({REVIEWER_PRODUCTIVITY}) USING (desk_id)
"""

PUBLISHED_FORECAST_ACCURACY = f"""
SELECT desk_id, batch_id, published_date, measure, count(*) AS n_days,
    avg(forecast - actual) AS bias, avg((forecast - actual) ^ 2) AS mse,
    1 - avg((forecast - actual) ^ 2) / nullif(var_pop(actual), 0) AS r2
FROM (UNPIVOT {_PUBLICATION_DAYS} ON volume, calls, decisions INTO NAME measure VALUE forecast)
JOIN (
    SELECT desk_id, approval_date AS forecast_date, 'volume' AS measure, volume AS actual
    FROM ({DAILY_ITEM_VOLUME})
    UNION ALL SELECT desk_id, call_date, 'calls', calls FROM ({DAILY_CALL_VOLUME})
    UNION ALL SELECT desk_id, submit_date, 'decisions', decisions FROM ({DAILY_DECISION_VOLUME})
) USING (desk_id, forecast_date, measure)
WHERE forecast_date < '2019-10-15' GROUP BY ALL
"""

FORECAST_BATCH_APPEND = f"""
WITH due AS (
    SELECT desk_id, current_batch AS batch_id, DATE '2019-10-15' AS published_date, forecast_date,
        volume
    FROM ({NEW_BATCH_GATE}) JOIN ({PLAN_SPREAD_BY_WEEKDAY}) USING (desk_id) WHERE should_run
)
SELECT desk_id, batch_id, published_date, count(*) AS n_rows, min(forecast_date) AS first_date,
    max(forecast_date) AS last_date, sum(volume) FILTER (isfinite(volume)) AS total_volume
FROM (
    FROM published_forecasts
    UNION ALL BY NAME
    FROM due ANTI JOIN published_forecasts USING (desk_id, batch_id, published_date)
) GROUP BY ALL
"""

LATEST_FORECAST_MERGE = f"""
SELECT DISTINCT ON (desk_id, forecast_date)
    desk_id, forecast_date, batch_id, published_date, volume, calls, decisions
FROM {_PUBLICATION_DAYS} ORDER BY published_date DESC, batch_id DESC
"""

DAILY_WORKLOAD_REFRESH = f"""
SELECT desk_id, work_date, coalesce(calls, 0) AS calls, coalesce(d.decisions, 0) AS decisions,
    coalesce(decided_items, 0) AS decided_items
FROM ({DAILY_CALL_VOLUME}) c (desk_id, work_date)
FULL JOIN ({DAILY_DECISION_VOLUME}) d (desk_id, work_date) USING (desk_id, work_date)
"""

# Exact distinct counts that the HyperLogLog sketches approximate.
EXACT_MONTHLY_DECIDED_ITEMS = f"""
SELECT desk_id, date_trunc('month', submit_date)::DATE AS month_start,
    count(DISTINCT submit_date) AS n_days, count(DISTINCT item_id) AS decided_items
FROM {_WORKLOAD_DECISIONS} WHERE item_id IS NOT NULL GROUP BY ALL
"""

CALL_VOLUME_BACKTEST = f"""
WITH RECURSIVE points AS (
    SELECT desk_id AS series_id, call_date AS ts, calls::DOUBLE AS y
    FROM ({DAILY_CALL_VOLUME}) WHERE call_date < '2019-10-15'
), {MODELS}
SELECT series_id AS desk_id, n_points, n_predicted, mse, naive_mse, forecast AS next_calls
FROM models JOIN errors USING (series_id)
"""
