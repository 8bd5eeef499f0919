"""DuckDB reference queries for the series tests, run against views named after the tables.

The regressions are solved by Gauss-Jordan elimination on whole-series windows, which keeps them
independent of the Spark implementation.
"""

# Defines the ``points`` CTE: the latest finite observation per series and timestamp.
CURRENT_POINTS = """
points AS (
    SELECT * FROM series_points WHERE isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY series_id, ts ORDER BY loaded_at DESC, y DESC) = 1
)"""

# Defines the ``judged`` (lines with validation flags) and ``points`` CTEs from the CSV text.
FILE_POINTS = r"""
fields AS (
    SELECT *, if(ends_with(line, chr(13)), left(line, -1), line) AS body,
        split_part(body, ',', 1) AS period, substr(body, length(period) + 2) AS number
    FROM (SELECT DISTINCT * FROM series_lines WHERE line_no <> 1)
), judged AS (
    SELECT *,
        regexp_full_match(period, '\d-(0?[1-9]|1[012])|"\d-(0?[1-9]|1[012])"') AS has_period,
        regexp_full_match(number, '-?\d+(\.\d+)?|"-?\d+(\.\d+)?"') AS has_number,
        try_cast('190' || trim(period, '"') || '-01' AS DATE) AS ts
    FROM fields
), points AS (
    SELECT series_id, ts, try_cast(trim(number, '"') AS DOUBLE) AS y, line_no
    FROM judged WHERE has_period AND has_number
    QUALIFY line_no = max(line_no) OVER (PARTITION BY series_id, ts)
)"""

_NUMBERED = """
numbered AS (
    SELECT series_id, ts, y, row_number() OVER timeline AS position,
        count(*) OVER (PARTITION BY series_id) AS n_points, lag(y) OVER timeline AS previous
    FROM points WINDOW timeline AS (PARTITION BY series_id ORDER BY ts)
), lagged AS (
    SELECT *, y - previous AS diff,
        lag(y - previous, 1) OVER timeline AS lag1, lag(y - previous, 2) OVER timeline AS lag2,
        lag(y - previous, 3) OVER timeline AS lag3, lag(y - previous, 4) OVER timeline AS lag4,
        lag(y - previous, 5) OVER timeline AS lag5, position > floor(0.66 * n_points) AS is_test
    FROM numbered WINDOW timeline AS (PARTITION BY series_id ORDER BY ts)
)"""

_VARIABLES = ("1.0::DOUBLE", "lag1", "lag2", "lag3", "lag4", "lag5", "diff")
_CROSS_PRODUCTS = ", ".join(
    "[" + ", ".join(f"sum({left} * {right}) OVER so_far" for right in _VARIABLES) + "]"
    for left in _VARIABLES
)

# Defines the ``models``, ``residuals`` and ``predictions`` CTEs from ``points``. Needs WITH RECURSIVE.
MODELS = f"""{_NUMBERED},
sums AS (
    SELECT series_id, position, [{_CROSS_PRODUCTS}] AS sums
    FROM lagged WHERE position > 6 WINDOW so_far AS (PARTITION BY series_id ORDER BY ts)
    QUALIFY position >= greatest(13, floor(0.66 * n_points))
), elimination AS (
    SELECT series_id, position, sums, 1 AS k,
        list_transform(sums, lambda r, i: r || [if(i = j, 1.0, 0.0) FOR j IN range(1, 7)]) AS m
    FROM sums
    UNION ALL
    SELECT series_id, position, sums, k + 1,
        list_transform(m, lambda r, i: list_transform(r, lambda v, j:
            if(i = k, v / m[k][k], v - r[k] * m[k][j] / m[k][k])))
    FROM elimination WHERE k <= 6 AND m[k][k] > 1e-10 * sums[k][k]
), refits AS MATERIALIZED (
    SELECT lagged.*, list_transform(m[:6], lambda r: r[7]) AS coef,
        list_transform(m[:6], lambda r, i: r[7 + i]) AS inverse_diagonal,
        CASE WHEN position < 13 THEN 'short' WHEN m IS NULL THEN 'singular' ELSE 'ok' END AS status,
        y + m[1][7] + m[2][7] * diff + m[3][7] * lag1 + m[4][7] * lag2 + m[5][7] * lag3
            + m[6][7] * lag4 AS forecast
    FROM lagged LEFT JOIN (FROM elimination WHERE k = 7) USING (series_id, position)
), residuals AS (
    SELECT series_id, l.ts, l.y,
        l.previous + coef[1] + coef[2] * l.lag1 + coef[3] * l.lag2 + coef[4] * l.lag3
            + coef[5] * l.lag4 + coef[6] * l.lag5 AS fitted,
        l.y - fitted AS residual
    FROM lagged l JOIN refits r USING (series_id)
    WHERE r.position = r.n_points AND status = 'ok' AND l.position > 6
), models AS (
    SELECT *, n_points - 6 AS m FROM refits LEFT JOIN (
        SELECT series_id, avg(residual ^ 2) AS sigma2, stddev_samp(residual) AS residual_std
        FROM residuals GROUP BY ALL
    ) USING (series_id)
    WHERE position = n_points
), predictions AS (
    SELECT series_id, ts, position - 1 AS n_history, y AS actual, previous,
        lag(forecast) OVER (PARTITION BY series_id ORDER BY ts) AS predicted
    FROM refits QUALIFY is_test
), errors AS (
    SELECT series_id, count(*) AS n_test, count(predicted) AS n_predicted,
        avg((actual - predicted) ^ 2) AS mse,
        avg((actual - previous) ^ 2) FILTER (predicted IS NOT NULL) AS naive_mse
    FROM predictions GROUP BY ALL
)"""

_WITH_LAGS = f"WITH {CURRENT_POINTS}, {_NUMBERED}"
WITH_MODELS = f"WITH RECURSIVE {CURRENT_POINTS}, {MODELS}"

_STATISTICS = """
    avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
"""

SERIES_FILE_LOAD = f"WITH {FILE_POINTS} SELECT * FROM points"

SERIES_FILE_REJECTS = f"""
WITH {FILE_POINTS}
SELECT series_id, line_no, line,
    CASE WHEN body = '' THEN 'blank' WHEN NOT has_period THEN 'bad_period'
        WHEN NOT has_number THEN 'bad_value' ELSE 'superseded' END AS reason
FROM judged ANTI JOIN points USING (series_id, line_no)
"""

SERIES_REVISION_UPSERT = f"WITH {CURRENT_POINTS} SELECT * FROM points"

SERIES_QUALITY_REPORT = f"""
WITH {CURRENT_POINTS}, deliveries AS (
    SELECT series_id, sum(n)::BIGINT AS n_rows, sum(n - n_finite)::BIGINT AS n_missing,
        count(*) FILTER (n_finite > 0) AS n_points, count(*) FILTER (n_values > 1) AS n_revised
    FROM (
        SELECT series_id, ts, count(*) AS n, count(*) FILTER (isfinite(y)) AS n_finite,
            count(DISTINCT y) FILTER (isfinite(y)) AS n_values
        FROM series_points GROUP BY ALL
    ) GROUP BY ALL
), spans AS (
    SELECT series_id, min(ts) AS first_ts, max(ts) AS last_ts,
        if(max(day(ts)) = 1, 'month', 'day') AS spacing,
        date_diff(spacing, first_ts, last_ts) + 1 - count(*) AS n_gaps,
        count(DISTINCT y) = 1 AS is_constant
    FROM points GROUP BY series_id
)
SELECT * FROM deliveries LEFT JOIN spans USING (series_id)
"""

SERIES_SUMMARY = f"""
WITH {CURRENT_POINTS}
SELECT series_id, count(*) AS n_points, {_STATISTICS}
FROM (SELECT series_id, y AS v FROM points) GROUP BY ALL
"""

SERIES_FIRST_POINTS = f"""
{_WITH_LAGS} SELECT series_id, position::INT AS position, ts, y FROM numbered WHERE position <= 5
"""

SERIES_AUTOCORRELATION = f"""
WITH {CURRENT_POINTS}, centred AS (
    SELECT series_id, ts, y - avg(y) OVER (PARTITION BY series_id) AS c FROM points
), packed AS (
    SELECT series_id, list(c ORDER BY ts) AS cs, count(*) AS n,
        if(min(c) < max(c), sum(c * c), NULL) AS squares
    FROM centred GROUP BY ALL
)
SELECT series_id, unnest(range(1, n + 1))::INT AS lag,
    unnest([if(h = n, 0, list_dot_product(cs[:n - h], cs[h + 1:])) FOR h IN range(1, n + 1)])
        / squares AS acf,
    1.959964 / sqrt(n) AS band95, 2.575829 / sqrt(n) AS band99
FROM packed
"""

SERIES_DIFFERENCE_LAGS = f"""
{_WITH_LAGS}
SELECT series_id, ts, y, diff, lag1, lag2, lag3, lag4, lag5, lag5 IS NOT NULL AS is_complete
FROM lagged
"""

SERIES_CHRONOLOGICAL_SPLIT = (
    f"{_WITH_LAGS} SELECT series_id, ts, y, position, is_test FROM lagged"
)

COEFFICIENTS = """
    coef[1] AS intercept, coef[2] AS ar1, coef[3] AS ar2, coef[4] AS ar3, coef[5] AS ar4,
    coef[6] AS ar5
"""

ARIMA_FIT = f"""
{WITH_MODELS}
SELECT series_id, n_points, status, {COEFFICIENTS},
    intercept / nullif(1 - ar1 - ar2 - ar3 - ar4 - ar5, 0) AS mean_diff, sigma2,
    -m / 2 * (ln(2 * pi() * nullif(sigma2, 0)) + 1) AS loglik, 14 - 2 * loglik AS aic,
    7 * ln(greatest(m, 7)) - 2 * loglik AS bic, 14 * ln(ln(greatest(m, 7))) - 2 * loglik AS hqic
FROM models
"""

# Omits p_value because DuckDB has no error function (erf).
ARIMA_COEFFICIENT_INTERVALS = f"""
{WITH_MODELS}, terms AS (
    SELECT series_id, unnest(['intercept', 'ar1', 'ar2', 'ar3', 'ar4', 'ar5']) AS term,
        unnest(coef) AS coef, sqrt(sigma2 * unnest(inverse_diagonal)) AS std_err
    FROM models WHERE status = 'ok'
)
SELECT *, coef / nullif(std_err, 0) AS z,
    coef - 1.959964 * std_err AS ci_low, coef + 1.959964 * std_err AS ci_high
FROM terms
"""

ARIMA_ORDER_SELECTION = f"""
{WITH_MODELS}, orders AS (
    SELECT series_id, k - 2 AS ar_order, e.m[7][7] / models.m AS variance, models.m AS n
    FROM models JOIN elimination e USING (series_id, position) WHERE sigma2 > 0 AND k > 1
)
SELECT series_id, ar_order, variance AS sigma2,
    n * (ln(2 * pi() * variance) + 1) + 2 * (ar_order + 2) AS aic,
    n * (ln(2 * pi() * variance) + 1) + ln(n) * (ar_order + 2) AS bic,
    row_number() OVER (PARTITION BY series_id ORDER BY aic, ar_order) = 1 AS is_best
FROM orders
"""

ARIMA_RESIDUALS = f"{WITH_MODELS} SELECT * FROM residuals"

ARIMA_RESIDUAL_SUMMARY = f"""
{WITH_MODELS}
SELECT series_id, count(*) AS n_residuals, {_STATISTICS}
FROM (SELECT series_id, residual AS v FROM residuals) GROUP BY ALL
"""

ARIMA_RESIDUAL_DENSITY = f"""
{WITH_MODELS}, grids AS (
    SELECT series_id, unnest(range(1000))::INT AS grid_no, min(residual) AS low,
        max(residual) - min(residual) AS width, stddev_samp(residual) * count(*) ^ (-0.2) AS h
    FROM residuals GROUP BY series_id HAVING width > 0
), grid AS (
    SELECT *, low - width / 2 + 2 * width * grid_no / 999 AS x FROM grids
)
SELECT series_id, grid_no, x,
    avg(exp(-0.5 * ((x - residual) / h) ^ 2) / h / sqrt(2 * pi())) AS density
FROM grid JOIN residuals USING (series_id) GROUP BY ALL
"""

ARIMA_NEXT_FORECAST = f"""
{WITH_MODELS} SELECT series_id, ts AS last_ts, y AS last_y, status, forecast FROM models
"""

ARIMA_MULTI_STEP_FORECAST = f"""
{WITH_MODELS}, paths AS (
    SELECT series_id, y, coef, sigma2, 0 AS step, [diff, lag1, lag2, lag3, lag4] AS diffs,
        [0, 0, 0, 0, 0]::DOUBLE[] AS moves
    FROM models WHERE status = 'ok'
    UNION ALL
    SELECT series_id, y, coef, sigma2, step + 1,
        [coef[1] + list_dot_product(coef[2:], diffs[:5])] || diffs,
        [if(step = 0, 1, list_dot_product(coef[2:], moves[:5]))] || moves
    FROM paths WHERE step < 12
), steps AS (
    SELECT series_id, step, y + list_sum(diffs[:step]) AS forecast,
        sqrt(sigma2 * sum(list_sum(moves) ^ 2) OVER (PARTITION BY series_id ORDER BY step))
            AS std_err
    FROM paths WHERE step > 0
)
SELECT *, forecast - 1.959964 * std_err AS lower, forecast + 1.959964 * std_err AS upper FROM steps
"""

ARIMA_WALK_FORWARD = f"{WITH_MODELS} SELECT * EXCLUDE (previous) FROM predictions"

ARIMA_BACKTEST_ERROR = f"{WITH_MODELS} SELECT * FROM errors"
