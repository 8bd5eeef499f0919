"""DuckDB reference implementations of the priority queries, as of 2019-10-15 12:00.

The queries read views named after the source tables. Tests compare the Spark results against them.
"""

from deskcast.priority.features import STEP_CODES, step_columns
from deskcast.sources.schemas import ATTRIBUTES, NUMERIC_ATTRIBUTES

_FEATURES = ", ".join(
    [f"coalesce(avg({name}::DOUBLE), 0) AS {name}" for name in ATTRIBUTES]
    + [
        f"count(*) FILTER (step_code = '{code}') AS {name}"
        for code, name in zip(STEP_CODES, step_columns())
    ]
)

ITEM_STEP_ROWS = """
SELECT item_id, desk_id, approval_date, amount, item_steps.item_id IS NOT NULL AS has_step,
    step_code, opened_at, note
FROM work_items LEFT JOIN item_steps USING (item_id)
"""

ITEM_ATTEMPT_TOTALS = """
SELECT item_id, count(contact_attempts.item_id) AS n_records,
    sum(attempts)::BIGINT AS total_attempts
FROM work_items LEFT JOIN contact_attempts USING (item_id) GROUP BY ALL
"""

ELIGIBLE_ITEMS = f"""
SELECT item_id, desk_id, approval_date, total_attempts, approval_date >= '2019-10-09' AS is_fresh
FROM work_items JOIN ({ITEM_ATTEMPT_TOTALS}) USING (item_id)
WHERE is_active AND check_complete AND NOT check_flag AND doc_status = 'None'
    AND date_diff('hour', checked_at, TIMESTAMP '2019-10-15 12:00') > 1
    AND (is_fresh OR approval_date >= '2019-09-17' AND coalesce(total_attempts, 0) < 2)
"""

_ELIGIBLE_WORK_ITEMS = f"(FROM work_items SEMI JOIN ({ELIGIBLE_ITEMS}) USING (item_id))"

ELIGIBILITY_FUNNEL = f"""
SELECT desk_id,
    CASE WHEN is_active IS NOT TRUE THEN 'inactive'
        WHEN check_complete IS NOT TRUE THEN 'check_incomplete'
        WHEN checked_at IS NULL OR checked_at >= '2019-10-15 11:00' THEN 'check_recent'
        WHEN check_flag IS NOT FALSE THEN 'check_flagged'
        WHEN doc_status IS DISTINCT FROM 'None' THEN 'doc_status'
        WHEN approval_date IS NULL OR approval_date < '2019-09-17' THEN 'too_old'
        WHEN approval_date < '2019-10-09' AND total_attempts >= 2 THEN 'attempts'
        ELSE 'eligible' END AS outcome,
    count(*) AS n_items
FROM work_items JOIN ({ITEM_ATTEMPT_TOTALS}) USING (item_id) GROUP BY ALL
"""

CANDIDATE_STEP_ROWS = f"""
SELECT DISTINCT item_id, {", ".join(ATTRIBUTES)}, step_code
FROM {_ELIGIBLE_WORK_ITEMS} LEFT JOIN item_steps USING (item_id)
"""

SCORING_ITEM_FEATURES = (
    f"SELECT item_id, {_FEATURES} FROM ({CANDIDATE_STEP_ROWS}) GROUP BY item_id"
)

TRAINING_ITEM_FEATURES = f"""
SELECT item_id, {_FEATURES}, coalesce(avg(label::DOUBLE), 0) AS label
FROM training_rows GROUP BY item_id
"""

STEP_CODE_ALIGNMENT = f"""
SELECT step_code, feature_no::INT AS feature_no, coalesce(t.n, 0) AS training_items,
    coalesce(s.n, 0) AS scoring_items,
    CASE WHEN feature_no IS NULL THEN 'dropped' WHEN s.n IS NULL THEN 'zero_filled' ELSE 'used' END
        AS treatment
FROM unnest({list(STEP_CODES)}) WITH ORDINALITY known (step_code, feature_no)
FULL JOIN (SELECT step_code, count(DISTINCT item_id) AS n FROM training_rows GROUP BY 1) t
    USING (step_code)
FULL JOIN (SELECT step_code, count(*) AS n FROM ({CANDIDATE_STEP_ROWS}) GROUP BY 1) s
    USING (step_code)
WHERE step_code IS NOT NULL
"""

TRAINING_LABEL_CHECK = """
SELECT item_id, count(*) FILTER (label) AS n_true, count(*) FILTER (NOT label) AS n_false,
    count(*) - count(label) AS n_null,
    CASE count(DISTINCT label) WHEN 2 THEN 'conflict' WHEN 0 THEN 'unlabelled' ELSE 'incomplete' END
        AS problem
FROM training_rows GROUP BY item_id HAVING n_null > 0 OR problem = 'conflict'
"""

# Covers only the attribute summary columns that are computed exactly.
ATTRIBUTE_COUNTS_AND_RANGES = " UNION ALL ".join(f"""
    SELECT if(is_active, 'open', 'closed') AS population, '{name}' AS attribute,
        count({name}) AS n_values, count(*) - count({name}) AS n_null, min({name})::DOUBLE AS min,
        avg({name}) AS mean, max({name})::DOUBLE AS max
    FROM work_items WHERE is_active IS NOT NULL GROUP BY is_active HAVING n_values > 0
    """ for name in NUMERIC_ATTRIBUTES)

PRIORITY_LIST_BASELINE = f"""
WITH outcomes AS (
    SELECT coalesce(max(rating), 0) AS rating, coalesce(max(label::INT), 0) AS converted
    FROM training_rows GROUP BY item_id HAVING count(DISTINCT label) < 2
), scores AS (
    SELECT item_id, coalesce(amount::DOUBLE, 0) AS amount,
        coalesce(
            (SELECT avg(converted) FROM outcomes WHERE rating = coalesce(items.rating, 0)),
            (SELECT avg(converted) FROM outcomes),
            0
        ) AS probability
    FROM {_ELIGIBLE_WORK_ITEMS} items
), gains AS (
    SELECT item_id, amount * probability * 0.05 AS expected_gain, probability, amount FROM scores
)
SELECT row_number() OVER (ORDER BY round(expected_gain, 6) DESC, item_id) - 1 AS rank, * FROM gains
"""

# Expected model log after one run, excluding the free-text columns.
MODEL_LOG_FACTS = f"""
SELECT model_id, forecast_id, created_date, scoring_start, scoring_end, scoring_rows FROM model_runs
UNION ALL
SELECT (SELECT coalesce(max(model_id), 0) + 1 FROM model_runs), 20, DATE '2019-10-15',
    DATE '2019-09-16', DATE '2019-10-15', count(*)
FROM ({CANDIDATE_STEP_ROWS})
"""
