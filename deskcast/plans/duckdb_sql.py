"""DuckDB reference queries for the jobs that do not use a trained model.

The queries read views named after the source tables. Tests compare the Spark results against them.
"""

from deskcast.series.duckdb_sql import COEFFICIENTS, FILE_POINTS, MODELS
from deskcast.sources.schemas import OPERATIONAL_TABLES, SCHEMAS

SERIES_ANALYSIS_OVERVIEW = f"""
WITH RECURSIVE {FILE_POINTS}, {MODELS}
SELECT series_id, n_points, status, {COEFFICIENTS}, residual_std, forecast AS next_value,
    n_predicted, mse
FROM models JOIN errors USING (series_id)
"""

_IS_UNKNOWN_ITEM = "item_id IS NULL OR item_id NOT IN (SELECT item_id FROM work_items)"

SNAPSHOT_DIRT_REPORT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
        count(*) - (
            SELECT count(*) FROM (SELECT DISTINCT COLUMNS(lambda c: c <> 'loaded_at') FROM {table})
        ) AS repeated_rows,
        count(*) - count({date_column or "*"}) AS undated_rows,
        count(*) FILTER ({_IS_UNKNOWN_ITEM if "item_id" in SCHEMAS[table].names else "false"})
            AS unknown_item_rows
    FROM {table}
    """ for table, date_column in OPERATIONAL_TABLES.items())
