"""Helpers to build source tables and to compare results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from deskcast.sources.files import Folder
from deskcast.sources.schemas import SCHEMAS

AS_OF = datetime(2019, 10, 15, 12)

# Three years of monthly sales, a classic textbook series.
MONTHLY_SALES = [
    *(
        266.0,
        145.9,
        183.1,
        119.3,
        180.3,
        168.5,
        231.8,
        224.5,
        192.8,
        122.9,
        336.5,
        185.9,
    ),
    *(
        194.3,
        149.5,
        210.1,
        273.3,
        191.4,
        287.0,
        226.0,
        303.6,
        289.9,
        421.6,
        264.5,
        342.3,
    ),
    *(
        339.7,
        440.4,
        315.9,
        439.3,
        401.3,
        437.4,
        575.5,
        407.6,
        682.0,
        475.3,
        581.3,
        646.9,
    ),
]

# Defaults for non-nullable columns that a test does not set.
_REQUIRED_DEFAULTS = {"desk_id": 1, "batch_id": 1, "loaded_at": datetime(2019, 1, 1)}


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build a source table from dicts. Omitted columns are null unless they have a default."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    return pa.Table.from_pylist([_REQUIRED_DEFAULTS | row for row in rows], schema)


def make_source_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_extract(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables to ``folder`` as Parquet. Tables not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_random_walk(length: int, seed: int = 0) -> np.ndarray:
    return 100 + np.random.default_rng(seed).normal(1, 10, length).cumsum()


def make_series_df(
    spark: SparkSession, series: dict[int, Sequence[float]], days=1
) -> DataFrame:
    """Build a DataFrame of points spaced ``days`` apart from the values for each series ID."""
    rows = [
        {
            "series_id": series_id,
            "ts": date(1950, 1, 1) + timedelta(days * i),
            "y": float(y),
        }
        for series_id, values in series.items()
        for i, y in enumerate(values)
    ]
    return make_source_df(spark, "series_points", rows).drop("loaded_at")


class SimulatedJobFailure(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_before_commit(table_path: Path, version: int) -> Iterator[None]:
    """Abort the block after the table version's data is written but before it is committed."""
    original_create_json = Folder.create_json

    def create_json_or_fail(folder: Folder, name: str, document: dict) -> None:
        if folder.path == f"{table_path}/versions" and document["number"] == version:
            raise SimulatedJobFailure("stopped on purpose")
        original_create_json(folder, name, document)

    with patch.object(Folder, "create_json", create_json_or_fail):
        with pytest.raises(
            (SimulatedJobFailure, StreamingQueryException), match="stopped on purpose"
        ):
            yield


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_max_arrow_batch_bytes(spark: SparkSession) -> int:
    """Return the session's size limit, in bytes, for Arrow batches sent to Python."""
    return spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL over the tables of an extract."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert equal column names, types and rows, in any row order and within float tolerance."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows

    exact_columns = [
        field.name
        for field in actual_table.schema
        if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    for name in actual_table.column_names:
        if name in exact_columns:
            assert actual_table[name].equals(
                expected_table[name]
            ), _describe_first_mismatch(name, actual_table, expected_table)
        else:
            assert (
                actual_table[name].is_null().equals(expected_table[name].is_null())
            ), f"nulls differ in {name}"
            values = (
                table[name].fill_null(math.nan).to_numpy()
                for table in (actual_table, expected_table)
            )
            np.testing.assert_allclose(
                *values, rtol=tolerance, atol=tolerance, err_msg=name
            )


def _describe_first_mismatch(column: str, actual: pa.Table, expected: pa.Table) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist())
    return next(f"{a} is not {b}" for a, b in pairs if a[column] != b[column])
