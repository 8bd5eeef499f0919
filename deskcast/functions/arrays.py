"""Array aggregations and helpers that wrap NumPy functions as Arrow UDFs."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def collect_ordered(value: Column | str, by: Column | str) -> Column:
    """Collect ``value`` into an array sorted by ``by``. Group size must be bounded."""
    entry = F.named_struct(F.lit("order"), by, F.lit("value"), value)
    return F.sort_array(F.collect_list(entry))["value"]


def sum_arrays(arrays: Column | str) -> Column:
    """Sum a group's equal-length arrays element-wise. Group size must be bounded."""
    collected = F.collect_list(arrays)
    return F.aggregate(
        F.slice(collected, 2, F.size(collected)),
        collected[0],
        lambda acc, array: F.zip_with(acc, array, lambda left, right: left + right),
    )


def make_batch_udf(
    func: Callable[..., Sequence[np.ndarray]], return_schema: str
) -> Callable[..., Column]:
    """Wrap a vectorized NumPy function as an Arrow UDF that returns multiple columns.

    Scalar columns are passed as vectors and equal-length array columns as matrices, with one row
    per input row. ``func`` returns one vector or matrix per column of the DDL string
    ``return_schema``. NaN is converted to null.
    """
    schema = StructType.fromDDL(return_schema)
    field_names = schema.fieldNames()

    def process_batch(*columns: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            results = func(*map(_to_numpy, columns))
        return pa.StructArray.from_arrays(
            [_to_arrow(result) for result in results], field_names
        )

    udf = F.arrow_udf(process_batch, schema)
    # Wrap the UDF in a generator so it is evaluated once, even if later filters read its columns.
    return lambda *columns: F.inline(F.array(udf(*columns)))


def make_array_udf(func: Callable[..., np.ndarray]) -> Callable[..., Column]:
    """Wrap ``func(values, *scalars) -> values`` as an Arrow UDF over variable-length arrays."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        arrays, *scalars = columns
        values = arrays.flatten().to_numpy(zero_copy_only=False)
        rows = np.split(values, np.cumsum(arrays.value_lengths().to_numpy())[:-1])
        with np.errstate(all="ignore"):
            results = list(map(func, rows, *map(_to_numpy, scalars)))
        offsets = np.cumsum([0, *map(len, results)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(results))

    return F.arrow_udf(process_batch, "array<double>")


def _to_numpy(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return _to_numpy(column.flatten()).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _to_arrow(values: np.ndarray) -> pa.Array:
    flat = pa.array(values.ravel(), from_pandas=True)
    if values.ndim == 1:
        return flat
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, flat)
