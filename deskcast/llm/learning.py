"""Shared text classifier utilities: bounded training samples and sparse feature matrices."""

import zlib
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.llm.texts import sizes_to_offsets, iter_slices, run_start_mask
from deskcast.session import materialize

# Features are hashed to this many bits.
FEATURE_HASH_BITS = 18
NUM_HASH_BUCKETS = 1 << FEATURE_HASH_BITS

_BLOCK_ROWS = 64


def is_held_out(ids: Column, folds: int = 5) -> Column:
    """Flag holdout ids: those whose string form has a CRC-32 divisible by ``folds``."""
    return F.crc32(ids.cast("string").cast("binary")) % folds == 0


def bounded_sample(
    examples_df: DataFrame, max_rows: int, balanced: bool = False
) -> DataFrame:
    """Sample up to ``max_rows`` rows by hash, returning ``id``, ``label`` and sort key ``turn``.

    Rows are ordered by ``turn``, so any prefix is also a sample. If ``balanced``, labels are
    interleaved, so a rare label keeps all its rows before a common label gets more.
    """
    uniform_hash = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 52)) / (1 << 52)
    hashed_df = materialize(
        examples_df.select("id", "label", uniform_hash.alias("draw"))
    )
    if balanced:
        counted_df = hashed_df.join(
            materialize(hashed_df.groupBy("label").count()), "label"
        )
    else:
        counted_df = hashed_df.withColumn("count", F.lit(hashed_df.count()))
    ranked_df = counted_df.select(
        "id", "label", (F.col("draw") * F.col("count")).alias("turn")
    )
    # Sort keys are about 1 apart. Prefilter so tasks don't each send a full sample to the final merge.
    candidates_df = ranked_df.where(F.col("turn") < 2 * max_rows + 100)
    return materialize(candidates_df.orderBy("turn", "id", "label").limit(max_rows))


def collect_compressed_features(
    sample_df: DataFrame,
    featurize: Callable[[pa.Array], Iterable[np.ndarray]],
    *order_cols: str
) -> tuple[list, list[bytes]]:
    """Collect each ``label`` and featurized ``text`` of a bounded sample, sorted by ``order_cols``.

    Features must be non-negative integers. They are collected and kept compressed because a process
    retains much of its peak memory. Decompress them a few rows at a time with ``unpacked``.
    """

    def compress_features(texts: pa.Array) -> pa.Array:
        rows = (
            row.astype("<u4")
            for batch in iter_slices(texts)
            for row in featurize(batch)
        )
        return pa.array([zlib.compress(row.tobytes(), 1) for row in rows], pa.binary())

    rows = sorted(
        sample_df.select(
            *order_cols, "label", F.arrow_udf(compress_features, "binary")("text")
        ).collect()
    )
    return [row[-2] for row in rows], [row[-1] for row in rows]


def unpacked(packed: bytes) -> np.ndarray:
    """Decompress one feature row returned by ``collect_compressed_features``."""
    return np.frombuffer(zlib.decompress(packed), "<u4")


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. Row ``i`` spans entries ``bounds[i]:bounds[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def count(
        cls, row_ids: np.ndarray, hashes: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Count 32-bit feature hashes by row and hash bucket. Supports up to 16,383 rows."""
        buckets = (hashes * np.uint32(0x9E3779B1)) >> (32 - FEATURE_HASH_BITS)
        keys = np.sort(
            row_ids.astype(np.uint32, copy=False) << FEATURE_HASH_BITS | buckets
        )
        starts = np.flatnonzero(run_start_mask(keys))
        unique_keys = keys[starts]
        counts = np.diff(starts, append=len(keys))
        bounds = np.searchsorted(
            unique_keys, np.arange(num_rows + 1, dtype=np.uint32) << FEATURE_HASH_BITS
        )
        return cls(
            (unique_keys & (NUM_HASH_BUCKETS - 1)).astype(np.intp), counts, bounds
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Return a matrix with only the entries where ``mask`` is true."""
        return SparseRows(
            self.columns[mask], self.values[mask], sizes_to_offsets(mask)[self.bounds]
        )

    def times(self, get_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Multiply by a dense matrix whose rows are fetched by index through ``get_rows``.

        Each block of sparse rows is densified over only the columns it uses.
        """
        products = []
        for start in range(0, len(self.bounds) - 1, _BLOCK_ROWS):
            bounds = self.bounds[start : start + _BLOCK_ROWS + 1]
            columns, values = (array[bounds[0] : bounds[-1]] for array in self[:2])
            is_used = np.zeros(columns.max(initial=0) + 1, bool)
            is_used[columns] = True
            used_columns = np.flatnonzero(is_used)
            dense_indices = np.empty(len(is_used), np.intp)
            dense_indices[used_columns] = np.arange(len(used_columns))
            right = get_rows(used_columns)
            left = np.zeros((len(bounds) - 1, len(used_columns)), right.dtype)
            row_starts = np.repeat(
                np.arange(len(left)) * len(used_columns), np.diff(bounds)
            )
            left.ravel()[row_starts + dense_indices[columns]] = values
            products.append(left @ right)
        return np.vstack(products)
