"""Helpers for splitting arbitrarily large groups into chunks that fit in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.operators.joins import broadcast_if_small
from deskcast.session import materialize


def collect_in_chunks(
    df: DataFrame,
    group_col: str,
    hash_col: str,
    value_col: str,
    chunk_rows: int,
    min_rows: int = 1,
) -> DataFrame:
    """Split each group into chunks and collect ``value_col`` into a sorted array per chunk.

    Returns the group column, the group's chunk count (``chunks``), the chunk index (``chunk``) and
    the values (``members``). Rows are assigned by the hash of ``hash_col``, up to roughly
    ``chunk_rows`` per chunk. Groups with fewer than ``min_rows`` rows are dropped.
    """
    group_sizes = df.groupBy(group_col).count().where(F.col("count") >= min_rows)
    chunk_counts = materialize(
        group_sizes.select(
            group_col, F.ceil(F.col("count") / chunk_rows).alias("chunks")
        )
    )
    chunk_id = F.pmod(F.xxhash64(hash_col), "chunks").alias("chunk")
    return (
        df.join(broadcast_if_small(chunk_counts), group_col)
        .groupBy(force_shuffle_key(group_col, "chunks", chunk_id))
        .agg(F.sort_array(F.collect_list(value_col)).alias("members"))
        .select("key.*", "members")
    )


def force_shuffle_key(*columns: Column | str) -> Column:
    """Build a struct grouping ``key`` that forces a shuffle after a join on one of its columns.

    Grouping by the plain columns would reuse the join's partitioning. A skewed join key would then
    stay in one task, which adaptive query execution (AQE) could not split either.
    """
    return F.struct(*columns).alias("key")
