"""Bin packing of token pieces into as few training sequences as possible."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskcast.llm.patterns import PackingPlan, plan_sequences
from deskcast.session import materialize

# Pieces of each length are ranked across this many salt buckets to avoid skew on common lengths.
_PARTS_PER_LENGTH = 1024
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    key_cols: tuple[str, ...] = ("doc_id", "piece"),
    length_col: str = "length",
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, with no gaps.

    Only the length histogram is collected and only the resulting plan is broadcast; both are
    bounded by the capacity. Pieces of equal length are assigned in key hash order, so the result
    does not depend on partitioning. Rows with null or duplicate keys each get their own slot.
    Other columns pass through unless an output column replaces them. Empty input returns an empty
    result. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    salted_df = materialize(
        pieces.select(
            pieces[length_col].cast("long").alias("length"),
            F.pmod(F.xxhash64(*key_cols), F.lit(_PARTS_PER_LENGTH)).alias("part"),
            F.struct(*(f"`{name}`" for name in passthrough_cols)).alias("row"),
        )
    )
    bucket_counts_df = materialize(salted_df.groupBy("length", "part").count())
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(
            plan_sequences(_collect_length_histogram(bucket_counts_df, capacity))
        )
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("count")
    bucket_window = Window.partitionBy("length", "part").orderBy(
        *(F.col("row")[key] for key in key_cols)
    )
    ranked_df = (
        salted_df.withColumn("number", F.row_number().over(bucket_window))
        .join(
            bucket_counts_df.select("length", "part", rank_offset.alias("earlier")),
            ["length", "part"],
        )
        .withColumn("rank", F.col("earlier") + F.col("number") - 1)
    )
    candidates_df = ranked_df.join(F.broadcast(slots_df), "length")
    return candidates_df.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame, tokens_col: str = "tokens") -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``tokens`` and piece ``offsets``."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", F.col(tokens_col).alias("tokens")))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.tokens", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("tokens"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _collect_length_histogram(bucket_counts_df: DataFrame, capacity: int) -> np.ndarray:
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = np.zeros(capacity + 1, np.int64)
    for size, count in bucket_counts_df.groupBy(length).sum("count").collect():
        histogram[size] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}.")
    return histogram


def _build_slot_table(plan: PackingPlan) -> pa.Table:
    """Build a lookup table assigning a range of piece ranks to each (pattern, length) pair."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for pattern, repeats in sorted(plan.items()):
        offset = 0
        for length, copies in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += copies * repeats
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    copies,
                    next_sequence_id,
                    offset,
                )
            )
            offset += copies * length
        next_sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
