"""Corpus-wide word lookups that avoid shuffling one row per word.

Documents are hash-partitioned by id and text into blocks of a few megabytes, which avoids skew from
both duplicate texts and null ids. Each block reduces its content to distinct values and routes them
to shards by hash, in one packed payload per shard. Each shard processes the values from all blocks
and returns one payload per block. A value that occurs in every document is therefore shuffled once
per block. Blocks and shards grow in number with the corpus, not in size, and their content depends
only on the input rows, so any task can be retried safely.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from deskcast.llm.texts import (
    to_binary_array,
    to_bytes_list,
    flatten_bytes,
    run_start_mask,
)

_PAYLOAD_SCHEMA = "to_block int, shard int, parcel binary"
# Estimated per-row overhead, so that empty texts also count toward the block size.
_ROW_BYTES = 64


class DocumentBlock(NamedTuple):
    """A block's documents in arbitrary order, with the shards' replies in shard order."""

    ids: pa.ChunkedArray
    texts: pa.LargeBinaryArray
    replies: np.ndarray | None


class Parcels(NamedTuple):
    """Payloads packed into a flat array. Payload ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def view(self, dtype: np.dtype | str) -> "Parcels":
        """Reinterpret the raw bytes as ``dtype`` and rescale the offsets to match."""
        return Parcels(self.values.view(dtype), self.bounds // np.dtype(dtype).itemsize)


class BlockPartitionedCorpus:
    """Documents hash-partitioned into blocks. Spark shuffles them only once across all passes."""

    def __init__(
        self, docs: DataFrame, id_col: str, text_col: str, block_bytes: int
    ) -> None:
        text = docs[text_col]
        total_bytes = F.sum(
            F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + _ROW_BYTES
        )
        self._total_bytes = docs.agg(total_bytes).first()[0] or 0
        self._cores = docs.sparkSession.sparkContext.defaultParallelism
        block_id = F.pmod(
            F.xxhash64(docs[id_col], text), F.lit(self.parts_of(block_bytes))
        )
        passthrough_cols = [
            docs[f"`{name}`"] for name in docs.columns if name != text_col
        ]
        self._rows = docs.select(
            block_id.cast("int").alias("block"),
            docs[id_col].alias("id"),
            F.arrow_udf(_compress, "binary")(text).alias("compressed"),
            F.struct(*passthrough_cols).alias("row"),
        )

    def parts_of(self, partition_bytes: int) -> int:
        """Return the partition count for a target partition size, with at least two per core."""
        return max(math.ceil(self._total_bytes / partition_bytes), 2 * self._cores)

    def exchange(
        self,
        build_requests: Callable[[DocumentBlock], tuple[np.ndarray, np.ndarray]],
        handle_requests: Callable[[Parcels], Parcels],
        replies: DataFrame | None = None,
    ) -> DataFrame:
        """Run one request/reply round between blocks and shards, and return the replies.

        ``build_requests`` returns ascending shard ids and the value to send to each. It can use the
        ``replies`` from an earlier round. ``handle_requests`` takes the payloads received by one
        shard and returns one reply per payload.
        """

        def send_requests(rows: pa.Table, block: DocumentBlock) -> pa.Table:
            shard_ids, values = build_requests(block)
            starts = np.flatnonzero(run_start_mask(shard_ids))
            return pa.table(
                {
                    "to_block": np.full(
                        len(starts), rows["block"][0].as_py(), np.int32
                    ),
                    "shard": shard_ids[starts].astype(np.int32),
                    "parcel": _compress(
                        to_binary_array(values, np.append(starts, len(values)))
                    ),
                }
            )

        def send_replies(requests: pa.Table) -> pa.Table:
            payloads = handle_requests(
                Parcels(*flatten_bytes(_decompress(requests["parcel"])))
            )
            return requests.set_column(
                2, "parcel", _compress(to_binary_array(*payloads))
            )

        return (
            self._visit(send_requests, _PAYLOAD_SCHEMA, replies)
            .groupBy("shard")
            .applyInArrow(send_replies, _PAYLOAD_SCHEMA)
        )

    def finish(
        self,
        compute: Callable[[DocumentBlock], dict],
        columns_ddl: str,
        replies: DataFrame,
    ) -> DataFrame:
        """Return the documents without their text, adding or replacing the computed columns."""
        computed_schema = StructType.fromDDL(columns_ddl)
        row_field = self._rows.schema["row"]
        # Timestamps arrive in the session time zone but must be returned in UTC.
        row_type = to_arrow_type(row_field.dataType)
        result = self._visit(
            lambda rows, block: pa.table(
                {"row": rows["row"].cast(row_type), **compute(block)}
            ),
            StructType([row_field, *computed_schema]),
            replies,
        )
        computed_names = {name.lower() for name in computed_schema.names}
        passthrough_cols = [
            name
            for name in row_field.dataType.names
            if name.lower() not in computed_names
        ]
        return result.select(
            *(F.col("row")[name].alias(name) for name in passthrough_cols),
            *computed_schema.names,
        )

    def _visit(
        self, func: Callable, schema: StructType | str, replies: DataFrame | None
    ):
        def apply_without_replies(rows: pa.Table) -> pa.Table:
            return func(
                rows, DocumentBlock(rows["id"], _decompress(rows["compressed"]), None)
            )

        def apply_with_replies(rows: pa.Table, payloads: pa.Table) -> pa.Table:
            values, _ = flatten_bytes(_decompress(payloads.sort_by("shard")["parcel"]))
            return func(
                rows, DocumentBlock(rows["id"], _decompress(rows["compressed"]), values)
            )

        blocks = self._rows.groupBy("block")
        if replies is None:
            return blocks.applyInArrow(apply_without_replies, schema)
        return blocks.cogroup(replies.groupBy("to_block")).applyInArrow(
            apply_with_replies, schema
        )


def _compress(contents: pa.Array) -> pa.Array:
    """Compress each value with Zstandard.

    Spark's default shuffle codec has no entropy coding, which leaves prose about 50% larger.
    """
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(list(map(compress, to_bytes_list(contents))), pa.binary())


def _decompress(contents: pa.ChunkedArray) -> pa.LargeBinaryArray:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(list(map(decompress, to_bytes_list(contents))), pa.large_binary())
