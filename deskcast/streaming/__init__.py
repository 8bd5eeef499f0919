"""Tables updated incrementally from Parquet file feeds with Structured Streaming.

Rows may arrive weeks late and must still be counted, so no stream uses a watermark. State is kept
in Spark's RocksDB state store, off the executor heap, and each micro-batch looks up only its own
keys. Updated results are then upserted into the affected partitions.
"""
