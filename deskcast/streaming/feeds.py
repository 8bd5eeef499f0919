"""Read file feeds as streams and write streaming results to tables."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deskcast.session import cached, make_temp_path, create_empty_df
from deskcast.sources.files import Folder
from deskcast.sources.schemas import SCHEMAS
from deskcast.sources.tables import ParquetTable, Partitioning

# Default state store settings for all streams. Session settings take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid an extra RocksDB lookup per write, which is only needed to report ``numRowsTotal``.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files that land under ``folder``, with the schema of ``table``."""
    return spark.readStream.schema(SCHEMAS[table]).load(
        folder, "parquet", recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )


def replay_as_stream(df: DataFrame, table: str, n_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame in micro-batches that simulate its original arrival.

    Rows are copied, unchanged and without a shuffle, into one partition per ``loaded_at`` range.
    If all rows have the same load time, they are distributed by hash instead.
    """
    spark = df.sparkSession
    load_time = F.unix_timestamp("loaded_at")
    min_time, max_time = df.agg(F.min(load_time), F.max(load_time)).fillna(0).first()
    folder = make_temp_path(spark, f"{table}-feed")
    if min_time < max_time:
        batch_index = F.floor(
            (load_time - min_time) * n_batches / (max_time - min_time + 1)
        )
    else:
        batch_index = F.pmod(F.xxhash64(*df.columns), F.lit(n_batches))
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(folder)
    n_files = len(spark.read.schema(df.schema).parquet(folder).inputFiles())
    return read_feed(spark, folder, table, max(math.ceil(n_files / n_batches), 1))


def open_stream_table(
    spark: SparkSession,
    folder: str,
    partitioning: Partitioning | None = None,
    name: str = "table",
) -> ParquetTable:
    """Open an output table for the stream checkpointed at ``<folder>/progress``."""
    table = ParquetTable(spark, f"{folder}/{name}", partitioning)
    if table.exists() and not Folder(spark, f"{folder}/progress").names():
        # Without the checkpoint, aggregates would restart from zero and overwrite stored totals.
        raise FileNotFoundError(
            f"{folder} has lost its progress; start over in a new folder."
        )
    return table


@dataclass(frozen=True)
class TableStream:
    """A streaming job that writes each micro-batch of ``changes`` to ``table`` using ``upsert``.

    On restart, Spark replays the unfinished batch with the same rows, so ``upsert`` must be
    idempotent. With ``expire``, each batch deletes this run's superseded writes, which may break
    readers of older versions.
    """

    changes: DataFrame
    upsert: Callable[[DataFrame], None]
    table: ParquetTable
    folder: str
    side_tables: Sequence[ParquetTable] = ()

    def start(self, interval: str = "1 minute", expire: bool = False) -> StreamingQuery:
        """Start a long-running query that polls for new files at the given trigger interval."""
        return self._writer(expire).trigger(processingTime=interval).start()

    def catch_up(self, expire: bool = False) -> DataFrame:
        """Process all available data, then stop and return the table's contents."""
        self._writer(expire).trigger(availableNow=True).start().awaitTermination()
        if not self.table.exists():
            self.upsert(create_empty_df(self.table.spark, self.changes.schema))
        return self.table.read()

    def _writer(self, expire: bool) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, _: int) -> None:
            # count() makes every partition commit its state, even if the upsert never reads it.
            with cached(batch_df):
                if batch_df.count() or not self.table.exists():
                    self.upsert(batch_df)
            if expire:
                for table in (self.table, *self.side_tables):
                    table.expire_own_writes()

        conf = self.changes.sparkSession.conf
        for key, value in STATE_SETTINGS.items():
            conf.set(key, conf.get(key, value))
        return (
            self.changes.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/progress")
            .foreachBatch(process_batch)
        )
