"""Spark session setup and helpers for storing intermediate results on shared storage."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

T = TypeVar("T")

SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up checkpoints that are no longer referenced by any DataFrame.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoid recompilation: a job generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Capturing the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
ARROW_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_session_builder(app_name: str = "deskcast") -> SparkSession.Builder:
    """Return a preconfigured builder. The cluster sets master, memory and shuffle partitions."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_SETTINGS)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="deskcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``rows`` as Parquet so later reads of wide data benefit from column pruning."""
    path = make_temp_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    columns = (F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(1).select(*columns).where(F.lit(False))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, with a minimum of one per core."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    n_partitions = int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions, spark.sparkContext.defaultParallelism)


def repartition_for_compute(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``rows`` across all cores before CPU-intensive work on small data.

    The partition count is explicit because AQE would otherwise coalesce the small partitions.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *columns)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at 4 MB for the rest of the session, unless a limit is already set.

    Rows containing whole texts or segments reach Spark's 64 MB default. Each Python step in a task
    holds several copies of its batch, and the worker retains that memory after the task finishes.
    """
    spark.conf.set(ARROW_BATCH_LIMIT_KEY, spark.conf.get(ARROW_BATCH_LIMIT_KEY, "4m"))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_properties(action)) for action in actions]
        return [future.result() for future in futures]
