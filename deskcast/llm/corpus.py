"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``<folder>/<name>.parquet``.

    Processing text costs far more than reading it, so a table smaller than one input partition is
    repartitioned across all cores.
    """
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        size_bytes < spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        df.repartition(num_cores)
        if is_small and len(df.inputFiles()) < num_cores
        else df
    )


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)
