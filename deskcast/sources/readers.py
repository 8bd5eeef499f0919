"""Readers that load source tables by name and validate them against their declared schemas."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from deskcast.sources.files import Versions
from deskcast.sources.schemas import (
    OPERATIONAL_TABLES,
    validate_schema,
    conform_to_schema,
    get_schema,
)

# Timestamp of the standard extract, and the default as-of time for the predefined queries.
EXTRACT_TIME = datetime(2019, 10, 15, 12)


class Source(Protocol):
    """A set of source tables."""

    spark: SparkSession

    def table(self, name: str, exclude: Collection[str] = ()) -> DataFrame:
        """Read the declared columns not in ``exclude``. Raise ``SchemaError`` on a mismatch."""


@dataclass(frozen=True)
class FolderSource:
    """A folder with one Parquet file or folder per table, named ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def table(self, name: str, exclude: Collection[str] = ()) -> DataFrame:
        """Read the declared columns not in ``exclude``. Raise ``SchemaError`` on a mismatch."""
        path = f"{self.folder}/{name}.parquet"
        try:
            raw_df = self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                raise FileNotFoundError(
                    f"Table {name} is missing at {path}."
                ) from error
            raise
        # Validate first: reading with an explicit schema fills missing columns with nulls.
        validate_schema(name, raw_df.schema, exclude)
        return self.spark.read.schema(get_schema(name, exclude)).parquet(path)


@dataclass(frozen=True)
class CatalogSource:
    """A source backed by one namespace in the Spark catalog."""

    spark: SparkSession
    namespace: str

    def table(self, name: str, exclude: Collection[str] = ()) -> DataFrame:
        """Read the declared columns not in ``exclude``. Raise ``SchemaError`` on a mismatch."""
        return conform_to_schema(
            name, self.spark.table(f"{self.namespace}.{name}"), exclude
        )


class SnapshotSource:
    """A source pinned to the latest snapshot in a folder at the time it is opened.

    Tables outside the snapshot, such as forecast and run history, are read from ``live_source``.
    """

    def __init__(self, spark: SparkSession, folder: str, live_source: Source) -> None:
        version = Versions(spark, folder).latest
        if not version:
            raise FileNotFoundError(f"No snapshot has been written to {folder}.")
        self.spark, self._live = spark, live_source
        self._copies = FolderSource(spark, f"{folder}/{version['copy']}")

    def table(self, name: str, exclude: Collection[str] = ()) -> DataFrame:
        """Read the declared columns not in ``exclude``. Raise ``SchemaError`` on a mismatch."""
        return (self._copies if name in OPERATIONAL_TABLES else self._live).table(
            name, exclude
        )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a Parquet folder and validate its schema."""
    return FolderSource(spark, folder).table(name)
