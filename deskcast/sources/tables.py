"""Output tables stored as partitioned Parquet, with a commit log for atomic writes.

Spark's built-in append and overwrite leave partial output if a job stops mid-commit. Here, each
write goes to a new ``data/write=<name>/`` folder, and a numbered commit file under ``versions/``
then lists the active folders. Until that file exists, readers see the previous version.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskcast.session import cached, create_empty_df, run_concurrently
from deskcast.sources.files import Folder, Versions

# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Partitioning(NamedTuple):
    """A low-cardinality date or integer partition column and the SQL expression that derives it."""

    column: str
    sql: str


def partition_by_month(date_col: str) -> Partitioning:
    """Partition by month, for tables whose changes cluster in time."""
    return Partitioning(f"{date_col}_month", f"trunc({date_col}, 'month')")


def partition_by_year(date_col: str) -> Partitioning:
    """Partition by year, for tables with time-clustered changes and few rows per key and month."""
    return Partitioning(f"{date_col}_year", f"year({date_col})")


def partition_by_id_range(
    key: str, range_size: int, max_partitions: int = 1024
) -> Partitioning:
    """Partition by ID range, for tables updated by key. Ranges wrap at ``max_partitions``."""
    return Partitioning(
        f"{key}_range", f"pmod({key} div {range_size}, {max_partitions})"
    )


class Table(Protocol):
    """The interface of a job's output table."""

    def exists(self) -> bool:
        """Return whether the table has been written to."""

    def read(self) -> DataFrame:
        """Read the table."""

    def append(self, rows: DataFrame) -> None:
        """Atomically append ``rows``."""

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""


class Target(Protocol):
    """A destination for output tables."""

    def __call__(self, name: str, partitioning: Partitioning | None = None) -> Table:
        """Open an output table by name."""


class ParquetTable:
    """A versioned table at ``path``. Each instance sees the version it opened plus its own writes.

    Only one writer at a time is supported. A write that finds a newer version raises
    ``FileExistsError``, but simultaneous commits are detected only on file systems where rename
    does not overwrite. The ``partitioning`` cannot change after the first write.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._data = Folder(spark, f"{self.path}/data")
        self._versions = Versions(spark, self.path)
        partition_spec = self._versions.latest.get("partitioning", partitioning)
        self._partitioning = partition_spec and Partitioning(*partition_spec)
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions.latest)

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the result."""
        return self._read(self._folders)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that ``rows`` belong to."""
        return self._read(self._split(rows)[0])

    def create_view(self, name: str) -> None:
        """Register the current version as a catalog view, for readers without this library.

        The view includes the partition column, so filters on it enable partition pruning.
        """
        schema = self._schema
        columns = []
        source = "range(0)"
        for field in schema:
            null_cast = (
                ""
                if self._folders
                else f"CAST(NULL AS {field.dataType.simpleString()}) AS "
            )
            columns.append(f"{null_cast}`{field.name}`")
        if self._folders:
            root = self._data.uri()
            source = f"parquet.`{root}/{{{','.join(self._folders)}}}` WITH (basePath = '{root}')"
        if self._partitioning:
            column, sql = self._partitioning
            columns.append(column if self._folders else f"{sql} AS {column}")
        query = f"SELECT {', '.join(columns)} FROM {source}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with ``rows``."""
        self._write(rows, kept=[])

    def append(self, rows: DataFrame) -> None:
        """Atomically append ``rows``."""
        self._write(self._aligned(rows), self._folders)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by ``changes`` with ``merge_fn(existing, changes)``."""
        affected, unaffected = self._split(changes)
        existing = (
            self._read(affected)
            if self.exists()
            else create_empty_df(self.spark, changes.schema)
        )
        self._write(self._aligned(merge_fn(existing, changes)), unaffected)

    def upsert(
        self, changes: DataFrame, keys: Sequence[str], keep: str | None = None
    ) -> None:
        """Insert ``changes``, replacing existing rows with the same ``keys``.

        ``keep`` names a boolean column that is not stored. A false or null value deletes the key.
        """

        def apply_changes(existing: DataFrame, updates: DataFrame) -> DataFrame:
            upserts = updates if keep is None else updates.where(keep).drop(keep)
            unchanged = existing.join(updates, list(keys), "left_anti")
            return unchanged.select(*upserts.columns).union(upserts).hint("rebalance")

        with cached(changes):
            self.merge(changes, apply_changes)

    def unused_folders(self) -> list[str]:
        """Return the write folders that the current version does not reference.

        A retention policy may expire those that are older than any running reader or writer.
        """
        in_use = {folder.split("/")[0] for folder in self._folders}
        return [
            f"{self._data.path}/{name}"
            for name in self._data.names()
            if name not in in_use
        ]

    def expire_own_writes(self) -> None:
        """Delete unreferenced folders this instance wrote. Readers of those versions will fail."""
        expired = self._own_writes - {folder.split("/")[0] for folder in self._folders}
        for name in expired:
            self._data.delete(name)
        self._own_writes -= expired

    @property
    def _folders(self) -> list[str]:
        return self._versions.latest.get("folders", [])

    @property
    def _schema(self) -> StructType:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        return StructType.fromJson(self._versions.latest["schema"])

    def _read(self, folders: Sequence[str]) -> DataFrame:
        paths = (f"{self._data.path}/{folder}" for folder in folders)
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _split(self, rows: DataFrame) -> tuple[list[str], list[str]]:
        """Split the active folders into those affected by ``rows`` and those unaffected."""
        if not (self._partitioning and self._folders):
            return self._folders, []
        partition_expr = f"nvl(string({self._partitioning.sql}), '{_NULL_PARTITION}')"
        values = {
            value for (value,) in rows.selectExpr(partition_expr).distinct().collect()
        }
        affected = {
            folder for folder in self._folders if folder.rpartition("=")[2] in values
        }
        return sorted(affected), [
            folder for folder in self._folders if folder not in affected
        ]

    def _aligned(self, rows: DataFrame) -> DataFrame:
        if not self.exists():
            return rows
        schema = self._schema
        if dict(rows.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{self.path} holds {schema.simpleString()}, not {rows.schema.simpleString()}."
            )
        return rows.select(*schema.fieldNames())

    def _write(self, rows: DataFrame, kept: Sequence[str]) -> None:
        name = f"write=w{uuid.uuid4().hex}"
        output_path = f"{self._data.path}/{name}"
        new_folders = [name]
        if self._partitioning:
            # Write without repartitioning so a skewed partition is not shuffled to a single task.
            column, sql = self._partitioning
            rows.withColumn(column, F.expr(sql)).write.partitionBy(column).parquet(
                output_path
            )
            entries = Folder(self.spark, output_path).names()
            new_folders = [f"{name}/{entry}" for entry in entries if "=" in entry]
        else:
            rows.write.parquet(output_path)
        self._own_writes.add(name)
        schema = rows.schema.jsonValue()
        folders = [*kept, *new_folders]
        self._versions.add(
            partitioning=self._partitioning, schema=schema, folders=folders
        )


def create_folder_target(spark: SparkSession, folder: str) -> Target:
    """Return a target that opens Parquet tables under ``folder``."""
    return lambda name, partitioning=None: ParquetTable(
        spark, f"{folder}/{name}", partitioning
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = ParquetTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()


def store_all(folder: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Concurrently ``store`` each table at ``<folder>/<name>`` and return the results by name."""
    spark = next(iter(tables.values())).sparkSession
    writes = (partial(store, rows, f"{folder}/{name}") for name, rows in tables.items())
    return dict(zip(tables, run_concurrently(spark, *writes)))
