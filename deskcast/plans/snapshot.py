"""Create a validated source snapshot shared by a day's jobs, and report on its data quality."""

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.session import run_concurrently
from deskcast.sources.files import Versions
from deskcast.sources.readers import Source, read_table
from deskcast.sources.schemas import OPERATIONAL_TABLES

_COUNT_COLUMNS = ("n_rows", "repeated_rows", "undated_rows")
# Must be a power of two, and small enough for the bucket ids to be broadcast.
_ID_BUCKETS = 2**19


def take_snapshot(source: Source, folder: str) -> DataFrame:
    """Copy each source to a new snapshot under ``folder`` and return its data quality report.

    A single marker commits all tables atomically, so an invalid source or an interrupted run leaves
    the previous snapshot intact. Use ``SnapshotSource`` to read the snapshot.
    """
    spark = source.spark
    snapshot_name = f"copy-{uuid.uuid4().hex}"
    versions = Versions(spark, folder)
    write_tasks = [
        partial(
            source.table(name).write.parquet, f"{folder}/{snapshot_name}/{name}.parquet"
        )
        for name in OPERATIONAL_TABLES
    ]
    run_concurrently(spark, *write_tasks)
    versions.add(copy=snapshot_name)
    tables = {
        name: read_table(spark, f"{folder}/{snapshot_name}", name)
        for name in OPERATIONAL_TABLES
    }
    known_items = _get_known_items(tables["work_items"])
    reports = (
        _build_data_quality_report(name, df, known_items) for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _get_known_items(work_items: DataFrame) -> DataFrame:
    """Return the item ids with a missing-date flag, partitioned by ``item_id``.

    Spark reuses the scan and shuffle as long as every consumer reads all rows and columns.
    """
    is_undated = _has_null_date("work_items").alias("is_undated_item")
    return work_items.select("item_id", is_undated).repartition("item_id")


def _build_data_quality_report(
    table_name: str, df: DataFrame, known_items: DataFrame
) -> DataFrame:
    counts = (
        _count_work_item_quality_issues(df, known_items)
        if table_name == "work_items"
        else _count_quality_issues(table_name, df, known_items)
    )
    return counts.agg(
        F.lit(table_name).alias("table_name"),
        *map(_sum_or_zero, (*_COUNT_COLUMNS, "unknown_item_rows")),
    )


def _count_quality_issues(
    table_name: str, df: DataFrame, known_items: DataFrame
) -> DataFrame:
    """Count duplicate rows, rows with a null date and rows that reference an unknown item.

    Aggregates duplicates first and then by item, so later stages are not skewed by hot keys.
    """
    n_rows = F.col("n_rows")
    counts = (
        df.groupBy(*df.drop("loaded_at").columns)
        .agg(F.count("*").alias("n_rows"))
        .withColumn("repeated_rows", n_rows - 1)
        .withColumn("undated_rows", F.when(_has_null_date(table_name), n_rows))
    )
    is_unknown = F.lit(False)
    if "item_id" in df.columns:
        # A left join would push a not-null id filter into ``known_items``, forcing another scan.
        counts = (
            counts.groupBy("item_id")
            .agg(*map(_sum_or_zero, _COUNT_COLUMNS))
            .join(known_items, "item_id", "full")
        )
        is_unknown = F.col("is_undated_item").isNull()
    return counts.select(
        *_COUNT_COLUMNS, F.when(is_unknown, n_rows).alias("unknown_item_rows")
    )


def _count_work_item_quality_issues(df: DataFrame, known_items: DataFrame) -> DataFrame:
    """Count quality issues in ``work_items``, comparing full rows only for duplicate candidates.

    A row with a unique id cannot be a duplicate, so it needs no wide-row comparison. Duplicate and
    null ids are looked up by hash bucket, which bounds the broadcast size.
    """
    # Reference both columns to prevent column pruning. A null id gets a count of 0.
    id_count = F.expr("count(item_id, is_undated_item) AS uses")
    duplicate_or_null_ids = (
        known_items.groupBy("item_id").agg(id_count).where("uses != 1")
    )
    bucket = F.xxhash64("item_id").bitwiseAND(_ID_BUCKETS - 1)
    candidate_buckets = F.broadcast(
        duplicate_or_null_ids.select(bucket.alias("bucket")).distinct()
    )
    join_condition = bucket == F.col("bucket")

    ids = known_items.join(candidate_buckets, join_condition, "left")
    candidates = df.join(candidate_buckets, join_condition, "left_semi")
    candidate_counts = _count_quality_issues(
        "work_items", candidates, ids.where("bucket IS NOT NULL")
    )
    unique_counts = ids.where("bucket IS NULL").selectExpr(
        "1 AS n_rows", "int(is_undated_item) AS undated_rows"
    )
    return candidate_counts.unionByName(unique_counts, allowMissingColumns=True)


def _has_null_date(table_name: str) -> Column:
    date_column = OPERATIONAL_TABLES[table_name]
    return F.col(date_column).isNull() if date_column else F.lit(False)


def _sum_or_zero(count: str) -> Column:
    return F.coalesce(F.sum(count), F.lit(0)).alias(count)
