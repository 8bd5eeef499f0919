from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from deskcast.cli import main
from deskcast.plans.snapshot import take_snapshot
from deskcast.session import make_temp_path, get_checkpoint_dir
from deskcast.sources.readers import (
    CatalogSource,
    FolderSource,
    SnapshotSource,
    read_table,
)
from deskcast.sources.schemas import OPERATIONAL_TABLES, SCHEMAS, SchemaError
from deskcast.sources.tables import (
    ParquetTable,
    partition_by_id_range,
    partition_by_month,
)
from tests.support import (
    AS_OF,
    assert_same_rows,
    stop_before_commit,
    collect_sorted_tuples,
    write_extract,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "key int, value int")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda partitioning=None: ParquetTable(spark, str(tmp_path), partitioning)


def test_schema_error_lists_all_missing_and_mistyped_columns(spark, tmp_path):
    df = spark.sql("SELECT 'x' AS item_id, 1L AS attempts")
    df.write.parquet(str(tmp_path / "contact_attempts.parquet"))
    expected_message = "item_id is string, expected bigint; column loaded_at is missing"
    with pytest.raises(SchemaError, match=expected_message):
        read_table(spark, str(tmp_path), "contact_attempts")


def test_folder_and_catalog_sources_widen_types_and_drop_extra_columns(spark, tmp_path):
    df = spark.sql("SELECT 'a' AS line, 0 AS extra, 7 AS SERIES_ID, 2S AS line_no")
    path = str(tmp_path / "series_lines.parquet")
    df.write.saveAsTable("default.series_lines", path=path)
    for source in (FolderSource(spark, str(tmp_path)), CatalogSource(spark, "default")):
        lines_df = source.table("series_lines")
        assert (lines_df.schema, collect_sorted_tuples(lines_df)) == (
            SCHEMAS["series_lines"],
            [(7, 2, "a")],
        )


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS"])
def test_timezone_aware_parquet_timestamps_are_read_as_utc(spark, tmp_path, encoding):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", encoding)
    df = session.sql(
        "SELECT 1 item_id, 2 attempts, TIMESTAMP '2019-10-15 12:00:00Z' loaded_at"
    )
    df.write.parquet(str(tmp_path / "contact_attempts.parquet"))
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path), "contact_attempts")
    ) == [(1, 2, AS_OF)]


def test_interrupted_write_leaves_table_unchanged(tmp_path, pairs, reopen):
    reopen().replace(pairs((1, 1)))
    for write in (ParquetTable.append, ParquetTable.replace):
        with stop_before_commit(tmp_path, version=2):
            write(reopen(), pairs((2, 2)))
        assert collect_sorted_tuples(reopen().read()) == [(1, 1)]
    assert len(reopen().unused_folders()) == 2


def test_replace_removes_all_rows_without_affecting_existing_readers(pairs, reopen):
    reopen().replace(pairs((1, 1)))
    previous_df = reopen().read()
    reopen().replace(pairs())
    assert (
        collect_sorted_tuples(reopen().read()),
        collect_sorted_tuples(previous_df),
    ) == ([], [(1, 1)])


def test_upsert_rewrites_only_affected_partitions(pairs, reopen):
    reopen(partition_by_id_range("key", 10)).upsert(
        pairs((1, 1), (2, 2), (11, 3), (21, 4)), ["key"]
    )
    unaffected_files = reopen().read_near(pairs((10, 0))).inputFiles()
    changes_df = pairs((2, 9), (3, 9), (21, None)).withColumn(
        "stays", F.col("value") > 0
    )
    reopen().upsert(changes_df, ["key"], keep="stays")
    assert collect_sorted_tuples(reopen().read()) == [(1, 1), (2, 9), (3, 9), (11, 3)]
    assert reopen().read_near(pairs((10, 0))).inputFiles() == unaffected_files != []


def test_merge_handles_null_partition_key(pairs, reopen):
    for _ in range(2):
        table = reopen(partition_by_id_range("key", 10))
        table.merge(
            pairs((None, 1)),
            lambda existing_df, new_df: existing_df.union(new_df).distinct(),
        )
    assert collect_sorted_tuples(reopen().read()) == [(None, 1)]


def test_view_exposes_current_rows_and_prunes_month_partitions(spark, tmp_path, reopen):
    def make_days_df(*rows):
        return spark.createDataFrame(
            [(date(2019, month, 9), n) for month, n in rows], "day date, n int"
        )

    reopen(partition_by_month("day")).replace(make_days_df((1, 1), (2, 2), (3, 3)))
    reopen().upsert(make_days_df((2, 9)), ["day"])
    main(["view", "current_days", "--table", str(tmp_path)])
    view_df = spark.newSession().table("current_days")
    assert collect_sorted_tuples(view_df, "n") == [(1,), (3,), (9,)]

    # Corrupt the January file to verify that the pruned partition is never read.
    (january_file,) = tmp_path.glob("data/*/day_month=2019-01-01/*.parquet")
    january_file.write_bytes(b"no Parquet")
    recent_df = view_df.where("day_month >= '2019-02-01'")
    assert collect_sorted_tuples(recent_df, "n") == [(3,), (9,)]

    reopen().replace(make_days_df())
    reopen().create_view("current_days")
    assert (
        spark.table("current_days").dtypes,
        spark.table("current_days").count(),
    ) == (view_df.dtypes, 0)


def test_table_expires_only_its_own_unreferenced_writes(spark, pairs, reopen):
    reopen().replace(pairs((1, 1)))
    table = reopen()
    table.replace(pairs((2, 2)))
    previous_run_folders = table.unused_folders()
    table.replace(pairs((3, 3)))
    table.append(pairs((4, 4)))
    table.expire_own_writes()
    assert table.unused_folders() == previous_run_folders != []
    table.create_view("current_pairs")
    assert collect_sorted_tuples(spark.table("current_pairs")) == [(3, 3), (4, 4)]


def test_stale_writer_fails_on_commit_conflict(pairs, reopen):
    stale_writer, first_writer = reopen(), reopen()
    first_writer.append(pairs((1, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.append(pairs((2, 2)))
    assert collect_sorted_tuples(reopen().read()) == [(1, 1)]


def test_missing_table_and_schema_mismatch_raise_clear_errors(pairs, reopen):
    with pytest.raises(FileNotFoundError, match="No table"):
        reopen().read()
    reopen().replace(pairs((1, 1)))
    with pytest.raises(ValueError, match="holds struct<key:int,value:int>"):
        reopen().append(pairs((1, 1)).drop("value"))


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_temp_path(spark, "a") != make_temp_path(spark, "a")
    assert make_temp_path(spark, "a").startswith(get_checkpoint_dir(spark))
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_snapshot_is_exact_copy_and_replaces_previous_snapshot(
    spark, tmp_path, small_extract, dirty_extract
):
    live_source = FolderSource(spark, dirty_extract)
    take_snapshot(FolderSource(spark, small_extract), str(tmp_path))
    take_snapshot(live_source, str(tmp_path))
    snapshot = SnapshotSource(spark, str(tmp_path), live_source)
    for name in (*OPERATIONAL_TABLES, "model_runs"):
        json_expr = "to_json(struct(*)) AS row"
        assert_same_rows(
            *(
                source.table(name).selectExpr(json_expr)
                for source in (snapshot, live_source)
            )
        )


def test_interrupted_snapshot_leaves_all_tables_unchanged(
    spark, tmp_path, small_extract, empty_extract
):
    live_source = FolderSource(spark, small_extract)
    take_snapshot(FolderSource(spark, empty_extract), str(tmp_path))
    with stop_before_commit(tmp_path, version=2):
        take_snapshot(live_source, str(tmp_path))
    snapshot = SnapshotSource(spark, str(tmp_path), live_source)
    assert all(snapshot.table(name).isEmpty() for name in OPERATIONAL_TABLES)


def test_invalid_source_schema_aborts_snapshot_before_any_write(spark, tmp_path):
    source_dir = Path(write_extract(tmp_path / "sources"))
    (source_dir / "monthly_plan.parquet").write_bytes(
        (source_dir / "reviews.parquet").read_bytes()
    )
    with pytest.raises(SchemaError, match="monthly_plan: column batch_id is missing"):
        take_snapshot(FolderSource(spark, str(source_dir)), str(tmp_path / "snapshot"))
    assert not (tmp_path / "snapshot").exists()


def test_empty_sources_are_reported(spark, tmp_path, empty_extract):
    report_df = take_snapshot(FolderSource(spark, empty_extract), str(tmp_path))
    assert collect_sorted_tuples(report_df) == [
        (name, 0, 0, 0, 0) for name in sorted(OPERATIONAL_TABLES)
    ]


@pytest.mark.parametrize("buckets", [1, 4, 2**19])
def test_counts_are_exact_with_null_ids_and_bucket_collisions(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr("deskcast.plans.snapshot._ID_BUCKETS", buckets)
    items = [
        {"item_id": n, "approval_date": AS_OF.date() if n % 2 else None}
        for n in range(10)
    ]
    steps = [{"item_id": n} for n in (1, 1, 2, 77, 77, None, None)]
    null_id_items = [{"rating": 1}, {"rating": 1}, {"rating": 2}]
    source_dir = write_extract(
        tmp_path / "sources", work_items=items + null_id_items, item_steps=steps
    )
    report = collect_sorted_tuples(
        take_snapshot(FolderSource(spark, source_dir), str(tmp_path / "snapshot"))
    )
    assert {("work_items", 13, 1, 8, 3), ("item_steps", 7, 3, 7, 4)} <= set(report)


def test_duplicate_item_ids_fan_out_report_counts(spark, tmp_path):
    items = [
        {"item_id": 1},
        {"item_id": 1},
        {"item_id": 1, "rating": 2},
        {"item_id": 2},
    ]
    steps = [{"item_id": 1}, {"item_id": 2}]
    source_dir = write_extract(tmp_path / "sources", work_items=items, item_steps=steps)
    report = collect_sorted_tuples(
        take_snapshot(FolderSource(spark, source_dir), str(tmp_path / "snapshot"))
    )
    assert {("work_items", 10, 3, 10, 0), ("item_steps", 4, 0, 4, 0)} <= set(report)
