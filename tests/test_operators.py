"""Skew-safe operators match their standard equivalents and distribute hot keys across tasks."""

import pytest
from pyspark.sql import functions as F

from deskcast.operators import joins
from deskcast.operators.segments import SEGMENT_STEPS, with_position_and_lags
from deskcast.operators.splits import with_daily_holdout, with_holdout
from tests.support import assert_same_rows, get_final_plan, make_series_df


def get_largest_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition.

    All columns are collected because Spark detects skew by partition size in bytes.
    """
    partition_ids = df.withColumn("partition", F.spark_partition_id()).toArrow()[
        "partition"
    ]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


@pytest.mark.parametrize(
    "size, expected", [(0, 0), (1, 1), (4, 2), (100, 33), (300_001, 99_001)]
)
def test_holdout_has_exact_size(spark, size, expected):
    split_df = with_holdout(spark.range(-2, size - 2), "id", 0.33, seed=69)
    assert split_df.agg(F.count("is_test"), F.count_if("is_test")).first() == (
        size,
        expected,
    )


def test_holdout_is_random_and_depends_only_on_ids_and_seed(spark):
    def get_holdout_ids(df, seed):
        return {
            row.id
            for row in with_holdout(df, "id", 0.33, seed).where("is_test").collect()
        }

    ids_df = spark.range(10_000)
    holdout_ids = get_holdout_ids(ids_df, 69)
    assert (
        get_holdout_ids(ids_df.repartition(7).sortWithinPartitions(F.desc("id")), 69)
        == holdout_ids
    )
    assert len(holdout_ids & set(range(5000))) / 5000 == pytest.approx(0.33, abs=0.02)
    assert len(holdout_ids & get_holdout_ids(ids_df, 70)) / len(
        holdout_ids
    ) == pytest.approx(0.33, abs=0.03)


def test_daily_holdout_has_exact_size_per_group(spark):
    groups_df = spark.createDataFrame([(1,), (5,), (11,), (35,)], "size int")
    days_df = groups_df.withColumn("day", F.explode(F.sequence(F.lit(1), "size")))
    split_df = with_daily_holdout(days_df, ["size"], "day", 0.2, seed=1)
    counts_df = split_df.where("is_test").groupBy("size").count()
    assert dict(counts_df.collect()) == {1: 1, 5: 1, 11: 3, 35: 7}
    assert_same_rows(
        with_daily_holdout(days_df.repartition(5), ["size"], "day", 0.2, seed=1),
        split_df,
    )


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session with AQE skew thresholds lowered to 1 KB so small partitions get split."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1k")
    return session


def test_skew_safe_left_join_splits_hot_key_across_tasks(splitting):
    parents_df = splitting.range(3000).selectExpr(
        "nullif(id, 1) AS key", "id AS parent"
    )
    key_expr = (
        "CASE id % 10 WHEN 0 THEN id DIV 20 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE 7 END"
    )
    children_df = splitting.range(20_000).selectExpr(
        f"{key_expr} AS key", "id % 9000 AS child"
    )
    joined_df = joins.skew_safe_left_join(parents_df, children_df, "key")
    assert_same_rows(joined_df, parents_df.join(children_df, "key", "left"))
    assert get_largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("limit, join", [(100, "BroadcastHashJoin"), (99, "skew=true")])
def test_lookup_join_avoids_skew_with_or_without_broadcast(
    splitting, monkeypatch, limit, join
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    skewed_df = splitting.range(9000).selectExpr(
        "IF(id % 3 = 0, nullif(id, 0), 7) AS key", "id"
    )
    lookup_df = splitting.range(100).selectExpr("id AS key", "-id AS value")
    joined_df = skewed_df.join(joins.broadcast_if_small(lookup_df), "key", "left")
    assert join in get_final_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert get_largest_partition_share(joined_df) < 0.3


def test_prefilter_is_skipped_when_keys_exceed_broadcast_limit(spark, monkeypatch):
    df, keys_df = spark.range(10), spark.range(3)
    assert joins.prefilter_by_keys(df, keys_df, ["id"]).count() == 3
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2)
    assert joins.prefilter_by_keys(df, keys_df, ["id"]).count() == 10


@pytest.mark.parametrize("days_apart", [1, SEGMENT_STEPS // 2, 3 * SEGMENT_STEPS])
def test_lags_cross_segment_boundaries_but_not_series(spark, days_apart):
    points_df = make_series_df(spark, {1: range(1, 12), 2: range(1, 3)}, days_apart)
    rows = with_position_and_lags(
        points_df, ["series_id"], depth=4, start="head"
    ).collect()
    assert len(rows) == 13
    for row in rows:
        assert (row.position, row.n_points) == (row.y, {1: 11, 2: 2}[row.series_id])
        assert row.start == [1, 2, 3, 4][: row.n_points]
        for lag in range(1, 5):
            assert row[f"prev{lag}"] == (row.y - lag if row.y > lag else None)


def test_rejects_key_that_collides_with_segment_column(spark):
    points_df = make_series_df(spark, {1: [1.0]}).withColumnRenamed(
        "series_id", "segment"
    )
    with pytest.raises(ValueError, match="rename that key"):
        with_position_and_lags(points_df, ["segment"])


def test_long_series_is_distributed_across_tasks(fixed_plans):
    lagged_df = with_position_and_lags(
        make_series_df(fixed_plans, {1: range(1, 100_001)}), ["series_id"], depth=1
    )
    assert lagged_df.where("position = y AND prev1 = y - 1").count() == 99_999
    assert get_largest_partition_share(lagged_df) < 0.5
