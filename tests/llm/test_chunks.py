"""Tests for splitting skewed groups into chunks."""

import pytest
from pyspark.sql import functions as F

from deskcast.llm.chunks import collect_in_chunks
from deskcast.operators import joins


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_skewed_group_chunks_are_spread_across_partitions(
    fixed_plans, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    df = fixed_plans.range(4002).selectExpr("greatest(id, 3999) AS kind", "id")
    chunks = collect_in_chunks(df, "kind", "id", "id", chunk_rows=100, min_rows=2)
    actual = chunks.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(member for chunk in actual for member in chunk.members) == list(
        range(4000)
    )
    assert max(len(chunk.members) for chunk in actual) < 150
    assert len({chunk.task for chunk in actual}) == 4
