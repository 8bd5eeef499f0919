"""Test the capacity random forest models on held-out days."""

import math
from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pytest
from pytest import approx

from deskcast.capacity import queries
from deskcast.capacity.hindcast import (
    get_hindcast_cutoff,
    compute_hindcast_errors,
    get_items_as_of,
)
from deskcast.capacity.history import DailyHistory
from deskcast.sources.readers import FolderSource
from tests.support import AS_OF, make_source_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def past(spark, extract):
    return DailyHistory.of(FolderSource(spark, extract)).with_stored_volume()


def make_labelled_days_df(spark, samples_by_desk):
    rows = [
        (
            desk_id,
            date(2018, 1, 1) + timedelta(day_offset),
            float(feature),
            30,
            float(label),
        )
        for desk_id, samples in samples_by_desk.items()
        for day_offset, (feature, label) in enumerate(samples)
    ]
    schema = (
        "desk_id long, work_date date, driver double, observed_days long, label double"
    )
    return spark.createDataFrame(rows, schema)


def test_hindcast_does_not_leak_data_after_cutoff(spark):
    # There are always three calls per item. Decisions jump from two to four per manual item in May.
    daily_df = spark.range(650).selectExpr(
        "1L AS desk_id",
        "date_add(DATE '2018-01-01', int(id)) AS day",
        "IF(weekday(day) < 5, 100L, 20L) AS volume",
    )
    history = DailyHistory(
        daily_df.selectExpr(
            "desk_id", "day AS approval_date", "volume", "volume / 2 AS manual_volume"
        ),
        daily_df.selectExpr("desk_id", "day AS call_date", "3 * volume AS calls"),
        daily_df.selectExpr(
            "desk_id",
            "day AS submit_date",
            "IF(day < '2019-05-01', 1, 2) * volume AS decisions",
        ),
    )
    errors = {
        row.measure: row for row in compute_hindcast_errors(history, AS_OF).collect()
    }
    for measure, relative_error in {"volume": 0, "calls": 0, "decisions": 0.5}.items():
        row = errors[measure]
        assert row.n_days == 92
        assert row.learned_mae / row.mean_actual == approx(relative_error, abs=0.02)
        assert row.baseline_mae / row.mean_actual == approx(relative_error, abs=0.02)


def test_items_closed_on_or_after_cutoff_are_active_as_of_cutoff(spark):
    before_cutoff = date(2019, 4, 30)
    cutoff = get_hindcast_cutoff(AS_OF)
    closures = [
        (1, before_cutoff),
        (1, cutoff),
        (2, cutoff),
        (3, None),
        (5, before_cutoff),
    ]
    closures_df = make_source_df(
        spark,
        "item_closures",
        [dict(item_id=i, closed_date=day) for i, day in closures],
    )
    items_df = make_source_df(
        spark, "work_items", [dict(item_id=i, is_active=i > 4) for i in range(1, 7)]
    )
    assert collect_sorted_tuples(
        get_items_as_of(items_df, closures_df, cutoff).where("is_active"), "item_id"
    ) == [(2,), (6,)]
