"""Python worker memory usage does not grow with the number of series."""

import tracemalloc

import numpy as np

from deskcast.series import arima, likelihood
from tests.support import (
    get_final_plan,
    get_max_arrow_batch_bytes,
    make_random_walk,
    make_series_df,
)


def make_lagged_random_walk(session):
    return arima.add_lagged_differences(
        make_series_df(session, {1: make_random_walk(40)})
    )


def test_backtest_limits_arrow_batch_size(spark):
    session = spark.newSession()
    likelihood.walk_forward(make_lagged_random_walk(session))
    assert get_max_arrow_batch_bytes(session) < 5e6


def test_configured_arrow_batch_limit_is_preserved(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "10m")
    likelihood.walk_forward(make_lagged_random_walk(session))
    assert 10e6 < get_max_arrow_batch_bytes(session) < 11e6


def test_fit_limits_arrow_batch_size(spark):
    session = spark.newSession()
    arima.fit(make_lagged_random_walk(session))
    assert get_max_arrow_batch_bytes(session) < 5e6


def test_likelihood_residuals_limit_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    lagged_df = make_lagged_random_walk(session)
    assert likelihood.residuals(lagged_df, likelihood.fit(lagged_df)).count() == 39
    assert get_max_arrow_batch_bytes(session) < 5e6


def test_likelihood_residuals_use_at_most_two_python_workers_per_task(spark):
    lagged_df = make_lagged_random_walk(spark)
    stages = get_final_plan(
        likelihood.residuals(lagged_df, likelihood.fit(lagged_df))
    ).split("Exchange")
    assert max(stage.count("ArrowEvalPython") for stage in stages) == 2
