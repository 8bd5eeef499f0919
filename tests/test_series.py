"""Tests for time series ingestion and descriptive statistics."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from deskcast.operators.segments import partition_by_segment, with_position_and_lags
from deskcast.series import files, points
from deskcast.series.autocorrelation import BLOCK_POINTS, compute_autocorrelation
from deskcast.series.distribution import (
    LONG_SERIES_THRESHOLD,
    estimate_density,
    describe,
)
from deskcast.series.points import SERIES_KEYS
from deskcast.sources.readers import read_table
from tests.support import (
    MONTHLY_SALES,
    assert_same_rows,
    make_random_walk,
    make_series_df,
    stop_before_commit,
    collect_sorted_tuples,
)


def test_read_lines_matches_series_lines_table(spark, tmp_path, small_extract):
    lines_df = read_table(spark, small_extract, "series_lines").distinct()
    for series_id, _, line in collect_sorted_tuples(lines_df):
        with open(
            tmp_path / f"{series_id}.csv", "a", encoding="utf-8", newline=""
        ) as file:
            file.write(f"{line}\n")
    (tmp_path / "notes.txt").write_text("no series")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    # Spark strips the byte order mark (BOM) at the start of a file.
    without_bom = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\ufeff", ""))
    expected_df = lines_df.withColumn("line", without_bom.otherwise(F.col("line")))
    assert_same_rows(files.read_lines(small_split_session, str(tmp_path)), expected_df)


def test_parse_points_keeps_last_line_per_month_and_skips_header(spark):
    # Lines 4 to 6 are intentionally malformed.
    raw_lines = ["1-05,9", '"1-01",266.0\r', '1-1,"-3"', "", "1-13,4", "1-02,n/a"]
    lines_df = spark.createDataFrame(
        [(1, line_no, line) for line_no, line in enumerate(raw_lines, start=1)] * 2,
        "series_id long, line_no int, line string",
    )
    parsed_df = files.parse_points(lines_df)
    assert collect_sorted_tuples(parsed_df) == [(1, date(1901, 1, 1), -3.0, 3)]
    assert dict(
        collect_sorted_tuples(
            files.get_rejected_lines(lines_df, parsed_df), "line_no", "reason"
        )
    ) == {
        2: "superseded",
        4: "blank",
        5: "bad_period",
        6: "bad_value",
    }


def test_merge_is_independent_of_batching_order_and_interruptions(
    spark, tmp_path, dirty_extract
):
    deliveries_df = read_table(spark, dirty_extract, "series_points")

    def merge_bucket(bucket):
        table = points.open_points_table(spark, str(tmp_path))
        points.merge_deliveries(
            table, deliveries_df.where(f"pmod(hash(*), 3) = {bucket}")
        )
        return table

    merge_bucket(2)
    with stop_before_commit(tmp_path, version=2):
        merge_bucket(0)
    for bucket in (0, 1):
        merge_bucket(bucket)
    assert_same_rows(merge_bucket(2).read(), points.get_current_points(deliveries_df))


def test_autocorrelation_of_monthly_sales(spark):
    acf_df = compute_autocorrelation(
        make_series_df(spark, {1: MONTHLY_SALES}), max_lag=3
    )
    expected = {1: 0.662558, 2: 0.716545, 3: 0.603237}
    assert dict(collect_sorted_tuples(acf_df, "lag", "acf")) == approx(
        expected, abs=1e-6
    )


def test_autocorrelation_across_block_boundaries(spark):
    lengths = (BLOCK_POINTS, BLOCK_POINTS + 1, 2 * BLOCK_POINTS, 5 * BLOCK_POINTS - 77)
    series = {length: make_random_walk(length, seed=length) for length in lengths}
    acf_df = compute_autocorrelation(
        make_series_df(spark, series | {0: [0.1] * 5000})
    ).cache()

    assert acf_df.where("series_id = 0").agg(
        F.count("lag"), F.count("acf")
    ).first() == (5000, 0)
    for length, y in series.items():
        centred = y - y.mean()
        expected = [
            centred[lag:] @ centred[: length - lag] for lag in range(1, length + 1)
        ]
        actual = acf_df.where(F.col("series_id") == length).toArrow().sort_by("lag")
        assert actual["lag"].to_pylist() == list(range(1, length + 1))
        np.testing.assert_allclose(
            actual["acf"], expected / (centred @ centred), atol=1e-12
        )


def test_quartiles_are_exact_for_long_series(spark):
    rng = np.random.default_rng(0)
    series = {
        1: rng.normal(size=LONG_SERIES_THRESHOLD + 2),
        2: rng.standard_cauchy(size=6 * LONG_SERIES_THRESHOLD),
        3: rng.permutation([0.0, 1.0] * LONG_SERIES_THRESHOLD),
        4: [3.0, 1.0],
    }
    rows = describe(
        with_position_and_lags(make_series_df(spark, series), SERIES_KEYS),
        SERIES_KEYS,
        "y",
        "n",
    ).collect()
    assert len(rows) == len(series)
    for series_id, *actual in rows:
        y = series[series_id]
        quartiles = np.quantile(y, [0, 0.25, 0.5, 0.75, 1])
        assert actual == approx(
            [len(y), np.mean(y), np.std(y, ddof=1), *quartiles], rel=1e-10
        )


@pytest.mark.parametrize("days_apart", [1, 1000])
def test_density_matches_gaussian_kde(spark, days_apart):
    y = make_random_walk(40)
    segmented_df = partition_by_segment(
        make_series_df(spark, {1: y, 2: [5.0, 5.0], 3: [1.0]}, days_apart), SERIES_KEYS
    )
    actual = (
        estimate_density(segmented_df, SERIES_KEYS, "y", grid_points=50)
        .toArrow()
        .sort_by("grid_no")
    )

    grid = np.linspace(y.min() - np.ptp(y) / 2, y.max() + np.ptp(y) / 2, 50)
    bandwidth = y.std(ddof=1) * 40**-0.2
    kernels = [np.exp(-(((grid - value) / bandwidth) ** 2) / 2) for value in y]
    np.testing.assert_allclose(actual["x"], grid)
    np.testing.assert_allclose(
        actual["density"], np.mean(kernels, 0) / bandwidth / np.sqrt(2 * np.pi)
    )
