from datetime import date, datetime, timedelta
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from deskcast.functions import dates, numbers
from deskcast.functions.categories import one_hot_encode, ordinal_encode
from deskcast.functions.dates import ForecastHorizon

timestamps = st.datetimes(datetime(2000, 1, 1), datetime(2030, 1, 1))


@pytest.fixture
def evaluate(spark):
    """Return a helper that puts values in column ``v`` and collects the results of ``func("v")``."""

    def apply(func, data_type, values):
        df = spark.createDataFrame([(value,) for value in values], f"v {data_type}")
        return [result for (result,) in df.select(func("v")).collect()]

    return apply


def test_forecast_horizon_crosses_year_boundary(spark):
    days = (
        spark.range(1).select(ForecastHorizon(datetime(2022, 11, 15)).days()).first()[0]
    )
    assert (days[0], days[-1], len(days)) == (date(2023, 1, 1), date(2023, 3, 31), 90)
    with pytest.raises(ValueError, match="at least one month"):
        ForecastHorizon(datetime(2022, 11, 15), months=0)


def test_february_has_28_days_unless_leap_aware(evaluate):
    days = [date(2024, 2, 10), date(2024, 4, 30), None]
    assert evaluate(dates.days_in_month, "date", days) == [28, 30, None]
    assert evaluate(lambda v: dates.days_in_month(v, True), "date", days) == [
        29,
        30,
        None,
    ]


def test_weeks_run_from_saturday_to_friday(evaluate):
    days = [date(2021, 12, 31), date(2022, 1, 1), date(2022, 1, 7)]
    assert evaluate(dates.week_number, "date", days) == [52, 1, 1]
    assert evaluate(dates.week_start, "date", days) == [
        date(2021, 12, 25),
        days[1],
        days[1],
    ]


@settings(deadline=None)
@given(timestamps, st.integers(0, 5 * 3600))
def test_hour_cutoff_matches_count_of_hour_boundaries_crossed(as_of, seconds_before):
    earlier = as_of - timedelta(seconds=seconds_before)
    boundaries_crossed = (as_of.hour - earlier.hour) % 24
    assert (earlier < dates.hour_boundary_cutoff(as_of, more_than=1)) == (
        boundaries_crossed > 1
    )


@settings(deadline=None)
@given(st.one_of(timestamps, st.just(datetime(2019, 10, 15))), st.integers(0, 40))
def test_lookback_starts_at_first_midnight_in_window(as_of, days):
    midnight = datetime.fromordinal(dates.lookback_start_date(as_of, days).toordinal())
    assert midnight - timedelta(1) < as_of - timedelta(days) <= midnight


def test_rounds_half_to_even_despite_floating_point_error(evaluate):
    values = [2.5, 3.5, 2.5000000000001, 3.4999999999999, 2.51, -2.5, None]
    assert evaluate(numbers.whole_number, "double", values) == [2, 4, 2, 4, 3, -2, None]


def test_handles_null_and_non_finite_values(evaluate):
    values = [1.5, -1.0, nan, -inf, None]
    assert evaluate(numbers.finite, "double", [*values, inf]) == [
        1.5,
        -1,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(numbers.floor_at_zero, "double", values) == [1.5, 0, 0, 0, 0]


def test_share_of_count_is_exact(evaluate):
    assert evaluate(
        lambda v: numbers.share_of_count(F.col(v), 0.07, True), "int", [100]
    ) == [7]
    assert evaluate(
        lambda v: numbers.share_of_count(F.col(v), 0.29), "int", [100, 1]
    ) == [29, 0]


def test_category_encoding_requires_exact_match(evaluate):
    def encode_as_struct(column_name):
        columns = one_hot_encode(F.col(column_name), ["B-1", "A"], "x")
        return F.struct(*(indicator.alias(name) for name, indicator in columns.items()))

    values = ["A", "a", None]
    assert [row.asDict() for row in evaluate(encode_as_struct, "string", values)] == [
        {"x_b_1": 0, "x_a": 1},
        {"x_b_1": 0, "x_a": 0},
        {"x_b_1": 0, "x_a": 0},
    ]
    assert evaluate(lambda v: ordinal_encode(v, ["B-1", "A"]), "string", values) == [
        2,
        None,
        None,
    ]
