"""Check reports on small synthetic inputs against hand-calculated results."""

from datetime import date, datetime, timedelta
from math import inf, nan

import numpy as np
import pytest
from pytest import approx

from deskcast.capacity import queries as capacity
from deskcast.capacity.history import VERIFICATION_QUEUE
from deskcast.series import queries as series
from tests.brute_force import predict_next_value, fit_least_squares
from tests.support import MONTHLY_SALES, collect_sorted_tuples, write_extract

PUBLISHED_DATE = date(2019, 7, 1)
CALLABLE_ITEM = {
    "approval_date": date(2019, 10, 9),
    "is_active": True,
    "check_complete": True,
    "check_flag": False,
    "checked_at": datetime(2019, 10, 15, 10, 59, 59),
    "doc_status": "None",
}


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: collect_sorted_tuples(
        query(spark, write_extract(tmp_path, **tables))
    )


def october(day):
    return date(2019, 10, day)


def forecast(day, **values):
    return {"published_date": PUBLISHED_DATE, "forecast_date": day, **values}


def make_calls(day, count):
    return [{"call_id": 1, "call_date": day, "queue": VERIFICATION_QUEUE}] * count


def make_reviews_at_twelve_per_day():
    """Build reviews in which only the first reviewer-day, with 12 items, qualifies.

    The rest are excluded: ten items is less than a full day, the 12th is a Saturday,
    and the 15th is the as-of date.
    """
    reviewer_days = [(14, "a", 12), (14, "b", 10), (12, "a", 30), (15, "a", 30)]
    return [
        {"review_ts": datetime(2019, 10, day), "reviewer": reviewer, "item_id": item_id}
        for day, reviewer, item_count in reviewer_days
        for item_id in [*range(item_count), 0]
    ]


def test_series_quality_report(report):
    rows = [
        *(
            (1, date(2019, 1, 1), y, hour)
            for y, hour in ((9.0, 0), (4.0, 1), (5.0, 1), (nan, 2))
        ),
        *((1, date(2019, 4, 1), 5.0, hour) for hour in (0, 1)),
        (1, date(2019, 5, 2), inf, 0),
        (2, date(2020, 2, 28), 1.0, 0),
        (2, date(2020, 3, 1), 2.0, 0),
        (3, date(2019, 1, 1), None, 0),
    ]
    points = [
        {
            "series_id": series_id,
            "ts": ts,
            "y": y,
            "loaded_at": datetime(2019, 1, 1, hour),
        }
        for series_id, ts, y, hour in rows
    ]
    assert report(series.series_quality_report, series_points=points) == [
        (1, 7, 2, 2, 1, date(2019, 1, 1), date(2019, 4, 1), "month", 2, True),
        (2, 2, 0, 2, 0, date(2020, 2, 28), date(2020, 3, 1), "day", 1, False),
        (3, 1, 1, 0, 0, None, None, None, None, None),
    ]


def test_order_selection_compares_all_orders_on_the_same_rows(report):
    values_by_series = {
        1: MONTHLY_SALES,
        2: MONTHLY_SALES[:12],
        3: [3.0, 9.5, 4.0, 1.0, 8.0, 2.5] * 6,
    }
    points = [
        {"series_id": series_id, "ts": date(2019, 1, 1) + timedelta(n), "y": y}
        for series_id, values in values_by_series.items()
        for n, y in enumerate(values)
    ]
    predictors = fit_least_squares(MONTHLY_SALES)[1]
    differences = np.diff(MONTHLY_SALES)[5:]
    expected = []
    for order in range(6):
        sigma2 = np.linalg.lstsq(predictors[:, : order + 1], differences)[1][0] / 30
        neg2_loglik = 30 * (np.log(2 * np.pi * sigma2) + 1)
        expected.append(
            (
                1,
                order,
                sigma2,
                neg2_loglik + 2 * (order + 2),
                neg2_loglik + (order + 2) * np.log(30),
            )
        )
    min_aic = min(row[3] for row in expected)
    actual = report(series.arima_order_selection, series_points=points)
    assert actual == [approx((*row, bool(row[3] == min_aic))) for row in expected]


def test_call_backtest_scores_only_predicted_days_and_excludes_today(report):
    y = [3, 9, 4, 1, 8, 2, 7, 7, 5, 1, 6, 2, 9, 4, 6, 3]
    calls = [
        call
        for n, count in enumerate(y)
        for call in make_calls(PUBLISHED_DATE + timedelta(2 * n), count)
    ]
    calls += make_calls(october(15), 5) + [
        call | {"desk_id": 2} for call in make_calls(PUBLISHED_DATE, 1)
    ]
    *predicted, next_forecast = (
        predict_next_value(y[:n], fit_least_squares(y[:n])[0]) for n in range(13, 17)
    )
    mse = np.mean(np.square(np.subtract(predicted, y[13:])))
    assert report(capacity.call_volume_backtest, inbound_calls=calls) == [
        approx((1, 16, 3, mse, (25 + 4 + 9) / 3, next_forecast)),
        (2, 1, 0, None, None, None),
    ]


def test_hourly_steps_preserve_hour_in_dst_gap(report):
    y = np.random.default_rng(0).integers(1, 9, 40)
    hours = [
        datetime(2019, 9, 29, 2) + timedelta(hours=(n - 35) * (1 if n > 30 else 900))
        for n in range(40)
    ]
    timestamps = [
        hour + timedelta(seconds=3599 * (n % 2))
        for hour, count in zip(hours, y)
        for n in range(count)
    ]
    steps = [{"item_id": 1 + n % 2, "opened_at": ts} for n, ts in enumerate(timestamps)]
    steps += [{"item_id": 1, "opened_at": datetime(2019, 10, 15, 12)}, {"item_id": 1}]
    steps += [{"item_id": 99, "opened_at": hours[-1]}]
    items = [{"item_id": 1}, {"item_id": 2}]
    assert report(
        capacity.hourly_step_walk_forward, item_steps=steps, work_items=items
    ) == [
        (
            1,
            hours[n],
            n,
            y[n],
            approx(predict_next_value(y[:n], fit_least_squares(y[:n])[0])),
        )
        for n in range(26, 40)
    ]
