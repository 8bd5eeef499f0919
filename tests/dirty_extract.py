"""A small, fully synthetic extract with far more data quality issues than a real one.

Values are sampled with a fixed seed from lists of boundary values for every rule, plus nulls,
NaN, infinities and near misses. A tenth of the rows are then duplicated.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan
from pathlib import Path

from tests.support import AS_OF, write_extract

_QUEUE = "Verification Active Answer"
_STEP_CODES = ["IDV", "POI", "BOV-PV", "UB", "idv", "IDV ", "", "NEW", None]

# Deliberately corrupted CSV lines.
_MALFORMED_LINES = [
    *(
        "",
        "\r",
        " ",
        "\r\r",
        '"1-01"',
        '"1-01",',
        "1-01,abc",
        '"1-13",4',
        '"1-00",4',
        '"11-01",4',
    ),
    *(
        '"1-01,4',
        '1-01",4',
        '1-01,"4',
        "1-01;4",
        "1-01,4,5",
        "1-01, 4",
        "1-01,4.",
        "1-01,.4",
    ),
    *("1-01,1e3", "1-01,+4", "1-01,4\r\r", "1-01,4\n", "1-01\r", "\ufeff1-01,4"),
    *("\u0661-01,4", "1-01,\u0664"),
    "Sales over three years, in units " * 300,
]


def write_dirty_extract(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    unique_key_tables = {
        "work_items": _make_work_items(rng),
        "model_runs": _make_model_runs(),
    }
    tables_with_duplicates = {
        **_make_item_child_tables(rng),
        **_make_desk_fact_tables(rng),
        **_make_plan_tables(rng),
        **_make_series_tables(rng),
    }
    for rows in tables_with_duplicates.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    return write_extract(folder, **unique_key_tables, **tables_with_duplicates)


def _rows(rng: random.Random, count: int, **choices) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def _make_dates(end_date: date, count: int) -> list[date]:
    return [end_date - timedelta(offset) for offset in range(count)]


_RECENT_DAYS = [
    *_make_dates(date(2019, 10, 17), 80),
    date(2016, 12, 31),
    date(2017, 1, 1),
    None,
]
_LOAD_TIMES = [datetime(2018, 5, 1), datetime(2019, 1, 1), datetime(2019, 10, 1), AS_OF]
_ATTRIBUTES = {
    "amount": [
        Decimal("1000.10"),
        Decimal("2500.00"),
        Decimal("0.00"),
        Decimal("-5.00"),
        None,
    ],
    "apr": [Decimal("0.12345"), Decimal("0.20000"), None],
    "is_fraud": [True, False, None],
}


def _make_work_items(rng: random.Random) -> list[dict]:
    check_times = [
        AS_OF - timedelta(seconds=offset) for offset in (3600, 3601, 9000, 9000, 90000)
    ]
    rows = _rows(
        rng,
        1500,
        desk_id=[1] * 30 + [2] * 10 + [3],
        approval_date=_RECENT_DAYS,
        is_active=[True, True, True, False, False, False, None],
        is_manual=[True, False, None, None],
        check_complete=[True] * 8 + [False, None],
        check_flag=[False] * 8 + [True, None],
        checked_at=[*check_times, None],
        doc_status=["None"] * 12 + ["none", "None ", "", None],
        rating=[0, 1, 2, 9, None],
        **_ATTRIBUTES,
    )
    rows.append({"desk_id": 4, "approval_date": date(2019, 3, 1), "is_active": False})
    return [row | {"item_id": item_id} for item_id, row in enumerate(rows)]


def _make_model_runs() -> list[dict]:
    return [
        {"model_id": 3, "forecast_id": 20, "description": 'it\'s\n"quoted"'},
        {"model_id": 41, "forecast_id": 7},
    ]


def _make_item_child_tables(rng: random.Random) -> dict[str, list[dict]]:
    skewed_item_ids = [*range(1600), *[7] * 800]
    return {
        "item_steps": _rows(
            rng,
            3000,
            item_id=skewed_item_ids,
            step_code=_STEP_CODES,
            opened_at=[AS_OF, None],
            note=[None, None, "", "x" * 9000],
        ),
        "contact_attempts": _rows(
            rng,
            3000,
            item_id=skewed_item_ids + [None] * 100,
            attempts=[0, 1, 1, 2, -1, None],
            loaded_at=_LOAD_TIMES,
        ),
        "training_rows": _rows(
            rng,
            900,
            item_id=skewed_item_ids[1200:1800],
            step_code=_STEP_CODES,
            label=[True, True, False, None],
            rating=[1, 2, None],
            **_ATTRIBUTES,
        ),
    }


def _make_desk_fact_tables(rng: random.Random) -> dict[str, list[dict]]:
    common_columns = {"desk_id": [1] * 20 + [2] * 9 + [5], "loaded_at": _LOAD_TIMES}
    boundary_times = [
        datetime(2019, 4, 16),
        datetime(2019, 10, 15),
        datetime(2019, 10, 12),
    ]
    submission_types = ["Approval Review", "Cancellation Review", "Escalation Review"]
    return {
        "inbound_calls": _rows(
            rng,
            2500,
            call_id=[*range(6), None, None],
            call_date=_RECENT_DAYS,
            queue=[_QUEUE] * 5 + [_QUEUE.lower(), f"{_QUEUE} ", None],
            **common_columns,
        ),
        "decisions": _rows(
            rng,
            2500,
            decision_id=[1, 2, None],
            item_id=[*range(5), 9999, None],
            submit_date=_RECENT_DAYS,
            submission_type=[
                *submission_types,
                *submission_types,
                "Approval Review ",
                "Other",
                None,
            ],
            **common_columns,
        ),
        "reviews": _rows(
            rng,
            1200,
            item_id=[*range(16), None],
            review_ts=[
                *boundary_times,
                *(ts - timedelta(seconds=1) for ts in boundary_times),
                None,
            ],
            reviewer=["zoë", "zoë", "ZOË", "zoë ", "", None],
            **common_columns,
        ),
    }


def _make_plan_tables(rng: random.Random) -> dict[str, list[dict]]:
    values = [0.0, 2.5, 3.5, 7.25, 31.0, -4.0, nan, inf, -inf, None]
    plan = _rows(
        rng,
        160,
        batch_id=[1, 2, 3],
        desk_id=[1, 1, 1, 2, 2, 3, 4, 6],
        month_start=[
            date(2019, 12, 1),
            date(2020, 1, 1),
            date(2020, 2, 1),
            date(2020, 1, 9),
            None,
        ],
        metric=["gross TILA #"] * 6 + ["Gross TILA #", "gross TILA # ", None],
        plan_value=values,
        is_current=[True, True, True, False, None],
        loaded_at=_LOAD_TIMES,
    )
    plan.append({"desk_id": 8, "is_current": False})
    today, july_first = AS_OF.date(), date(2019, 7, 1)
    # Desk 2 published its current batch today along with a higher batch id; desk 3 is up to date.
    publications = [
        (1, 3, date(2019, 6, 30)),
        (1, 1, july_first),
        (1, 2, july_first),
        (2, 1, july_first),
    ]
    publications += [
        (2, 3, today),
        (2, 4, today),
        (3, 3, july_first),
        (5, 1, date(2019, 9, 15)),
    ]
    published = [
        row
        | {"desk_id": desk_id, "batch_id": batch_id, "published_date": published_date}
        for desk_id, batch_id, published_date in publications
        for row in _rows(
            rng,
            90,
            forecast_date=_RECENT_DAYS[:70],
            volume=values,
            calls=values,
            decisions=values,
        )
    ]
    return {"monthly_plan": plan, "published_forecasts": published}


def _make_series_tables(rng: random.Random) -> dict[str, list[dict]]:
    series_values = [
        [round(rng.gauss(100, 20), 1) for _ in range(n)]
        for n in (1, 2, 6, 7, 12, 19, 50)
    ]
    series_values += [
        [4.2] * 30,
        [round(0.1 * n, 1) for n in range(30)],
        [-3.0, 5.0] * 15,
    ]
    series_values += [[rng.choice([0, 0, rng.randint(1, 99)]) for _ in range(110)]]
    points, lines = [], []
    for series_id, values in enumerate(series_values):
        csv_lines = [
            "0-12,1",
            *(f'"{n // 12}-{n % 12 + 1:02}",{y}\r' for n, y in enumerate(values)),
        ]
        csv_lines += [*_MALFORMED_LINES, '0-1,"-07.50"'] if series_id % 3 == 0 else []
        lines += [
            {"series_id": series_id, "line_no": n, "line": line}
            for n, line in enumerate(csv_lines, 1)
        ]
        points += [
            {
                "series_id": series_id,
                "ts": date(2012 + n // 6, n % 6 * 2 + 1, 1),
                "y": float(y),
            }
            for n, y in enumerate(values)
        ]
    points += _rows(
        rng,
        400,
        series_id=[50],
        ts=_make_dates(date(2015, 2, 1), 150),
        y=[*map(float, range(-5, 20)), nan, inf, None],
        loaded_at=_LOAD_TIMES,
    )
    points += _rows(
        rng, 5, series_id=[51], ts=_make_dates(date(2019, 1, 1), 3), y=[nan, -inf, None]
    )
    return {"series_points": points, "series_lines": lines}
