"""End-to-end job tests, including reruns and restarts."""

import numpy as np
import pytest
from pytest import approx

from deskcast.capacity import duckdb_sql as capacity_sql
from deskcast.capacity import queries as capacity
from deskcast.cli import main
from deskcast.priority import queries as priority
from deskcast.series import duckdb_sql as series_sql
from deskcast.sources.readers import read_table
from deskcast.sources.tables import create_folder_target
from tests.support import (
    MONTHLY_SALES,
    assert_same_rows,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture
def target(spark, tmp_path):
    return create_folder_target(spark, str(tmp_path))


def assert_ranked_by_gain(df):
    items = df.toArrow().to_pandas()
    sorted_items = items.sort_values(
        ["expected_gain", "item_id"], ascending=[False, True]
    )
    assert list(sorted_items["rank"]) == list(range(len(items)))
    assert items.probability.between(0, 1).all()
    np.testing.assert_allclose(
        items.expected_gain, items.amount * items.probability * 0.05
    )


@pytest.mark.parametrize(
    "options, ar1, mse, own_sizes",
    [
        ([], -1.2012, 6393.2, {"fit_summary": 2, "residuals": 30, "backtest": 15}),
        (
            ["--exact"],
            -1.1082,
            6958.3,
            {"fit_summary": 1, "residuals": 35, "backtest": 13},
        ),
    ],
)
def test_series_job_writes_all_tables_from_csv_input(
    tmp_path, target, options, ar1, mse, own_sizes
):
    csv_lines = [
        f'"{n // 12 + 1}-{n % 12 + 1:02}",{y}' for n, y in enumerate(MONTHLY_SALES)
    ]
    csv_dir = tmp_path / "delivered"
    csv_dir.mkdir()
    (csv_dir / "sales.csv").write_text(
        "\r\n".join(["period,units", *csv_lines, "", "A footer", ""])
    )
    (csv_dir / "7.csv").write_text("\n".join(["period,units", *csv_lines[:3]]))

    main(["series", "--csv-folder", str(csv_dir), "--output", str(tmp_path), *options])

    sales_row, short_row = target("overview").read().orderBy("status").collect()
    assert (sales_row.ar1, sales_row.n_predicted, sales_row.mse) == approx(
        (ar1, 13, mse), rel=1e-4
    )
    assert None not in sales_row
    assert short_row == (7, 3, "short", *[None] * 8, 0, None)
    expected_counts = {
        "points": 39,
        "quarantine": 2,
        "first_points": 8,
        "autocorrelation": 39,
        "coefficient_tests": 6,
        "roots": 5,
        "residual_summary": 1,
        "residual_density": 1000,
        **own_sizes,
    }
    assert {
        name: target(name).read().count() for name in expected_counts
    } == expected_counts


@pytest.mark.parametrize(
    "command, table, sql",
    [
        ("load-points", "", series_sql.SERIES_REVISION_UPSERT),
        ("load-publications", "", capacity_sql.LATEST_FORECAST_MERGE),
        (
            "load-workload --delivery monday",
            "table",
            capacity_sql.DAILY_WORKLOAD_REFRESH,
        ),
    ],
    ids=["points", "publications", "workload"],
)
def test_load_is_idempotent(tmp_path, target, dirty_extract, command, table, sql):
    for _ in range(2):
        main([*command.split(), "--source", dirty_extract, "--output", str(tmp_path)])
    assert_same_rows(target(table).read(), run_sql(sql, dirty_extract))


def test_jobs_on_empty_sources_publish_nothing(spark, tmp_path, target, empty_extract):
    for job in ("capacity", "priority"):
        main(
            [
                job,
                "--source",
                empty_extract,
                "--target",
                str(tmp_path),
                "--as-of",
                "2019-10-15",
            ]
        )
    assert not target("daily_forecasts").exists()
    assert target("priority_list").read().isEmpty()
    assert collect_sorted_tuples(
        target("model_runs").read(), "model_id", "scoring_rows"
    ) == [(1, 0)]


@pytest.mark.parametrize(
    "command, message",
    [
        ("capacity --source {0} --target {0}", "Table monthly_plan is missing"),
        ("capacity --source {0} --target {0} --months 0", "at least 1"),
        (
            "priority --source {0} --target {0} --as-of 2019-10-15T12:00Z",
            "no time zone",
        ),
        ("score --source {0} --target {0} --model {0}", "model.json does not exist"),
        ("series --csv-folder {0} --output {0}", "holds no CSV file"),
    ],
)
def test_invalid_command_reports_error_and_writes_nothing(
    spark, tmp_path, capsys, command, message
):
    with pytest.raises(SystemExit):
        main(command.format(tmp_path).split())
    assert message in capsys.readouterr().err
    assert not any(tmp_path.iterdir())
