"""Test loading CSV files with a configurable date format."""

from datetime import date

from pytest import approx

from deskcast.cli import main
from deskcast.sources.tables import create_folder_target
from tests.support import MONTHLY_SALES, collect_sorted_tuples


def test_keeps_last_finite_value_per_date_and_reports_unmatched_files(
    spark, tmp_path, caplog
):
    # The fifth and later lines are intentionally malformed.
    lines = [
        "Date,Sales",
        "01/31/2018,5",
        '"01/31/2018", "-1.5E2"\r',
        "02/01/2018,.5",
        "01/31/2018,",
    ]
    lines += [
        "01/31/2018,NaN",
        "01/31/2018,1e999",
        "01/31/2018,7d",
        "01/31/2018,1,2",
        "01/31/2018",
    ]
    lines += ["02/30/2018,1", "", "The end"]
    csv_folder = tmp_path / "delivered"
    csv_folder.mkdir()
    (csv_folder / "1.csv").write_text("\n".join(lines))
    (csv_folder / "2.csv").write_text("Date,Sales\n2018-01-31,5\n")
    (csv_folder / "3.csv").write_text("03/01/2018,n/a\n")

    path_args = ["--csv-folder", str(csv_folder), "--output", str(tmp_path)]
    main(["load-series", *path_args, "--date-format", "MM/dd/yyyy"])

    get_table = create_folder_target(spark, str(tmp_path))
    expected_points = [(1, date(2018, 1, 31), -150.0, 2), (1, date(2018, 2, 1), 0.5, 1)]
    assert collect_sorted_tuples(get_table("points").read()) == expected_points
    assert (
        collect_sorted_tuples(get_table("unmatched_files").read()) == [(2, 2)]
        and "fits no line" in caplog.text
    )
    reason_counts_df = (
        get_table("quarantine").read().where("series_id = 1").groupBy("reason").count()
    )
    assert collect_sorted_tuples(reason_counts_df) == [
        ("bad_date", 4),
        ("bad_value", 6),
    ]


def test_series_job_accepts_date_format(spark, tmp_path):
    csv_folder = tmp_path / "delivered"
    csv_folder.mkdir()
    lines = (
        f"{2016 + i // 12}-{i % 12 + 1:02},{y}" for i, y in enumerate(MONTHLY_SALES)
    )
    (csv_folder / "sales.csv").write_text("\n".join(lines))
    main(
        [
            "series",
            "--csv-folder",
            str(csv_folder),
            "--output",
            str(tmp_path),
            "--date-format=yyyy-MM",
        ]
    )
    (overview,) = (
        create_folder_target(spark, str(tmp_path))("overview").read().collect()
    )
    assert (overview.n_points, overview.ar1, overview.mse) == approx(
        (36, -1.2012, 6393.2), rel=1e-4
    )
