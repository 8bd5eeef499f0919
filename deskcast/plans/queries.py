"""Entry points that run each job once over a folder of source tables.

Each job writes its output to a new folder under ``spark.checkpoint.dir``.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from deskcast.capacity.history import ForecastScope
from deskcast.functions.dates import ForecastHorizon
from deskcast.plans.company_forecast import run_company_forecast
from deskcast.plans.scoring import score_all_items, train_and_save_model
from deskcast.plans.series_analysis import (
    run_likelihood_diagnostics,
    run_series_analysis,
)
from deskcast.plans.snapshot import take_snapshot
from deskcast.series.points import get_current_points
from deskcast.session import make_temp_path
from deskcast.sources.readers import EXTRACT_TIME, FolderSource, read_table
from deskcast.sources.tables import create_folder_target

# Callback and document workload driven by funded loans, using the source system's labels.
FUNDING_SCOPE = ForecastScope(
    plan_metric="funded #",
    history_start=date(2018, 1, 1),
    queue="Verification Callback",
    decision_types=("Approval Review", "Document Review"),
)


def series_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every series file, fit its model, and compute diagnostics and backtest error."""
    lines = read_table(spark, folder, "series_lines")
    return run_series_analysis(lines, make_temp_path(spark, "series-analysis"))


def arima_likelihood_diagnostics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute diagnostics and a one-step forecast for each series' maximum-likelihood model."""
    points = get_current_points(read_table(spark, folder, "series_points"))
    return run_likelihood_diagnostics(
        points, make_temp_path(spark, "likelihood-diagnostics")
    )


def company_capacity_forecast_job(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACT_TIME,
    scope: ForecastScope = FUNDING_SCOPE,
) -> DataFrame:
    """Compute and publish a company-wide capacity forecast, by default for the funding workload."""
    target = create_folder_target(spark, make_temp_path(spark, "company-forecast"))
    return run_company_forecast(
        FolderSource(spark, folder), target, ForecastHorizon(as_of), scope
    )


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a classifier, then reload it to score and rank all items."""
    source = FolderSource(spark, folder)
    output_dir = make_temp_path(spark, "scoring")
    train_and_save_model(source, f"{output_dir}/model")
    return score_all_items(
        source, create_folder_target(spark, output_dir), f"{output_dir}/model"
    )


def source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the operational sources into a validated snapshot and return a data quality report."""
    return take_snapshot(FolderSource(spark, folder), make_temp_path(spark, "snapshot"))
