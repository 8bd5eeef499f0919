"""Command-line interface. Run with ``python -m deskcast <job> ...`` or ``spark-submit``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from deskcast.capacity.history import DEFAULT_SCOPE, ForecastScope
from deskcast.functions.dates import ForecastHorizon
from deskcast.plans import loads
from deskcast.plans.capacity_forecast import run_capacity_forecast
from deskcast.plans.company_forecast import run_company_forecast
from deskcast.plans.database import daily_history
from deskcast.plans.priority_list import run_priority_list
from deskcast.plans.scoring import score_all_items, train_and_save_model
from deskcast.plans.series_analysis import (
    run_likelihood_diagnostics,
    run_series_analysis,
)
from deskcast.plans.snapshot import take_snapshot
from deskcast.priority.eligibility import CallingRules
from deskcast.priority.model import DEFAULT_BOOSTING, BoostingSpec
from deskcast.reports import REPORTS, run_report
from deskcast.series.arima import DEFAULT_SPEC, ArimaSpec
from deskcast.series.files import read_lines
from deskcast.series.points import get_current_points
from deskcast.session import create_session_builder
from deskcast.sources.database import Database
from deskcast.sources.readers import CatalogSource, FolderSource, SnapshotSource, Source
from deskcast.sources.schemas import SchemaError
from deskcast.sources.tables import ParquetTable, Target, create_folder_target, store
from deskcast.streaming import attempts, calls, observations, plan_batches, reviews
from deskcast.streaming.feeds import TableStream, read_feed

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Maps each stream name to the source table of its input feed.
FEEDS = {
    "daily-calls": "inbound_calls",
    "call-alerts": "inbound_calls",
    "productivity": "reviews",
    "callable-items": "contact_attempts",
    "forecast-queue": "monthly_plan",
    "series-forecasts": "series_points",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deskcast").setLevel(logging.INFO)
    spark = create_session_builder(f"deskcast {args.command}").getOrCreate()
    try:
        args.job(spark, args).show()
    except (SchemaError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"deskcast {args.command}: {error}\n")


def _run_series_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit, diagnose and backtest a model for each input series."""
    spec = ArimaSpec(args.lags, args.differences)
    return run_series_analysis(
        _read_series_lines(spark, args), args.output, spec, args.exact, args.date_format
    )


def _run_diagnose_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fit and diagnose a maximum-likelihood model for each typed series."""
    points = get_current_points(_source(spark, args).table("series_points"))
    return run_likelihood_diagnostics(
        points, args.output, ArimaSpec(args.lags, args.differences)
    )


def _run_capacity_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute and publish forecasts for desks that have a new plan batch."""
    source = _source(spark, args)
    target = _build_target(spark, args)
    scope = ForecastScope(
        args.plan_metric, args.history_start, args.queue, args.decision_types
    )
    horizon = ForecastHorizon(
        args.as_of, args.lead_months, args.months, args.leap_aware
    )
    if args.no_desks:
        return run_company_forecast(source, target, horizon, scope, args.exact_shares)
    history = daily_history(source, scope) if isinstance(source, Database) else None
    return run_capacity_forecast(
        source, target, horizon, history, args.exact_shares, scope
    )


def _run_priority_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train the conversion model and publish the call list."""
    rules = CallingRules(args.as_of)
    boosting = BoostingSpec(args.trees, args.depths)
    ranked = run_priority_list(
        _source(spark, args), _build_target(spark, args), rules, boosting
    )
    return ranked.orderBy("rank")


def _run_train_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Train and save the conversion model."""
    boosting = BoostingSpec(args.trees, args.depths)
    return train_and_save_model(_source(spark, args), args.model, boosting)


def _run_score_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rank all items with a saved conversion model."""
    return score_all_items(
        _source(spark, args), _build_target(spark, args), args.model
    ).orderBy("rank")


def _run_snapshot_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the source tables into a validated snapshot and report data quality issues."""
    return take_snapshot(_source(spark, args), args.output)


def _run_load_series_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV files with calendar dates into a typed series table."""
    return loads.load_dated_series(
        _read_series_lines(spark, args), args.date_format, args.output
    )


def _run_load_points_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert late-arriving and revised observations into the current points table."""
    return loads.upsert_points(_source(spark, args), args.output)


def _run_load_publications_job(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    """Upsert published forecasts into the latest forecasts table."""
    return loads.upsert_publications(_source(spark, args), args.output)


def _run_load_workload_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a batch of calls and decisions into the daily workload table."""
    return loads.load_workload(_source(spark, args), args.output, args.delivery)


def _run_report_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a predefined report and save the result."""
    return store(run_report(spark, args.name, args.folder, args.as_of), args.output)


def _run_view_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the current version of a stored table as a view in the catalog."""
    ParquetTable(spark, args.table).create_view(args.name)
    return spark.table(args.name)


def _run_stream_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally update a table from a streaming feed."""
    stream = _build_table_stream(spark, args)
    if args.every:
        stream.start(args.every, args.expire).awaitTermination()
    return stream.catch_up(args.expire)


def _build_table_stream(spark: SparkSession, args: argparse.Namespace) -> TableStream:
    feed = read_feed(spark, args.feed, FEEDS[args.name], args.files_per_batch)

    def read_static_table(name: str) -> DataFrame:
        if not args.source:
            raise SystemExit(
                f"The stream {args.name} needs a --source for the table {name}."
            )
        return _source(spark, args).table(name)

    match args.name:
        case "daily-calls":
            return calls.daily_call_counts(feed, args.output)
        case "call-alerts":
            return calls.stream_band_alerts(
                feed, read_static_table("published_forecasts"), args.output
            )
        case "productivity":
            return reviews.daily_productivity(feed, args.output)
        case "callable-items":
            rules = CallingRules(args.as_of)
            return attempts.stream_callable_items(
                feed, read_static_table("work_items"), rules, args.output
            )
        case "forecast-queue":
            published = read_static_table("published_forecasts")
            return plan_batches.stream_forecast_queue(
                feed, published, ForecastHorizon(args.as_of), args.output
            )
        case _:
            return observations.series_forecasts(feed, args.output)


def _read_series_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.csv_folder:
        return read_lines(spark, args.csv_folder)
    return _source(spark, args).table("series_lines")


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source.startswith("jdbc:"):
        live_source = _build_database(spark, args.source, args)
    elif args.source.startswith("catalog:"):
        live_source = CatalogSource(spark, args.source.removeprefix("catalog:"))
    else:
        live_source = FolderSource(spark, args.source)
    return (
        SnapshotSource(spark, args.snapshot, live_source)
        if args.snapshot
        else live_source
    )


def _build_target(spark: SparkSession, args: argparse.Namespace) -> Target:
    if args.target.startswith("jdbc:"):
        return _build_database(spark, args.target, args).target
    return create_folder_target(spark, args.target)


def _build_database(
    spark: SparkSession, url: str, args: argparse.Namespace
) -> Database:
    properties = (
        json.loads(args.jdbc_properties.read_text()) if args.jdbc_properties else {}
    )
    return Database(spark, url, properties, args.jdbc_connections)


def _parse_positive_int(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError("expected a whole number of at least 1")
    return int(text)


def _parse_naive_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    if timestamp.tzinfo:
        raise argparse.ArgumentTypeError(
            "the source tables know no time zone; leave it out"
        )
    return timestamp


def _build_parser() -> argparse.ArgumentParser:
    source_help = "a folder of Parquet tables, catalog:<namespace> or a JDBC URL"
    options = {
        "--source": {"required": True, "help": source_help},
        "--target": {"required": True, "help": "a folder or a JDBC URL to publish to"},
        "--output": {"required": True, "help": "the folder to write to"},
        "--model": {"required": True, "help": "the folder of the conversion model"},
        "--as-of": {
            "type": _parse_naive_datetime,
            "default": datetime.now().replace(microsecond=0),
            "help": "the time of the run (default: now); give the same one to restart a run",
        },
        "--lead-months": {"type": int, "default": ForecastHorizon.lead_months},
        "--months": {"type": _parse_positive_int, "default": ForecastHorizon.months},
        "--leap-aware": {
            "action": "store_true",
            "help": "count 29 days in a leap February",
        },
        "--exact-shares": {
            "action": "store_true",
            "help": "make the days add up to the plan",
        },
        "--plan-metric": {"default": DEFAULT_SCOPE.plan_metric},
        "--history-start": {
            "type": date.fromisoformat,
            "default": DEFAULT_SCOPE.history_start,
        },
        "--queue": {"default": DEFAULT_SCOPE.queue},
        "--decision-types": {"nargs": "+", "default": DEFAULT_SCOPE.decision_types},
        "--no-desks": {
            "action": "store_true",
            "help": "forecast the business as a whole",
        },
        "--trees": {"type": _parse_positive_int, "default": DEFAULT_BOOSTING.trees},
        "--depths": {
            "type": _parse_positive_int,
            "nargs": "+",
            "default": DEFAULT_BOOSTING.depths,
        },
        "--lags": {"type": _parse_positive_int, "default": DEFAULT_SPEC.p},
        "--differences": {"type": int, "default": DEFAULT_SPEC.d},
        "--exact": {"action": "store_true", "help": "fit by exact maximum likelihood"},
        "--delivery": {
            "required": True,
            "help": "a name that no other delivery has had",
        },
        "--folder": {"required": True, "help": "a folder of Parquet source tables"},
        "--table": {"required": True, "help": "the folder of a stored table"},
        "--feed": {
            "required": True,
            "help": "the folder in which Parquet files arrive",
        },
        "--files-per-batch": {"type": _parse_positive_int, "default": 1000},
        "--expire": {
            "action": "store_true",
            "help": "delete this run's own superseded writes",
        },
        "--every": {"help": "keep running at this interval, such as '5 minutes'"},
        "--snapshot": {
            "help": "read the operational tables from this snapshot instead"
        },
        "--jdbc-properties": {
            "type": Path,
            "help": "a JSON file with the database login",
        },
        "--jdbc-connections": {
            "type": _parse_positive_int,
            "default": Database.max_connections,
        },
    }
    parser = argparse.ArgumentParser(prog="deskcast")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Job, *flags: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        source_flags = ("--snapshot", "--jdbc-properties", "--jdbc-connections")
        for flag in (
            flags
            if job in (_run_report_job, _run_view_job)
            else (*flags, *source_flags)
        ):
            subparser.add_argument(flag, **options[flag])
        return subparser

    arima_flags = ("--lags", "--differences")
    series_parser = add_command(
        "series", _run_series_job, "--output", *arima_flags, "--exact"
    )
    for command_parser in (
        series_parser,
        add_command("load-series", _run_load_series_job, "--output"),
    ):
        input_group = command_parser.add_mutually_exclusive_group(required=True)
        input_group.add_argument("--source", help=source_help)
        input_group.add_argument(
            "--csv-folder", help="a folder with one CSV file per series"
        )
        command_parser.add_argument(
            "--date-format",
            required=command_parser is not series_parser,
            help="as MM/dd/yyyy",
        )
    add_command("diagnose", _run_diagnose_job, "--source", "--output", *arima_flags)

    planning_flags = (
        "--lead-months",
        "--months",
        "--leap-aware",
        "--exact-shares",
        "--no-desks",
    )
    scope_flags = ("--plan-metric", "--history-start", "--queue", "--decision-types")
    add_command(
        "capacity",
        _run_capacity_job,
        "--source",
        "--target",
        "--as-of",
        *planning_flags,
        *scope_flags,
    )
    add_command(
        "priority",
        _run_priority_job,
        "--source",
        "--target",
        "--as-of",
        "--trees",
        "--depths",
    )
    add_command("train", _run_train_job, "--source", "--model", "--trees", "--depths")
    add_command("score", _run_score_job, "--source", "--target", "--model")
    add_command("snapshot", _run_snapshot_job, "--source", "--output")
    add_command("load-points", _run_load_points_job, "--source", "--output")
    add_command("load-publications", _run_load_publications_job, "--source", "--output")
    add_command(
        "load-workload", _run_load_workload_job, "--source", "--output", "--delivery"
    )
    add_command("view", _run_view_job, "--table").add_argument(
        "name", help="the name of the view"
    )

    report_parser = add_command(
        "report", _run_report_job, "--folder", "--output", "--as-of"
    )
    report_parser.add_argument("name", choices=REPORTS, metavar="name")
    report_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    report_parser.epilog = "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in REPORTS.items()
    )

    stream_flags = ("--files-per-batch", "--every", "--expire")
    stream_parser = add_command(
        "stream", _run_stream_job, "--feed", "--output", "--as-of", *stream_flags
    )
    stream_parser.add_argument("name", choices=FEEDS)
    stream_parser.add_argument("--source", help=f"for the static tables: {source_help}")
    return parser
