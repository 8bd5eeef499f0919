"""Idempotent jobs that load one batch of new and late-arriving rows into a stored table."""

import logging

from pyspark.sql import Column, DataFrame

from deskcast.capacity import publications, workload
from deskcast.series import dated_files, points
from deskcast.session import cached
from deskcast.sources.readers import Source
from deskcast.sources.tables import store, store_all

log = logging.getLogger(__name__)


def load_dated_series(
    lines: DataFrame, date_format: Column | str, folder: str
) -> DataFrame:
    """Parse CSV lines with calendar dates, then write and return the typed points.

    Overwrites ``points``, ``quarantine`` and ``unmatched_files`` under ``folder``. The last lists
    the files in which no line matches the date format; a warning is logged if there are any.
    """
    with cached(dated_files.parse_lines(lines, date_format)) as parsed:
        n_unmatched = store(
            dated_files.unmatched_files(parsed), f"{folder}/unmatched_files"
        ).count()
        if n_unmatched:
            log.warning(
                "The date format fits no line of %d files; see unmatched_files.",
                n_unmatched,
            )
        rejected = dated_files.get_rejected_lines(parsed)
        return store_all(
            folder, points=dated_files.get_latest_points(parsed), quarantine=rejected
        )["points"]


def upsert_points(source: Source, folder: str) -> DataFrame:
    """Upsert a batch of series observations into the current points table."""
    table = points.open_points_table(source.spark, folder)
    points.merge_deliveries(table, source.table("series_points"))
    return table.read()


def upsert_publications(source: Source, folder: str) -> DataFrame:
    """Upsert complete publications into the table of latest forecasts per desk and day."""
    table = publications.open_latest_table(source.spark, folder)
    publications.merge_into_latest(table, source.table("published_forecasts"))
    return table.read()


def load_workload(source: Source, folder: str, batch_name: str) -> DataFrame:
    """Add a batch of calls and decisions to the daily workload, once per ``batch_name``."""
    summary = workload.DailyWorkload(source.spark, folder)
    summary.apply(source.table("inbound_calls"), source.table("decisions"), batch_name)
    return summary.table.read()
