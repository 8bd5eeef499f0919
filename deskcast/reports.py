"""Registry of the predefined queries from all packages, keyed by name."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from deskcast.capacity import queries as capacity
from deskcast.plans import queries as plans
from deskcast.priority import queries as priority
from deskcast.series import queries as series
from deskcast.streaming import queries as streaming

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (capacity, priority, series, streaming, plans)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def run_report(
    spark: SparkSession, name: str, folder: str, as_of: datetime
) -> DataFrame:
    """Run a report over a folder of source tables, passing ``as_of`` only if it is accepted."""
    report = REPORTS[name]
    accepts_as_of = "as_of" in inspect.signature(report).parameters
    return (
        report(spark, folder, as_of=as_of) if accepts_as_of else report(spark, folder)
    )
