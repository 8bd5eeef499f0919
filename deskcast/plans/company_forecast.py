"""Company-wide capacity forecast job that treats all rows as belonging to a single desk."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.capacity.history import DEFAULT_SCOPE, ForecastScope
from deskcast.functions.dates import ForecastHorizon
from deskcast.plans.capacity_forecast import run_capacity_forecast
from deskcast.sources.readers import Source
from deskcast.sources.tables import Partitioning, Table, Target


def run_company_forecast(
    source: Source,
    target: Target,
    horizon: ForecastHorizon,
    scope: ForecastScope = DEFAULT_SCOPE,
    exact_shares: bool = False,
) -> DataFrame:
    """Run ``run_capacity_forecast`` with a single company-wide gate, plan and history.

    ``desk_id`` is optional in the sources, ignored if present, and omitted from all outputs.
    """

    def company_target(name: str, partitioning: Partitioning | None = None) -> Table:
        return _CompanyTable(target(name, partitioning))

    batch = run_capacity_forecast(
        _CompanySource(source),
        company_target,
        horizon,
        scope=scope,
        exact_shares=exact_shares,
    )
    return batch.drop("desk_id")


class _CompanySource:
    def __init__(self, source: Source) -> None:
        self.spark, self._source = source.spark, source

    def table(self, name: str, without: Collection[str] = ()) -> DataFrame:
        return _with_constant_desk_id(self._source.table(name, [*without, "desk_id"]))


@dataclass(frozen=True)
class _CompanyTable:
    stored: Table

    def exists(self) -> bool:
        return self.stored.exists()

    def read(self) -> DataFrame:
        return _with_constant_desk_id(self.stored.read())

    def append(self, df: DataFrame) -> None:
        self.stored.append(df.drop("desk_id"))

    def replace(self, df: DataFrame) -> None:
        self.stored.replace(df.drop("desk_id"))


def _with_constant_desk_id(df: DataFrame) -> DataFrame:
    return df.withColumn("desk_id", F.lit(0).cast("long"))
