"""Persisted daily workload aggregates that let reports avoid rescanning the raw fact tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcast.capacity.history import aggregate_daily_calls, filter_workload_decisions
from deskcast.functions.dates import month_start
from deskcast.session import cached
from deskcast.sources.tables import ParquetTable, partition_by_month

# A sketch has 2**14 registers: at most about 8 kB, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

_DESK_DAY_KEYS = ["desk_id", "work_date"]
_WORKLOAD_AGG_EXPRS = (
    "sum(calls) AS calls",
    "sum(decisions) AS decisions",
    "count(DISTINCT item_id) AS decided_items",
)


class DailyWorkload:
    """Incrementally maintained counts of calls, decisions and decided items per desk and day.

    A distinct count cannot be updated for late-arriving rows from its previous value alone. Each
    load is therefore pre-aggregated, tagged with its ID and appended to ``<folder>/ledger``. The
    affected dates are then recomputed from the ledger and upserted into ``<folder>/table``, reading
    only their month partitions. Both steps are idempotent and driven by the load's own rows, so an
    interrupted load can be retried at any time, even after later loads.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = ParquetTable(
            spark, f"{folder}/table", partition_by_month("work_date")
        )
        self._ledger = ParquetTable(
            spark, f"{folder}/ledger", partition_by_month("work_date")
        )

    def apply(self, calls: DataFrame, decisions: DataFrame, load_id: str) -> None:
        """Apply one load idempotently. ``load_id`` must never be reused for different rows."""
        with cached(
            _preaggregate_load(calls, decisions).withColumn("load", F.lit(load_id))
        ) as entries:
            # Safe to collect: the result has only one row per distinct date.
            affected_dates = [
                work_date
                for (work_date,) in entries.select("work_date").distinct().collect()
            ]

            def read_affected_entries() -> DataFrame:
                return self._ledger.read_near(entries).where(
                    F.col("work_date").isin(affected_dates)
                )

            if (
                not self._ledger.exists()
                or read_affected_entries().where(F.col("load") == load_id).isEmpty()
            ):
                self._ledger.append(entries)
            totals = (
                read_affected_entries()
                .groupBy(*_DESK_DAY_KEYS)
                .agg(*map(F.expr, _WORKLOAD_AGG_EXPRS))
            )
            self.table.upsert(totals, _DESK_DAY_KEYS)


def _preaggregate_load(calls: DataFrame, decisions: DataFrame) -> DataFrame:
    """Count a load's calls per desk and day, and its decisions per desk, day and item."""
    call_counts = aggregate_daily_calls(calls).withColumnRenamed(
        "call_date", "work_date"
    )
    decision_counts = (
        filter_workload_decisions(decisions)
        .groupBy("desk_id", F.col("submit_date").alias("work_date"), "item_id")
        .agg(F.count("decision_id").alias("decisions"))
    )
    return call_counts.unionByName(decision_counts, allowMissingColumns=True).fillna(
        0, ["calls", "decisions"]
    )


def build_daily_item_sketches(decisions: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of decided items per desk and day, mergeable over any period."""
    valid_decisions = filter_workload_decisions(decisions).where(
        F.col("item_id").isNotNull()
    )
    return valid_decisions.groupBy("desk_id", "submit_date").agg(
        F.hll_sketch_agg("item_id", HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_monthly_decided_items(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct items decided per desk and month by merging the daily sketches."""
    return sketches.groupBy(
        "desk_id", month_start("submit_date").alias("month_start")
    ).agg(
        F.count("*").alias("n_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("decided_items"),
    )
