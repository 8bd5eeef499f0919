"""Daily aggregates of closed items, inbound calls and decisions per desk."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskcast.capacity.plan import PLAN_METRIC
from deskcast.functions.dates import first_of_month, month_start
from deskcast.session import materialize, run_concurrently
from deskcast.sources.readers import Source

# Source system values that define which rows count as workload.
HISTORY_START = date(2017, 1, 1)
VERIFICATION_QUEUE = "Verification Active Answer"
WORKLOAD_DECISION_TYPES = (
    "Approval Review",
    "Cancellation Review",
    "Escalation Review",
)


@dataclass(frozen=True)
class ForecastScope:
    """Input filters for a capacity forecast. String matching is case- and whitespace-sensitive."""

    plan_metric: str = PLAN_METRIC
    history_start: date = HISTORY_START
    queue: str = VERIFICATION_QUEUE
    decision_types: Sequence[str] = WORKLOAD_DECISION_TYPES


DEFAULT_SCOPE = ForecastScope()


def filter_queue_calls(calls: DataFrame, queue: str = VERIFICATION_QUEUE) -> DataFrame:
    """Return the calls in ``queue`` with a non-null call date."""
    return calls.where((F.col("queue") == queue) & F.col("call_date").isNotNull())


def filter_workload_decisions(
    decisions: DataFrame, types: Sequence[str] = WORKLOAD_DECISION_TYPES
) -> DataFrame:
    """Return the decisions that count as reviewer workload and have a non-null submit date."""
    return decisions.where(
        F.col("submission_type").isin(*types) & F.col("submit_date").isNotNull()
    )


def aggregate_daily_volume(
    items: DataFrame, start_date: date = HISTORY_START
) -> DataFrame:
    """Count closed items per desk and approval date.

    ``manual_volume`` is null if ``is_manual`` is null for every item in the group.
    """
    closed_items = items.where(
        ~F.col("is_active") & (F.col("approval_date") >= start_date)
    )
    return closed_items.groupBy("desk_id", "approval_date").agg(
        F.count("*").alias("volume"),
        F.sum(F.col("is_manual").cast("long")).alias("manual_volume"),
    )


def aggregate_daily_calls(
    calls: DataFrame, queue: str = VERIFICATION_QUEUE
) -> DataFrame:
    """Count calls with a non-null ID per desk and day, including duplicates."""
    grouped = filter_queue_calls(calls, queue).groupBy("desk_id", "call_date")
    return grouped.agg(F.count("call_id").alias("calls"))


def aggregate_daily_decisions(
    decisions: DataFrame, types: Sequence[str] = WORKLOAD_DECISION_TYPES
) -> DataFrame:
    """Count decisions with a non-null ID and distinct decided items per desk and day."""
    grouped = filter_workload_decisions(decisions, types).groupBy(
        "desk_id", "submit_date"
    )
    return grouped.agg(
        F.count("decision_id").alias("decisions"),
        F.count_distinct("item_id").alias("decided_items"),
    )


def aggregate_monthly_volume(volume: DataFrame) -> DataFrame:
    """Compute the total volume and number of observed days per desk and month."""
    return volume.groupBy(
        "desk_id", month_start("approval_date").alias("month_start")
    ).agg(F.sum("volume").alias("month_total"), F.count("*").alias("observed_days"))


def with_month_totals(volume: DataFrame) -> DataFrame:
    """Add the desk's ``month_total`` and ``observed_days`` for the month to each daily row."""
    month_window = Window.partitionBy("desk_id", month_start("approval_date"))
    return volume.withColumns(
        {
            "month_total": F.sum("volume").over(month_window),
            "observed_days": F.count("*").over(month_window),
        }
    )


def compute_daily_shares(volume: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each day's share of monthly volume for the months completed by ``as_of``."""
    complete_months = volume.where(F.col("approval_date") < first_of_month(as_of))
    return with_month_totals(complete_months).select(
        "desk_id",
        "approval_date",
        F.date_format("approval_date", "yyyy-MM").alias("year_month"),
        F.dayname("approval_date").alias("weekday"),
        "volume",
        "month_total",
        "observed_days",
        F.try_divide("volume", "month_total").alias("share"),
    )


def compute_manual_rates(volume: DataFrame, lookback_days: int = 28) -> DataFrame:
    """Average each desk's daily manual item share over ``lookback_days`` before its latest date.

    The latest date is excluded because its items may still be closing.
    """
    with_latest_date = volume.withColumn(
        "latest_date", F.max("approval_date").over(Window.partitionBy("desk_id"))
    )
    is_recent = F.datediff("latest_date", "approval_date").between(1, lookback_days)
    ratio = F.when(is_recent, F.try_divide("manual_volume", "volume"))
    return with_latest_date.groupBy("desk_id", "latest_date").agg(
        F.count(ratio).alias("n_days"), F.avg(ratio).alias("manual_rate")
    )


def build_call_training_data(volume: DataFrame, calls: DataFrame) -> DataFrame:
    """Inner join daily volume (``driver``) to daily call counts (``label``)."""
    return _join_volume_to_labels(volume, _build_call_labels(calls)).drop("target")


def build_decision_training_data(volume: DataFrame, decisions: DataFrame) -> DataFrame:
    """Inner join non-null daily manual volume (``driver``) to daily decision counts (``label``)."""
    return _join_volume_to_labels(volume, _build_decision_labels(decisions)).drop(
        "target"
    )


def _build_call_labels(calls: DataFrame) -> DataFrame:
    return _build_labels(calls, "call_date", "calls")


def _build_decision_labels(decisions: DataFrame) -> DataFrame:
    return _build_labels(decisions, "submit_date", "decisions")


def _build_labels(daily_counts: DataFrame, date_col: str, count_col: str) -> DataFrame:
    labels = daily_counts.select("desk_id", date_col, F.lit(count_col), count_col)
    return labels.toDF("desk_id", "work_date", "target", "label")


def _join_volume_to_labels(volume: DataFrame, labels: DataFrame) -> DataFrame:
    features = with_month_totals(volume).withColumnRenamed("approval_date", "work_date")
    driver_expr = "IF(target = 'calls', volume, manual_volume) AS driver"
    joined = features.join(labels, ["desk_id", "work_date"]).selectExpr(
        "target", "desk_id", "work_date", driver_expr, "observed_days", "label"
    )
    return joined.dropna(subset="driver")


@dataclass(frozen=True)
class DailyHistory:
    """Daily volume, call and decision counts from the ``aggregate_daily_*`` functions."""

    volume: DataFrame
    calls: DataFrame
    decisions: DataFrame

    @classmethod
    def of(cls, source: Source, scope: ForecastScope = DEFAULT_SCOPE) -> "DailyHistory":
        """Aggregate the raw tables of a source."""
        return cls(
            aggregate_daily_volume(source.table("work_items"), scope.history_start),
            aggregate_daily_calls(source.table("inbound_calls"), scope.queue),
            aggregate_daily_decisions(source.table("decisions"), scope.decision_types),
        )

    def with_stored_volume(self) -> "DailyHistory":
        """Return a copy with ``volume`` materialized to avoid recomputing it on repeated reads."""
        return replace(self, volume=materialize(self.volume))

    def with_stored_workload(self) -> "DailyHistory":
        """Return a copy with the call and decision counts materialized.

        ``decided_items`` is dropped to skip the expensive distinct count.
        """
        counts = (self.calls, self.decisions.drop("decided_items"))
        tasks = (partial(materialize, df) for df in counts)
        return DailyHistory(
            self.volume, *run_concurrently(self.volume.sparkSession, *tasks)
        )

    def before(self, cutoff: date) -> "DailyHistory":
        """Return the history strictly before ``cutoff``."""
        return DailyHistory(
            self.volume.where(F.col("approval_date") < cutoff),
            self.calls.where(F.col("call_date") < cutoff),
            self.decisions.where(F.col("submit_date") < cutoff),
        )

    def training_days(self) -> DataFrame:
        """Return the union of the call and decision training data, distinguished by ``target``."""
        labels = _build_call_labels(self.calls).union(
            _build_decision_labels(self.decisions)
        )
        return _join_volume_to_labels(self.volume, labels)

    def actuals(self) -> DataFrame:
        """Return all counts in long format: ``desk_id``, ``work_date``, ``measure``, ``actual``."""
        volume = _build_labels(self.volume, "approval_date", "volume")
        stacked = volume.union(_build_call_labels(self.calls)).union(
            _build_decision_labels(self.decisions)
        )
        return stacked.withColumnsRenamed({"target": "measure", "label": "actual"})
