"""Out-of-time validation of the daily forecast, which the forests' random holdouts cannot give."""

from dataclasses import replace
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskcast.capacity.forecast import baseline_workload, learned_workload
from deskcast.capacity.forests import fit_forests
from deskcast.capacity.history import DailyHistory, aggregate_monthly_volume
from deskcast.capacity.plan import horizon_days
from deskcast.capacity.publications import by_measure
from deskcast.functions.dates import ForecastHorizon, first_of_month
from deskcast.session import materialize


def get_hindcast_cutoff(as_of: datetime) -> date:
    """Return the date of the latest forecast whose horizon has fully elapsed by ``as_of``."""
    return first_of_month(
        as_of, -(ForecastHorizon.lead_months + ForecastHorizon.months)
    )


def get_items_as_of(items: DataFrame, closures: DataFrame, cutoff: date) -> DataFrame:
    """Return point-in-time item state: an item is active unless it closed before ``cutoff``.

    Items without a closure date keep their current state.
    """
    open_flags = closures.groupBy("item_id").agg(
        (F.min("closed_date") >= cutoff).alias("was_open")
    )
    joined = items.join(open_flags, "item_id", "left")
    return joined.withColumn("is_active", F.coalesce("was_open", "is_active")).drop(
        "was_open"
    )


def compute_hindcast_errors(
    history: DailyHistory, as_of: datetime, volume_at_cutoff: DataFrame | None = None
) -> DataFrame:
    """Compute the mean absolute error of the learned and baseline forecasts per desk and measure.

    Both are rerun for the latest fully elapsed horizon using only history before the cutoff.
    Actual monthly totals replace the plan, so plan error affects neither score. Only days with an
    actual and both forecasts are compared. ``volume_at_cutoff`` is the point-in-time daily volume,
    excluding items that closed later.
    """
    history = history.with_stored_workload()
    cutoff = get_hindcast_cutoff(as_of)
    horizon = ForecastHorizon(datetime.combine(cutoff, time.min))
    adjusted_history = (
        history
        if volume_at_cutoff is None
        else replace(history, volume=materialize(volume_at_cutoff))
    )
    training_history = adjusted_history.before(cutoff)
    targets = aggregate_monthly_volume(history.volume).withColumnRenamed(
        "month_total", "month_target"
    )
    calendar = materialize(horizon_days(targets, horizon))

    learned = learned_workload(
        calendar, training_history, fit_forests(training_history, horizon.as_of)
    )
    baseline = baseline_workload(calendar, training_history, horizon.as_of)
    join_keys = ["desk_id", "work_date", "measure"]
    comparison = (
        by_measure(learned, ["desk_id"], "learned")
        .join(by_measure(baseline, ["desk_id"], "baseline"), join_keys)
        .join(history.actuals(), join_keys)
    )
    return comparison.groupBy("desk_id", "measure").agg(
        F.count("*").alias("n_days"),
        F.avg("actual").alias("mean_actual"),
        F.avg(F.abs(F.col("learned") - F.col("actual"))).alias("learned_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_mae"),
    )
