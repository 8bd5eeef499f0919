"""Deduplicate raw observations, which may be missing, late or revised, into time series points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskcast.functions.numbers import finite, is_finite
from deskcast.sources.tables import ParquetTable, partition_by_year

SERIES_KEYS = ("series_id",)


def get_current_points(observations: DataFrame) -> DataFrame:
    """Return the last loaded finite value per series and date. Ties go to the larger value."""
    valid = observations.where(is_finite("y"))
    points = valid.groupBy(*SERIES_KEYS, "ts").agg(
        _get_latest_finite_value().alias("latest")
    )
    return points.select(*SERIES_KEYS, "ts", "latest.y", "latest.loaded_at")


def open_points_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the current points table. Merges rewrite only the affected year partitions."""
    return ParquetTable(spark, path, partition_by_year("ts"))


def merge_deliveries(table: ParquetTable, observations: DataFrame) -> None:
    """Upsert observations into the points table. Handles out-of-order and duplicate loads."""
    table.merge(
        observations,
        lambda existing, new: get_current_points(existing.unionByName(new)),
    )


def first_points(
    points: DataFrame, keys: Sequence[str] = SERIES_KEYS, count: int = 5
) -> DataFrame:
    """Return the first ``count`` points per series. Spark applies the limit before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*keys).orderBy("ts"))
    numbered = points.select(*keys, position.alias("position"), "ts", "y")
    return numbered.where(F.col("position") <= count)


def build_quality_report(observations: DataFrame) -> DataFrame:
    """Report each series' missing values, revisions and calendar gaps, which models ignore."""
    value = finite("y")
    date_stats = observations.groupBy(*SERIES_KEYS, "ts").agg(
        F.count("*").alias("n_rows"),
        F.count(value).alias("n_values"),
        (F.min(value) < F.max(value)).alias("is_revised"),
        _get_latest_finite_value()["y"].alias("y"),
    )
    point_date = F.when(F.col("y").isNotNull(), F.col("ts"))
    series_stats = date_stats.groupBy(*SERIES_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_values")).alias("n_missing"),
        F.count("y").alias("n_points"),
        F.count_if("is_revised").alias("n_revised"),
        F.min(point_date).alias("first_ts"),
        F.max(point_date).alias("last_ts"),
        F.bool_and(F.dayofmonth(point_date) == 1).alias("is_monthly"),
        (F.min("y") == F.max("y")).alias("is_constant"),
    )
    is_monthly = F.col("is_monthly")
    months = F.months_between("last_ts", "first_ts").cast("long")
    steps = F.when(is_monthly, months).otherwise(F.datediff("last_ts", "first_ts"))
    return series_stats.select(
        *SERIES_KEYS,
        "n_rows",
        "n_missing",
        "n_points",
        "n_revised",
        "first_ts",
        "last_ts",
        F.when(is_monthly, "month").when(~is_monthly, "day").alias("spacing"),
        (steps + 1 - F.col("n_points")).alias("n_gaps"),
        "is_constant",
    )


def _get_latest_finite_value() -> Column:
    return F.max(F.when(is_finite("y"), F.struct("loaded_at", "y")))
