"""Predefined call priority queries over a folder of source tables.

Queries that persist a table write it to a new folder under ``spark.checkpoint.dir``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskcast.operators.splits import with_holdout
from deskcast.priority import evaluation, quality
from deskcast.session import materialize, make_temp_path
from deskcast.sources.readers import EXTRACT_TIME, read_table
from deskcast.sources.tables import ParquetTable, store


def training_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find training items with conflicting or missing labels, and quarantine the conflicts."""
    training_rows = read_table(spark, folder, "training_rows")
    label_issues = store(
        quality.find_label_issues(training_rows),
        make_temp_path(spark, "label-problems"),
    )
    store(
        quality.get_conflicting_rows(training_rows, label_issues),
        make_temp_path(spark, "label-quarantine"),
    )
    return label_issues


def approx_attribute_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the numeric attributes of open and closed items to detect drift between them."""
    return quality.summarize_attributes(read_table(spark, folder, "work_items"))


def conversion_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Tune depth and tree count on the validation set, and evaluate the best model on test data."""
    return evaluation.compare_model_sizes(read_table(spark, folder, "training_rows"))


def _read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]
