"""Data quality checks for the conversion model's training and scoring data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskcast.functions.categories import ordinal_encode
from deskcast.operators.joins import broadcast_if_small
from deskcast.priority.features import STEP_CODES
from deskcast.sources.schemas import NUMERIC_ATTRIBUTES

# The rank error of an approximate quartile is at most the number of values divided by this.
_QUARTILE_ACCURACY = 2000


def find_label_issues(training_rows: DataFrame) -> DataFrame:
    """Return the training items whose labels are conflicting, all null or partly null."""
    label = F.col("label")
    label_counts = training_rows.groupBy("item_id").agg(
        F.count_if(label).alias("n_true"),
        F.count_if(~label).alias("n_false"),
        F.count_if(label.isNull()).alias("n_null"),
    )
    issue_type = (
        F.when(F.expr("n_true > 0 AND n_false > 0"), "conflict")
        .when(F.expr("n_true + n_false = 0"), "unlabelled")
        .when(F.expr("n_null > 0"), "incomplete")
    )
    return label_counts.withColumn("problem", issue_type).dropna(subset="problem")


def get_conflicting_rows(
    training_rows: DataFrame, label_issues: DataFrame
) -> DataFrame:
    """Return the training rows of items that ``find_label_issues`` flagged as conflicting."""
    conflicting_ids = label_issues.where(F.col("problem") == "conflict").select(
        "item_id"
    )
    return training_rows.join(broadcast_if_small(conflicting_ids), "item_id")


def compare_step_code_coverage(
    training_rows: DataFrame,
    scoring_rows: DataFrame,
    step_codes: Sequence[str] = STEP_CODES,
) -> DataFrame:
    """Count training and scoring items per step code, and mark it used, zero-filled or dropped."""

    def get_item_step_codes(df: DataFrame, dataset_name: str) -> DataFrame:
        item_codes = (
            df.select("step_code", "item_id").dropna(subset="step_code").distinct()
        )
        return item_codes.select("step_code", F.lit(dataset_name).alias("side"))

    known_codes = training_rows.sparkSession.tvf.explode(F.lit(list(step_codes))).toDF(
        "step_code"
    )
    coverage = (
        get_item_step_codes(training_rows, "training")
        .unionByName(get_item_step_codes(scoring_rows, "scoring"))
        .unionByName(known_codes, allowMissingColumns=True)
        .groupBy("step_code")
        .agg(
            ordinal_encode("step_code", step_codes).alias("feature_no"),
            F.count_if(F.col("side") == "training").alias("training_items"),
            F.count_if(F.col("side") == "scoring").alias("scoring_items"),
        )
    )
    treatment = (
        F.when(F.col("feature_no").isNull(), "dropped")
        .when(F.col("scoring_items") == 0, "zero_filled")
        .otherwise("used")
    )
    return coverage.withColumn("treatment", treatment)


def summarize_attributes(items: DataFrame) -> DataFrame:
    """Summarize each numeric attribute for open and closed items in a single pass."""

    def build_stats_struct(name: str) -> Column:
        value_sql = f"double({name})"
        # Sum as decimal to keep the total exact; a decimal average would be rounded.
        return F.expr(f"""struct(
                '{name}' AS attribute,
                count({name}) AS n_values,
                count_if({name} IS NULL) AS n_null,
                min({value_sql}) AS min,
                try_divide(double(sum({name})), count({name})) AS mean,
                max({value_sql}) AS max,
                percentile_approx({value_sql}, array(0.25, 0.5, 0.75), {_QUARTILE_ACCURACY})
                    AS quartiles
            )""")

    population = (
        F.when(F.col("is_active"), "open").otherwise("closed").alias("population")
    )
    wide_df = (
        items.dropna(subset="is_active")
        .groupBy(population)
        .agg(F.array(*map(build_stats_struct, NUMERIC_ATTRIBUTES)).alias("attributes"))
    )
    long_df = wide_df.select("population", F.inline("attributes")).where(
        F.col("n_values") > 0
    )
    quartiles = {
        name: F.col("quartiles")[i] for i, name in enumerate(("q1", "median", "q3"))
    }
    return long_df.withColumns(quartiles).drop("quartiles")
