"""Hyperparameter selection and feature importance for the conversion model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deskcast.operators.ranking import with_rank
from deskcast.priority import model
from deskcast.priority.model import DEFAULT_BOOSTING, BoostingSpec, Training
from deskcast.session import create_empty_df, repartition_for_compute

_SELECTION_SCHEMA = """
    max_depth int, n_trees int, n_fit bigint, n_validation bigint, n_test bigint, fit_loss double,
    validation_loss double, is_best boolean, test_accuracy double
"""


def compare_model_sizes(
    training_rows: DataFrame, spec: BoostingSpec = DEFAULT_BOOSTING, tree_step: int = 10
) -> DataFrame:
    """Report each depth's losses every ``tree_step`` trees, and the best model's test accuracy.

    Each depth is trained once with the full number of trees, then truncated to get smaller models.
    The best model has the lowest validation loss, with ties broken by fewer trees and then lower
    depth. Test labels are read only after selection. Returns no rows if there are no items to fit.
    """
    items = model.split_items(training_rows)
    schema = StructType.fromDDL(_SELECTION_SCHEMA)
    candidates = {
        (fitted_model.size[1], n_trees): fitted_model.first_trees(n_trees)
        for fitted_model in model.fit_depths(items, spec, stop_early=False)
        for n_trees in range(tree_step, spec.trees + 1, tree_step)
    }
    if not candidates:
        return create_empty_df(training_rows.sparkSession, schema)

    losses = model.mean_losses(list(candidates.values()), items.training)
    (n_fit, fit_losses), (n_validation, validation_losses) = losses[False], losses[True]
    _, best_size = min(
        zip(validation_losses, candidates), key=lambda pair: (pair[0], pair[1][::-1])
    )
    predictions = candidates[best_size].predict(items.split.where("is_test"))
    n_test, accuracy = predictions.agg(
        F.count("*"), F.avg(_is_correct_prediction().cast("double"))
    ).first()
    report_rows = [
        (
            *size,
            n_fit,
            n_validation,
            n_test,
            *model_losses,
            size == best_size,
            accuracy if size == best_size else None,
        )
        for size, *model_losses in zip(candidates, fit_losses, validation_losses)
    ]
    return training_rows.sparkSession.createDataFrame(report_rows, schema)


def permutation_importance(training: Training, seed: int = 0) -> DataFrame:
    """Compute the drop in holdout accuracy when each feature is permuted across the test items.

    The permutation is a cyclic shift: items are ordered by hash and each takes the next item's
    value, so one join covers all features. An item is rescored only where the permuted value
    differs from the original. Returns no rows if there are no training items.
    """
    features = list(training.model.features)
    sort_keys = [F.xxhash64(F.lit(seed), "item_id"), F.col("item_id")]
    predictions = training.model.predict(training.split.where("is_test"))
    baseline = predictions.select(
        "item_id", "label", *features, _is_correct_prediction().alias("was_right")
    )
    ranked = with_rank(baseline, sort_keys)
    n_test, n_correct = ranked.agg(F.count("*"), F.count_if("was_right")).first()
    previous_rank = F.pmod(F.col("rank") - 1, F.lit(max(n_test, 1)))
    shifted = ranked.select(
        previous_rank.alias("rank"), F.struct(*features).alias("lent")
    )
    changed_flags = F.array(*(F.col("lent")[name] != F.col(name) for name in features))
    pairs = repartition_for_compute(ranked.join(shifted, "rank"), "item_id")
    variants = pairs.select(
        "*", F.posexplode(changed_flags).alias("variant", "differs")
    )
    permuted_columns = {
        name: F.when(F.col("variant") == i, F.col("lent")[name]).otherwise(F.col(name))
        for i, name in enumerate(features)
    }
    rescored = training.model.predict(
        variants.where("differs").withColumns(permuted_columns).drop("lent")
    )
    # Collects at most one row per feature to the driver.
    correct_delta = F.count_if(_is_correct_prediction()) - F.count_if("was_right")
    delta_by_feature = dict(rescored.groupBy("variant").agg(correct_delta).collect())
    correct_by_feature = {
        i: n_correct + delta_by_feature.get(i, 0) for i in range(len(features))
    }
    feature_indices = (
        [] if training.split.where("NOT is_test").isEmpty() else range(len(features))
    )
    report_rows = [
        (features[i], n_test, n_correct / n_test, correct_by_feature[i] / n_test, rank)
        for rank, i in enumerate(sorted(feature_indices, key=correct_by_feature.get))
    ]
    schema = "feature string, n_test bigint, accuracy double, shuffled_accuracy double, rank bigint"
    report_df = ranked.sparkSession.createDataFrame(report_rows, schema)
    return report_df.selectExpr(
        "* EXCEPT (rank)", "accuracy - shuffled_accuracy AS importance", "rank"
    )


def _is_correct_prediction() -> Column:
    return (F.col("probability") > 0.5) == (F.col("label") == 1)
