"""Separate training and scoring jobs, so a saved model can be reused across scoring runs."""

from pyspark.sql import DataFrame

from deskcast.priority.model import (
    DEFAULT_BOOSTING,
    MODEL_FILE,
    BoostingSpec,
    ConversionModel,
    train,
)
from deskcast.priority.ranking import rank_by_gain
from deskcast.sources.files import Folder
from deskcast.sources.readers import Source
from deskcast.sources.tables import Target

SCORE_TABLE = "item_scores"


def train_and_save_model(
    source: Source, model_path: str, boosting: BoostingSpec = DEFAULT_BOOSTING
) -> DataFrame:
    """Train and save a conversion model, and return its holdout accuracy.

    An existing model is never overwritten, because published scores may have come from it.
    """
    if MODEL_FILE in Folder(source.spark, model_path).names():
        raise FileExistsError(
            f"{model_path} already holds a model; choose a new folder."
        )
    training = train(source.table("training_rows"), boosting)
    training.model.save(source.spark, model_path)
    return training.holdout_accuracy()


def score_all_items(source: Source, target: Target, model_path: str) -> DataFrame:
    """Rank all items, eligible or not, with a saved model and overwrite the score table."""
    model = ConversionModel.load(source.spark, model_path)
    scores = model.score(source.table("work_items"), source.table("item_steps"))
    table = target(SCORE_TABLE)
    table.replace(rank_by_gain(scores))
    return table.read()
