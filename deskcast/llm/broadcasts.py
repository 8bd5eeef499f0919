"""Broadcast support for objects whose classes cannot be imported on the executors."""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast ``value`` with its class definition. Python workers cache it between tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
