"""Cache objects that are initialized once per Python worker, such as tokenizers, models and lookup structures."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

T = TypeVar("T")


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter for use inside tasks. Each worker caches the result across tasks."""
    broadcast = spark.sparkContext.broadcast({"make": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["make"])()
        return cache["value"]

    return get_or_create
