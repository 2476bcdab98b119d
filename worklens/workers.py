"""Lazy initialisation of expensive objects, once per Python worker."""

from collections.abc import Callable
from typing import Any, Generic, TypeVar

from pyspark.sql import SparkSession

Built = TypeVar("Built")


class WorkerSingleton(Generic[Built]):
    """Call ``factory(*arguments)`` once per worker and cache the result for later tasks.

    The arguments are broadcast, so they must be plain data of a bounded size. The instance is
    cached in the worker's copy of the broadcast variable and is released with it.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Built], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Built:
        """Return this worker's instance, creating it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]
