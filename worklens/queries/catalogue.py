"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from worklens.queries import (
    adverts,
    diagnostics,
    jobs,
    models,
    occupations,
    sectors,
    text,
    valuation,
    vocabulary,
)

_MODULES = (
    jobs,
    adverts,
    text,
    vocabulary,
    occupations,
    sectors,
    valuation,
    diagnostics,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
