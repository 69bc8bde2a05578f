"""Registry of predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbtide.plans import (
    churn,
    engagement,
    evaluation,
    loads,
    modelling,
    preparation,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        loads,
        quality,
        engagement,
        churn,
        preparation,
        modelling,
        evaluation,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
