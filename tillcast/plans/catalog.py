"""Discovery of predefined queries by name."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "intake",
    "features",
    "demand",
    "labels",
    "training",
    "forecasts",
    "accuracy",
    "streams",
)


def queries() -> dict[str, Query]:
    """Return the public functions of each topic's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{topic}.queries") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
