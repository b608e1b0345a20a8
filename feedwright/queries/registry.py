"""Registry of the built-in queries, which the CLI looks up by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "loading",
    "reports",
    "population",
    "series",
    "modelling",
    "storage",
    "streams",
    "ingest_steps",
    "report_steps",
)


def discover_queries() -> dict[str, QueryFunction]:
    """Return the public functions defined in the ``AREAS`` modules, keyed by name, in module and definition order."""
    modules = [import_module(f"{__package__}.{module_name}") for module_name in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
