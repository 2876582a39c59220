"""Discovery of built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions defined in this package, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_local_public = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_local_public and list(inspect.signature(function).parameters) == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = function
    return queries_by_name


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
