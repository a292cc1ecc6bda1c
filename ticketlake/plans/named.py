"""Registry of named queries: jobs with standard parameters that take a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "reports",
    "ingest",
    "streaming",
    "corrections",
    "warehouse",
    "quality",
    "extracts",
    "insights",
    "models",
)


def get_module_queries(module: ModuleType) -> list[Query]:
    """Return the public functions defined in a ``queries`` module."""
    return [
        member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    ]


def get_named_queries() -> dict[str, Query]:
    """Return all named queries in the library, keyed by function name."""
    modules = [
        import_module(f"ticketlake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        query.__name__: query
        for module in modules
        for query in get_module_queries(module)
    }
