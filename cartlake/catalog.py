"""Registry of named queries. Each takes a session and an export folder and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

# Packages with a ``queries`` module. Every public function in that module is a named query.
AREAS = (
    "plans",
    "items",
    "categories",
    "visitors",
    "orders",
    "quality",
    "sketches",
    "models",
    "steps",
)

Query = Callable[..., DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return the queries in one area, keyed by name."""
    return get_public_functions(import_module(f"cartlake.{area}.queries"))


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
