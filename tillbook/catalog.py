"""Query catalog. Each public function in an area's ``queries`` module takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "sources",
    "cleaning",
    "reporting",
    "quality",
    "products",
    "customers",
    "models",
    "plans",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_area_queries(area: str) -> dict[str, Query]:
    """Return an area's queries, keyed by name, in definition order."""
    module = import_module(f"tillbook.{area}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all areas, keyed by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
