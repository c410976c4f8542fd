"""Registry of named queries: jobs that only require a directory of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "loading",
    "plans",
    "changes",
    "quality",
    "cleaning",
    "reports",
    "places",
    "estimates",
    "models",
)


def get_query_registry() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"roadledger.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
