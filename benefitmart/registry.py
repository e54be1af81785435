"""Find the ready-made queries by name. Each is a function of a session and a folder of datasets."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "operators",
    "functions",
    "sources",
    "tables",
    "quality",
    "geography",
    "reports",
    "beneficiaries",
    "models",
)


def all_queries() -> dict[str, Query]:
    """The public functions of each package's ``queries`` module, as ``<package>.<function>``."""
    queries = {}
    for package in _PACKAGES:
        module = import_module(f"benefitmart.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[f"{package}.{name}"] = function
    return queries
