"""Registry of named queries over the repository tables in a data directory."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "accounts",
    "crawl",
    "dashboard",
    "estimates",
    "exports",
    "history",
    "learning",
    "plans",
    "streaming",
    "topics",
    "trends",
)


def all_queries() -> dict[str, Query]:
    """Return the queries from every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"trendlens.{package}.queries") for package in PACKAGES]
    return {
        name: query for module in modules for name, query in queries_of(module).items()
    }


def queries_of(module: ModuleType) -> dict[str, Query]:
    """Find the public functions defined in ``module`` that are annotated to return a DataFrame."""
    return {
        name: member
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and signature(member).return_annotation is DataFrame
    }
