"""Discover this package's jobs and queries by naming convention."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from eventlens import plans


def discover_streaming_jobs() -> dict[str, Callable]:
    """Return the ``start_*`` functions, keyed by name without the prefix."""
    return _find_functions_by_prefix("start_")


def discover_batch_jobs() -> dict[str, Callable]:
    """Return the ``run_*`` functions, keyed by name without the prefix."""
    return _find_functions_by_prefix("run_")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions with signature ``(spark, data_dir)`` by name, excluding ``read_*``."""
    return {
        name: func
        for name, func in _iter_plan_functions()
        if list(inspect.signature(func).parameters) == ["spark", "data_dir"]
        and not name.startswith("read_")
    }


def _find_functions_by_prefix(prefix: str) -> dict[str, Callable]:
    return {
        name.removeprefix(prefix): func
        for name, func in _iter_plan_functions()
        if name.startswith(prefix)
    }


def _iter_plan_functions() -> Iterator[tuple[str, Callable]]:
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            if func.__module__ == module_info.name and not name.startswith("_"):
                yield name, func
