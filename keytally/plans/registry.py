"""Discovers the queries and views in all ``keytally.plans`` subpackages."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from keytally import plans
from keytally.sources.views import ViewSpec

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    return {
        name: function
        for module in _import_modules()
        if module.__name__.endswith(".queries")
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_views() -> dict[str, ViewSpec]:
    """Return the spec of every view maintained by a job, keyed by name."""
    return {
        spec.name: spec
        for module in _import_modules()
        for spec in vars(module).values()
        if isinstance(spec, ViewSpec)
    }


@cache
def _import_modules() -> list[ModuleType]:
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    return [importlib.import_module(module_info.name) for module_info in module_infos]
