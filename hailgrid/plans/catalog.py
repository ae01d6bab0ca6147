"""Discover the built-in analyses."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from hailgrid import plans


def discover_analyses() -> dict[str, Callable[..., DataFrame]]:
    """Return all public ``(spark, data_dir) -> DataFrame`` functions, keyed by ``module.function``."""
    analyses = {}
    for _, module_name, _ in pkgutil.walk_packages(
        plans.__path__, f"{plans.__name__}."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            is_analysis = list(signature.parameters)[:2] == [
                "spark",
                "data_dir",
            ] and not name.startswith("_")
            if (
                is_analysis
                and signature.return_annotation == "DataFrame"
                and function.__module__ == module_name
            ):
                analyses[f"{module_name.rpartition('.')[2]}.{name}"] = function
    return analyses
