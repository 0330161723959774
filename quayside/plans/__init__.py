"""Predefined queries and jobs over a directory of published tables.

Each plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that write output
also take ``out``, the output directory, which defaults to a new path in the shared scratch directory.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_names = [
        module_info.name
        for module_info in pkgutil.iter_modules(__path__)
        if not module_info.ispkg
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
