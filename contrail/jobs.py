"""The runnable jobs: every public function of (spark, tables_dir) in the plans and streams that returns a table."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contrail import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


def find_jobs() -> dict[str, Job]:
    """Jobs by name, which is the function's without a final ``_job``."""
    found: dict[str, Job] = {}
    for package in (plans, streaming):
        for info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(importlib.import_module(info.name), inspect.isfunction):
                needed = [p.name for p in inspect.signature(function).parameters.values() if p.default is p.empty]
                own = function.__module__ == info.name and not name.startswith("_")
                if own and needed == ["spark", "tables_dir"] and function.__annotations__.get("return") == "DataFrame":
                    found[name.removesuffix("_job")] = function
    return found
