"""Job discovery."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from foldsmith import plans


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir, ...)` functions in `foldsmith.plans` by name, excluding loaders."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, func in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and func.__module__ == module_info.name
                and not name.startswith(("_", "load_"))
            ):
                jobs[name] = func
    return dict(sorted(jobs.items()))
