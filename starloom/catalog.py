"""Discover this library's jobs by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("ingest", "plans", "streaming", "quality", "reports", "mining")


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find all public functions that require only `spark` and `data_dir` and return a DataFrame."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"starloom.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if (
                    function.__module__ == module.name
                    and not name.startswith("_")
                    and _is_job(function)
                ):
                    jobs[name] = function
    return jobs
