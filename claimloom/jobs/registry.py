"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("claimloom.jobs", "claimloom.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in the job packages whose required parameters are `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for package in map(import_module, JOB_PACKAGES)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        for name, function in vars(import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
