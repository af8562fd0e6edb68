"""Registry of jobs that run on a data folder, keyed by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "profiling",
    "warehouse",
    "quality",
    "plans",
    "streaming",
    "analytics",
    "identity",
    "learning",
)


def get_package_jobs(package: str) -> dict[str, Job]:
    """Return the public functions defined in the package's `jobs` module, keyed by name."""
    module = importlib.import_module(f"ledgerloom.{package}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return the jobs from all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in get_package_jobs(package).items()
    }
