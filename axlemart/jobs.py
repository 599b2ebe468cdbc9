"""Discover job entry points: functions that take ``(spark, data_dir)`` and return a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_MODULES = (
    "vehicles.jobs.layers",
    "vehicles.jobs.feeds",
    "vehicles.jobs.tables",
    "vehicles.jobs.exports",
    "vehicles.jobs.steps",
    "quality.jobs",
    "reports.jobs",
    "incremental.jobs",
    "streaming.jobs",
    "models.jobs",
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [importlib.import_module(f"axlemart.{name}") for name in JOB_MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
