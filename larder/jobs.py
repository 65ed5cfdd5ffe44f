"""Discover the jobs that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

#: A job takes ``spark`` and ``data_dir``, and may accept an optional ``target`` and ``run_time``.
Job = Callable[..., DataFrame]

PACKAGES = (
    "bronze",
    "silver",
    "gold",
    "plans",
    "streaming",
    "quality",
    "analytics",
    "models",
)


def discover_jobs(package: str) -> dict[str, Job]:
    """Return a package's public ``queries`` functions requiring only ``spark`` and ``data_dir``."""
    module = import_module(f"larder.{package}.queries")
    return {name: member for name, member in vars(module).items() if _is_job(member)}


def discover_all_jobs() -> dict[str, Job]:
    """Return the jobs from all packages, keyed by name."""
    return {
        name: job
        for package in PACKAGES
        for name, job in discover_jobs(package).items()
    }


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]
