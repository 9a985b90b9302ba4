"""Registry of jobs that can be run by name from the command line.

A job is a function that takes a session and an input folder and returns a DataFrame. Jobs that
write output also take a `root` folder, which defaults to a new folder under `spark.checkpoint.dir`.
"""

import importlib
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_PACKAGES = (
    "estimates",
    "extracts",
    "plans",
    "quality",
    "reports",
    "revisions",
    "streaming",
)
_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function as a job under its own name and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover and return all visitor statistics jobs, keyed by name."""
    for package in _PACKAGES:
        for module in pkgutil.iter_modules([str(Path(__file__).parent / package)]):
            importlib.import_module(f"{__package__}.{package}.{module.name}")
    return dict(sorted(_JOBS.items()))
