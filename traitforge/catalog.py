"""Job registry.

A job is a function that takes a SparkSession and an input directory and returns a DataFrame. Jobs
that write files also take ``output_dir``, which defaults to a new subdirectory of the shared folder.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("traitforge.plans", "traitforge.streaming")

_job_registry: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI job under its own name."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def read_expected_sql(function: Job) -> str | None:
    """Return the DuckDB query that defines a job's expected result, or None if it has none.

    The query is read from ``<job name>.sql`` next to the job's module.
    """
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
