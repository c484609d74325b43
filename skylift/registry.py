"""Registry of named jobs and their reference SQL implementations."""

from __future__ import annotations

import functools
import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE_FOLDER = Path(__file__).parent
_JOB_PACKAGES = ("skylift.plans.", "skylift.streaming.")
_jobs: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with the signature ``(spark, data_dir, *, options)`` as a CLI job."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for module in pkgutil.walk_packages([str(_PACKAGE_FOLDER)], "skylift."):
        if module.name.startswith(_JOB_PACKAGES):
            importlib.import_module(module.name)
    return dict(sorted(_jobs.items()))


@functools.cache
def sql_files() -> dict[str, Path]:
    """Return the paths of the package's ``.sql`` files, keyed by file stem."""
    return {path.stem: path for path in _PACKAGE_FOLDER.rglob("*.sql")}


def load_reference_sql(name: str) -> str:
    """Load the DuckDB reference SQL for all or part of a job. It favors clarity over scalability.

    Each ``{{other}}`` placeholder is expanded recursively to the statement in ``other.sql``.
    """
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_reference_sql(match[1]), template
    )
