"""Job discovery. A job is any public function whose required parameters are `(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "quality",
    "history",
    "analytics",
    "network",
    "learning",
    "streaming",
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (importlib.import_module(f"reelmart.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(
                inspect.getmembers(importlib.import_module(module_info.name), _is_job)
            )
    return jobs


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
