"""Registry of jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from emberline.plans import (
    alerts,
    dashboard,
    devices,
    landing,
    lateness,
    load_testing,
    maintenance,
    models,
    monitoring,
    pipeline,
    quality,
    rollups,
    series,
)

JOB_MODULES = (
    landing,
    pipeline,
    dashboard,
    monitoring,
    alerts,
    devices,
    series,
    quality,
    lateness,
    maintenance,
    rollups,
    models,
    load_testing,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and inspect.getmodule(job) is module
    and not name.startswith("_")
}


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query, or None if it has none."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
