"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstream.plans import alerts, fraud, history, models, report, sales, topic

JOB_MODULES = (topic, alerts, history, report, sales, fraud, models)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `JOB_MODULES`, keyed by name, in module order."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def settings(job_name: str) -> dict[str, object]:
    """Return the defaults of a job's keyword-only parameters, keyed by parameter name."""
    return discover_jobs()[job_name].__kwdefaults__ or {}
