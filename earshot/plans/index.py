"""Job registry for the CLI, keyed by job name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from earshot.plans import (
    audience,
    billing,
    classifier,
    ingestion,
    kpis,
    live,
    pipeline,
    predictions,
    quality,
    replays,
    traffic,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    pipeline,
    quality,
    ingestion,
    kpis,
    audience,
    billing,
    traffic,
    live,
    replays,
    classifier,
    predictions,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's functions that match the job signature, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and list(inspect.signature(member).parameters)
        == ["spark", "data_dir", "settings"]
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
