"""Registry of built-in jobs for the CLI, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from signalloom.plans.alignment import queries as alignment
from signalloom.plans.catalog import queries as catalog
from signalloom.plans.devices import queries as devices
from signalloom.plans.extraction import queries as extraction
from signalloom.plans.models import queries as models
from signalloom.plans.quality import queries as quality
from signalloom.plans.reduction import queries as reduction
from signalloom.plans.runs import queries as runs
from signalloom.plans.storage import queries as storage
from signalloom.streaming import queries as streaming

JOB_MODULES = (
    catalog,
    extraction,
    alignment,
    reduction,
    runs,
    storage,
    quality,
    devices,
    models,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
