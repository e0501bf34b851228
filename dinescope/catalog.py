"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dinescope import streaming
from dinescope.plans import (
    changes,
    dashboard,
    loads,
    modelling,
    reports,
    scrape,
    upkeep,
)

_JOB_MODULES = (
    scrape,
    loads,
    upkeep,
    changes,
    reports,
    dashboard,
    modelling,
    streaming,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__.startswith(module.__name__)
    and not name.startswith("_")
}
