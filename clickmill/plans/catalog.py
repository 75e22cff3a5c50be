"""Registry of plans by name, used by the CLI and by tests that cover every plan."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from clickmill.plans import (
    cleaning,
    journeys,
    loading,
    merging,
    modelling,
    profiling,
    reporting,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (
        loading,
        cleaning,
        merging,
        profiling,
        reporting,
        journeys,
        streams,
        modelling,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}


def accepts_work_dir(plan: Callable[..., DataFrame]) -> bool:
    """Return whether the plan accepts a `work_dir` argument for its outputs."""
    return "work_dir" in inspect.signature(plan).parameters
