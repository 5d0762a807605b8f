"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelwise.plans import (
    estimates,
    evaluation,
    file_jobs,
    ingestion,
    learning,
    predictions,
    recommendations,
    refreshes,
    similarities,
    statistics,
    streams,
    upkeep,
)

_QUERY_MODULES = (
    file_jobs,
    ingestion,
    statistics,
    predictions,
    similarities,
    evaluation,
    recommendations,
    refreshes,
    streams,
    upkeep,
    estimates,
    learning,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
