"""Named query discovery for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linemetrics.plans import (
    alerts,
    cycles,
    downtime,
    live,
    loads,
    models,
    oee,
    quality,
    reports,
    streams,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = [
    oee,
    reports,
    live,
    alerts,
    quality,
    loads,
    trends,
    downtime,
    cycles,
    models,
    streams,
]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
