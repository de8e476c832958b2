"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagepulse.plans import (
    activity,
    edits,
    estimates,
    ingestion,
    learning,
    live,
    moderation,
    pages,
    quality,
    reports,
    results,
    users,
    wars,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    results,
    activity,
    edits,
    wars,
    users,
    pages,
    moderation,
    reports,
    quality,
    live,
    estimates,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and inspect.getmodule(member) is module
    and name[0] != "_"
}
