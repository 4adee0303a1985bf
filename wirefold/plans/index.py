"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wirefold.plans import (
    captures,
    database,
    estimates,
    ingest,
    live,
    packets,
    reports,
    security,
)

_MODULES = (reports, packets, ingest, captures, database, security, live, estimates)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plans keyed by name, grouped by module and in definition order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(name: str) -> str | None:
    """Return a plan's reference SQL, or None if it has none."""
    return getattr(
        inspect.getmodule(named_queries()[name]), f"{name.upper()}_SQL", None
    )
