"""Registry of queries and their SQL equivalents, looked up by name from the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridlume.plans import (
    approximate,
    audits,
    countries,
    learning,
    live,
    loading,
    maintenance,
    quality,
    reports,
    zones,
)

Query = Callable[..., DataFrame]

QUERY_MODULES = (
    reports,
    loading,
    quality,
    audits,
    maintenance,
    countries,
    zones,
    approximate,
    learning,
    live,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Query) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def get_query_options(query: Query) -> dict[str, object]:
    """Return a query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def get_query_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has no SQL equivalent."""
    return getattr(
        inspect.getmodule(discover_queries()[name]), f"{name.upper()}_SQL", None
    )
