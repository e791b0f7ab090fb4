"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.queries import (
    annual,
    annual_views,
    dashboard,
    estimates,
    extracts,
    monthly_views,
    record_views,
    stored_fact,
    streams,
    supply_risk,
    workbooks,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    dashboard,
    extracts,
    workbooks,
    stored_fact,
    annual,
    supply_risk,
    streams,
    estimates,
    record_views,
    monthly_views,
    annual_views,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
