"""Registry of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gavel.plans import (
    catalog,
    learning,
    loading,
    prices,
    quality,
    reports,
    sales,
    streams,
    trading,
)

QUERY_MODULES = (
    loading,
    catalog,
    sales,
    reports,
    quality,
    prices,
    learning,
    trading,
    streams,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
