"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from docketry.queries import (
    backfill,
    counties,
    estimates,
    pages,
    publishing,
    records,
    reports,
    sheet,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        publishing,
        pages,
        records,
        sheet,
        backfill,
        counties,
        reports,
        streams,
        estimates,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
