"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from latewatch.plans import (
    dashboard,
    detection,
    estimates,
    ingestion,
    learning,
    live,
    network,
    patterns,
    quality,
    storage,
    streams,
)

QUERY_MODULES = (
    ingestion,
    detection,
    storage,
    streams,
    dashboard,
    live,
    quality,
    patterns,
    network,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
