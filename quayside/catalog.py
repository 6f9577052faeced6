"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.analysis import queries as analysis
from quayside.plans.dashboard import queries as dashboard
from quayside.plans.explorer import queries as explorer
from quayside.plans.exports import queries as exports
from quayside.plans.history import queries as history
from quayside.plans.ingest import queries as ingest
from quayside.plans.models import queries as models
from quayside.plans.quality import queries as quality
from quayside.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        ingest,
        history,
        analysis,
        exports,
        explorer,
        dashboard,
        quality,
        models,
        streaming,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
