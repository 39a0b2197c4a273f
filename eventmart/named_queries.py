"""Registry of the jobs, reports and analyses that can be run by name on a dataset."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from eventmart.analytics import queries as analytics
from eventmart.learning import queries as learning
from eventmart.plans import queries as jobs
from eventmart.plans import steps
from eventmart.quality import queries as quality

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given query modules, keyed by name."""
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


MODEL_QUERIES = discover_queries(learning)
NAMED_QUERIES = discover_queries(jobs, steps, quality, analytics) | MODEL_QUERIES
