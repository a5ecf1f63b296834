"""Registry of built-in queries, keyed by name. Each takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from airside.analytics import queries as analytics
from airside.learning import queries as learning
from airside.plans import queries as plans
from airside.quality import queries as quality
from airside.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, analytics, quality, learning, streaming)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
