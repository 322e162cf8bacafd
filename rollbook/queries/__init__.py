"""Built-in queries: functions that take ``(spark, data_dir)`` and return one DataFrame.

``data_dir`` contains the record tables, the request tables and the ``import_rows`` extract, and is
never modified. A query that changes tables runs the real job and publishes to a new directory under
``spark.checkpoint.dir``, which makes it a dry run of that job.

Each ``*_SQL`` constant is an independent DuckDB reference implementation of the query above it.
The tests compare the results of the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of this package's public modules, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.startswith("_")
    )
    return {
        name: function
        for module in (import_module(f"{__name__}.{name}") for name in module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named built-in query on the tables in ``data_dir``, without modifying them."""
    return all_queries()[name](spark, data_dir)
