"""Discovery and lookup of predefined queries by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tripflow.plans import graphs, ledger, logs, models, streams, trips

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in `modules`, keyed by name, in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    return discover_queries(trips, ledger, graphs, logs, streams, models)
