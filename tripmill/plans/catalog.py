"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tripmill.plans import (
    estimates,
    files,
    learning,
    loads,
    mobility,
    monitoring,
    questions,
    steps,
    streams,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    files,
    loads,
    questions,
    monitoring,
    upkeep,
    streams,
    mobility,
    estimates,
    learning,
    steps,
)


def discover_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions that require only ``spark`` and ``data_dir``, keyed by name."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_plan(function)
    }


def _is_plan(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    return [param.name for param in parameters if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]
