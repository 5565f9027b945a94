"""Registry for looking up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dimloom.plans import (
    audits,
    changes,
    dimensions,
    estimates,
    history,
    products,
    routing,
    rules,
    sales,
    store,
    streams,
)

_MODULES = (
    dimensions,
    streams,
    store,
    rules,
    routing,
    changes,
    history,
    audits,
    products,
    sales,
    estimates,
)


def all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
