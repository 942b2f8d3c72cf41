"""Discovery of named plans."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from docktide.plans import (
    feeds,
    indicators,
    layers,
    models,
    monitoring,
    reports,
    streams,
)

MODULES = (feeds, layers, streams, reports, indicators, monitoring, models)


def discover_plans(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules` (default: all plan modules), by name."""
    return {
        name: plan
        for module in modules or MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
