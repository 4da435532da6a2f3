"""Registry of the built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marklake.queries import (
    estimates,
    layers,
    marks,
    notifications,
    reports,
    results,
    semesters,
    stores,
    streams,
    subjects,
)

MODULES = (
    marks,
    layers,
    semesters,
    subjects,
    stores,
    reports,
    notifications,
    results,
    streams,
    estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: value
    for module in MODULES
    for name, value in vars(module).items()
    if inspect.isfunction(value)
    and value.__module__ == module.__name__
    and name[0] != "_"
}
