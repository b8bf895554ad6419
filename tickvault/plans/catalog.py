"""Registry of built-in queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickvault.plans import (
    assets,
    changes,
    exports,
    forecasts,
    ingestion,
    points,
    providers,
    streams,
    trends,
)

_MODULES = (
    ingestion,
    providers,
    changes,
    assets,
    points,
    trends,
    forecasts,
    exports,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and "data_dir" in inspect.signature(function).parameters
}
