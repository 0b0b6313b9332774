"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from facetrank.plans import (
    maintenance,
    models,
    networks,
    quality,
    reports,
    searches,
    streams,
    tables,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules whose first two parameters are `spark` and `data_dir`."""
    return {
        name: function
        for module in (
            tables,
            quality,
            maintenance,
            searches,
            reports,
            networks,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
