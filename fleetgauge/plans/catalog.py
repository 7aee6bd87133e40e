"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetgauge.plans import (
    dashboard,
    dimension,
    ingest,
    lateness,
    metrics,
    models,
    reports,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            streams,
            metrics,
            ingest,
            dimension,
            lateness,
            dashboard,
            reports,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
