"""Catalog of the built-in queries from all areas, keyed by CLI name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martsmith.plans.cafe import queries as cafe
from martsmith.plans.lake import queries as lake
from martsmith.plans.mall import queries as mall
from martsmith.plans.metrics import queries as metrics
from martsmith.plans.monitoring import queries as monitoring
from martsmith.plans.quality import queries as quality
from martsmith.streaming import queries as streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each ``queries`` module, keyed by ``area.function``."""
    return {
        f"{module.__package__.rpartition('.')[2]}.{name}": function
        for module in (cafe, lake, mall, quality, monitoring, metrics, streaming)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
