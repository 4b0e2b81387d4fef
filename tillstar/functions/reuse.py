"""Column expressions that are built once per session."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession


def built_once(make: Callable) -> Callable:
    """Keep the columns that ``make`` builds for the same arguments.

    Columns name fields and belong to no table, so every batch of a load can use
    the same ones. Building some hundreds of them takes longer than a small batch.
    """
    built: dict[tuple, object] = {}

    @wraps(make)
    def reused(*args):
        key = (SparkSession.getActiveSession().sparkContext.applicationId, *args)
        if key not in built:
            built[key] = make(*args)
        return built[key]

    return reused
