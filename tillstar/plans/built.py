"""Warehouses built from a data folder, shared by the jobs of one session.

Many reports and checks read the layers of one full load. Building them
once per session, input folder and load date and handing the stored
warehouse to every job that needs it keeps those jobs to their own work.
The warehouse lives under the session's checkpoint directory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillstar.plans.warehouse import Warehouse, default_as_of, incremental_load
from tillstar.sources.layers import scratch_root
from tillstar.sources.tables import raw_receipts

_built: dict[tuple, Warehouse] = {}
_load_dates: dict[tuple, dt.date] = {}


def _key(spark: SparkSession, data_dir: str, *extra) -> tuple:
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), *extra)


def full_warehouse(spark: SparkSession, data_dir: str, through: str = "mart", as_of: dt.date | None = None) -> Warehouse:
    """The warehouse of a full load over the folder's delivered receipts, up to the layer ``through``.

    Layers that an earlier job built are kept and only missing ones are
    added, so a job neither waits for layers it doesn't read nor fails
    because one of them can't be loaded.
    """
    key = _key(spark, data_dir, "full", as_of)
    raw = raw_receipts(spark, data_dir)
    if key not in _built:
        _built[key] = Warehouse(spark, scratch_root(spark, "full"))
        _load_dates[key] = as_of or default_as_of(raw)
    _built[key].load_batch(raw, "full", _load_dates[key], publish="full", through=through)
    return _built[key]


def incremental_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse of a batch-by-batch load over the folder's delivered receipts."""
    key = _key(spark, data_dir, "incremental")
    if key not in _built:
        raw = raw_receipts(spark, data_dir)
        _built[key] = incremental_load(spark, raw, scratch_root(spark, "incremental"))
    return _built[key]
