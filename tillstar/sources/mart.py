"""The published sales mart: Parquet partitioned by year, rows sorted by date.

Facts are dealt into ranges of date and id and sorted while they are still
narrow. The joins that widen them to mart rows keep that order, so every
written file holds ascending dates of one year and a filter on ``year_actual``
reads only that year's folder. Adding ``id`` to the range key lets one very
busy day spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

PARTITION = "year_actual"


def in_mart_order(facts: DataFrame) -> DataFrame:
    """Facts dealt into ranges of their dates, each in order; adaptive execution chooses the number of tasks."""
    return facts.repartitionByRange("date", "id").sortWithinPartitions("date", "id")
