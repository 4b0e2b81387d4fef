"""Running totals over a whole table in a global order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.storage import stored


def with_running_totals(rows: DataFrame, order_by: list[str], totals: dict[str, Column], group_by: str | None = None) -> DataFrame:
    """Add one column for each of ``totals``: its sum over all earlier rows (of the group) in the given order.

    Rows are dealt into ranges of the order. Sums of whole ranges give each
    range its start, and only the rest adds up row by row within a range, so
    a group that holds most rows is spread like any other. ``order_by`` must
    tell rows apart; a null group is a group of its own.
    """
    dealt = rows.withColumns({f"_{name}": amount for name, amount in totals.items()})
    dealt = stored(dealt.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id()))
    dealt = dealt.withColumn("_group", F.struct(F.col(group_by)) if group_by else F.lit(0))
    ranges = dealt.groupBy("_group", "_range").agg(*[F.sum(f"_{name}").alias(f"_{name}_sum") for name in totals])
    earlier = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select("_group", "_range", *[F.coalesce(F.sum(f"_{n}_sum").over(earlier), F.lit(0)).alias(f"_{n}_start") for n in totals])
    within = Window.partitionBy("_group", "_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.join(starts, ["_group", "_range"]).withColumns(
        {n: F.col(f"_{n}_start") + F.coalesce(F.sum(f"_{n}").over(within), F.lit(0)) for n in totals}
    )
    return summed.select(*rows.columns, *totals)
