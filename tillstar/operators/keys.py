"""Dense surrogate keys.

``number_rows`` numbers rows ``start + 1, start + 2, ...`` in the order of
some columns, whatever their types, with one plan for every size. Rows are
dealt into ranges of the order and land sorted within their range, each with
its place there. One small aggregate counts the ranges; the running total of
these counts gives the first id of every range, and a row's id is that plus
its place. No task sees more than one range, and ids depend neither on how
the input is partitioned nor on which tasks are repeated.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.sources.layers import landed

_PLACE = "_place"
# monotonically_increasing_id holds the partition above this bit and the row's place within it below.
_PLACE_BITS = 33


def number_rows(
    df: DataFrame, order_cols: list[str], starts: dict | None = None, group_col: str | None = None, id_col: str = "id"
) -> tuple[DataFrame, dict]:
    """Add ``id_col`` = largest earlier id + rank of the row by ``order_cols``; returns the last ids too.

    With ``group_col`` every group has an id sequence of its own. ``starts``
    maps a group (None without groups) to its largest stored id, 0 if it is
    missing. Groups are few, such as the dictionaries of a warehouse, and not
    null. Nulls sort first. Rows equal in all order columns get different ids
    in no fixed order.
    """
    keys = ([group_col] if group_col else []) + order_cols
    order = [F.col(c).asc_nulls_first() for c in keys]
    rows = landed(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(_PLACE, F.monotonically_increasing_id()))
    part = F.shiftright(_PLACE, _PLACE_BITS)
    group = F.col(group_col) if group_col else F.lit(None).cast("string")
    # One row per range, and one more for each group.
    sizes = rows.groupBy(part.alias("part"), group.alias("group")).agg(F.count(F.lit(1)).alias("rows"), F.min(_PLACE).alias("first")).collect()
    last, offsets = dict(starts or {}), []
    for r in sorted(sizes, key=lambda r: r["first"]):
        before = int(last.get(r["group"], 0))
        offsets.append({"_part": r["part"], "_group": r["group"], "_offset": before + 1 - r["first"]})
        last[r["group"]] = before + r["rows"]
    rows_of = F.from_json(F.lit(json.dumps(offsets)), "array<struct<_part: long, _group: string, _offset: long>>")
    table = df.sparkSession.range(1).select(F.inline(rows_of))
    match = part == F.col("_part")
    if group_col:
        match = match & (F.col(group_col) == F.col("_group"))
    numbered = rows.join(F.broadcast(table), match).withColumn(id_col, F.col(_PLACE) + F.col("_offset"))
    return numbered.select(*[c for c in df.columns if c != id_col], id_col), last


def assign_ids(df: DataFrame, order_cols: list[str], start: int = 0, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` = ``start`` + rank of the row by ``order_cols`` (1 first); see :func:`number_rows`."""
    return number_rows(df, order_cols, {None: start}, id_col=id_col)[0]


def max_ids(df: DataFrame, group_col: str, id_col: str = "id") -> dict:
    """Largest id per group (one small aggregate)."""
    return {r[0]: int(r[1]) for r in df.groupBy(group_col).agg(F.max(id_col)).collect() if r[1] is not None}


def max_id(df: DataFrame | None, id_col: str = "id") -> int:
    """Largest stored id, 0 for an empty or missing table."""
    if df is None:
        return 0
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def null_safe_match(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition equating ``cols`` of two frames, treating null as equal to null."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])
