"""Type-2 slowly changing dimensions.

A dimension holds versions ``(id, key, attributes..., start_ts, end_ts,
is_current)`` plus an unknown member (id 0, every other column null).

The merge rule, applied to changes taken in order:

* a change whose ``(key, attributes)`` equals any stored version of its key,
  open or closed, adds nothing, so a value that reverts to an earlier one
  leaves the latest version current;
* otherwise it adds a version starting at the change's ``as_of`` date,
  open until 2999-01-01, and the key's open version is closed at that date.

Because an equal change never adds a version, the versions added by a batch
are exactly the first occurrence of each new ``(key, attributes)``. So the
merge is set-based: one partial aggregation to first occurrences, an anti
join against stored versions, dense ids in change order, and a join of each
version to its successor among the new versions and the open versions of the
keys they touch. Closed
versions and untouched keys pass through unchanged. Attributes compare
exactly and null-safely.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.calendar import OPEN_END
from tillstar.operators.keys import assign_ids, max_id, max_ids, null_safe_match, number_rows


def empty_dimension(spark: SparkSession, key: str, attrs: list[str]) -> DataFrame:
    """A dimension holding only the unknown member (id 0, all else null)."""
    schema = dimension_schema(key, attrs)
    return spark.createDataFrame([(0,) + (None,) * (len(schema) - 1)], schema)


def dimension_schema(key: str, attrs: list[str]) -> T.StructType:
    """``id``, the natural ``key`` (long), string attributes and the validity columns."""
    fields = [T.StructField("id", T.LongType()), T.StructField(key, T.LongType())]
    fields += [T.StructField(a, T.StringType()) for a in attrs]
    fields += [
        T.StructField("start_ts", T.DateType()),
        T.StructField("end_ts", T.DateType()),
        T.StructField("is_current", T.BooleanType()),
    ]
    return T.StructType(fields)


def scd2_merge(
    dim: DataFrame,
    changes: DataFrame,
    key: str | list[str],
    attrs: list[str],
    order_cols: list[str],
    as_of: Column | dt.date,
    group: str | None = None,
    last_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge ``changes`` into the dimension ``dim``.

    ``changes`` has the ``key`` column(s), ``attrs`` and ``order_cols``;
    ``as_of`` is a date or a date column of ``changes`` giving each change's
    effective day. A change with a null key adds nothing (it resolves to the
    unknown member). New versions get ids after the largest stored id, in
    change order; with ``group`` (one of the key columns) every group keeps
    its own id sequence, so several dimensions can be merged in one pass.
    ``last_id`` (the largest stored id, when the caller keeps it) saves a
    scan. Returns ``(dimension, new_versions)``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    as_of_col = as_of if isinstance(as_of, Column) else F.lit(as_of)
    order_struct = F.struct(*[F.col(c) for c in order_cols], as_of_col.cast("date").alias("_as_of"))
    firsts = changes.filter(present).groupBy(*keys, *attrs).agg(F.min(order_struct).alias("_o"))
    known = dim.filter(present).select(*keys, *attrs)
    cols = keys + attrs
    new = firsts.join(known, null_safe_match(firsts, known, cols), "left_anti").select(
        *cols, *[F.col(f"_o.{c}").alias(f"_o_{c}") for c in order_cols], F.col("_o._as_of").alias("start_ts")
    )
    order = [f"_o_{c}" for c in order_cols] + keys
    if group is None:
        start = max_id(dim) if last_id is None else last_id
        new = assign_ids(new, order, start)
    else:
        new, _ = number_rows(new, order, max_ids(dim, group), group)
    new = new.select("id", *cols, "start_ts")

    is_open = F.col("is_current").eqNullSafe(True)
    touched = new.select(*keys).distinct()
    open_versions = dim.filter(is_open)
    settled = dim.filter(~is_open).unionByName(open_versions.join(touched, keys, "left_anti"))
    chain = open_versions.join(touched, keys, "left_semi").select("id", *cols, "start_ts").unionByName(new)
    return settled.unionByName(link_versions(chain, keys)).select(*dim.columns), new


def link_versions(chain: DataFrame, keys: list[str]) -> DataFrame:
    """Set ``end_ts`` and ``is_current`` along each key's versions in id order.

    A version ends where the key's next version starts; the last one is open
    until 2999-01-01 and current. Versions get a position in the order of key
    and id, and each is joined to the one after it, so a key with a huge
    number of versions is spread like any other.
    """
    placed = assign_ids(chain, [*keys, "id"], id_col="_position")
    after = placed.select(*[F.col(k).alias(f"_next_{k}") for k in keys], (F.col("_position") - 1).alias("_before"),
                          F.col("start_ts").alias("_next_start"))
    same_key = reduce(lambda a, b: a & b, [F.col(k) == F.col(f"_next_{k}") for k in keys])
    linked = placed.join(after, (F.col("_position") == F.col("_before")) & same_key, "left")
    return linked.select(
        *chain.columns,
        F.when(F.col("_before").isNull(), F.lit(OPEN_END)).otherwise(F.coalesce("_next_start", F.lit(OPEN_END))).alias("end_ts"),
        F.col("_before").isNull().alias("is_current"),
    )


def current_versions(dim: DataFrame) -> DataFrame:
    """The open version of every key, without the unknown member."""
    return dim.filter(F.col("is_current").eqNullSafe(True) & (F.col("id") != 0))


def versions_as_of(dim: DataFrame, day: Column | dt.date) -> DataFrame:
    """Versions valid on ``day``: ``start_ts <= day < end_ts``; zero-length versions never are."""
    d = day if isinstance(day, Column) else F.lit(day)
    return dim.filter((F.col("id") != 0) & (F.col("start_ts") <= d) & (d < F.col("end_ts")))


def versions_on_days(dim: DataFrame, days: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, ``day`` and ``version`` for every distinct key and day of ``days``.

    The version is the one of the key that is valid on the day, with the largest
    id if several are, and 0, the unknown member, before the first one. Versions
    are linked, each ending where the key's next one starts, so that is the largest
    id among those that started by then: one running maximum along the days of a
    key, without pairing its days with its versions.
    """
    asked = days.select(*keys, "day").distinct().select(*keys, "day", F.lit(None).cast("long").alias("id"), F.lit(True).alias("_asked"))
    started = dim.filter(F.col("start_ts").isNotNull()).select(*keys, F.col("start_ts").alias("day"), "id", F.lit(False).alias("_asked"))
    so_far = Window.partitionBy(*keys).orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = asked.unionByName(started).withColumn("version", F.coalesce(F.max("id").over(so_far), F.lit(0)).cast("long"))
    return found.filter("_asked").select(*keys, "day", "version")
