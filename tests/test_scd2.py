"""Type-2 dimension merges, checked against a row-by-row model of the rule."""

import datetime as dt

from pyspark.sql import functions as F

from tillstar.functions.calendar import OPEN_END
from tillstar.operators.scd2 import empty_dimension, scd2_merge, versions_as_of


def model(changes):
    """Row-by-row reference: changes are (key, attrs, day) in order."""
    versions = []
    for key, attrs, day in changes:
        if key is None:
            continue
        if any(v["key"] == key and v["attrs"] == attrs for v in versions):
            continue
        for v in versions:
            if v["key"] == key and v["current"]:
                v["end"], v["current"] = day, False
        versions.append({"id": len(versions) + 1, "key": key, "attrs": attrs, "start": day, "end": OPEN_END, "current": True})
    return sorted((v["id"], v["key"], *v["attrs"], v["start"], v["end"], v["current"]) for v in versions)


def merged_rows(dim):
    return sorted(tuple(r) for r in dim.filter(F.col("id") != 0).collect())


def feed(spark, rows):
    return spark.createDataFrame(rows, "store_id long, branch string, city string, changed_at timestamp_ntz, feed_offset long")


def ts(day, hour=9):
    return dt.datetime(2024, 1, day, hour)


def test_dictionary_dimension_versions_and_as_of(spark):
    dim = empty_dimension(spark, "payment_id", ["payment"])
    v1 = spark.createDataFrame([(1, "Card"), (2, "Cash")], "payment_id long, payment string")
    dim, _ = scd2_merge(dim, v1, "payment_id", ["payment"], ["payment_id"], dt.date(2024, 1, 1))
    v2 = spark.createDataFrame([(1, "Bank card"), (2, "Cash")], "payment_id long, payment string")
    dim, new = scd2_merge(dim, v2, "payment_id", ["payment"], ["payment_id"], dt.date(2024, 2, 1))
    assert [tuple(r) for r in new.collect()] == [(3, 1, "Bank card", dt.date(2024, 2, 1))]
    rows = {r["id"]: r for r in dim.collect()}
    assert rows[1]["end_ts"] == dt.date(2024, 2, 1) and rows[1]["is_current"] is False
    assert rows[3]["is_current"] and rows[2]["is_current"]
    on_day = {r["id"] for r in versions_as_of(dim, dt.date(2024, 1, 15)).collect()}
    assert on_day == {1, 2}


def test_linking_a_hot_key_matches_one_window(spark):
    from pyspark.sql import Window

    from tillstar.operators.scd2 import OPEN_END, link_versions

    # One key holds most versions; made-up rows for the test.
    rows = [(i, 1 if i % 10 else 2 + i % 3, dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(1, 400)]
    chain = spark.createDataFrame(rows, "id long, k long, start_ts date")
    after = F.lead("start_ts").over(Window.partitionBy("k").orderBy("id"))
    expected = chain.select("*", F.coalesce(after, F.lit(OPEN_END)), after.isNull())
    got = sorted(tuple(r) for r in link_versions(chain.repartition(5), ["k"]).collect())
    assert got == sorted(tuple(r) for r in expected.collect())
    assert sum(1 for r in got if r[4]) == 4
