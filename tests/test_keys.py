"""Dense surrogate keys and new dictionary entries."""

import random

import pytest
from pyspark.sql import functions as F

from tillstar.operators import keys
from tillstar.plans import star


@pytest.mark.parametrize("parts", [1, 7])
def test_ids_are_dense_ranks_independent_of_partitioning(spark, parts):
    rng = random.Random(7)
    seqs = rng.sample(range(-10**15, 10**15), 5000) + [None]
    df = spark.createDataFrame([(s,) for s in seqs], "src_seq long")
    expected = {s: i + 101 for i, s in enumerate(sorted(seqs, key=lambda v: (v is not None, v or 0)))}
    got = keys.assign_ids(df.repartition(parts), ["src_seq"], start=100).collect()
    assert {r["src_seq"]: r["id"] for r in got} == expected


def test_ids_by_timestamp_then_tiebreak(spark):
    rows = [(f"2024-01-0{1 + i % 3} 10:00:00", i) for i in range(60)]
    df = spark.createDataFrame(rows, "t string, k long").select(F.col("t").cast("timestamp_ntz").alias("t"), "k")
    got = {r["k"]: r["id"] for r in keys.assign_ids(df, ["t", "k"]).collect()}
    expected = {k: i + 1 for i, (_, k) in enumerate(sorted((t, k) for t, k in rows))}
    assert got == expected


def test_text_order_with_ties_over_several_ranges(spark):
    names = [None, "", "a", "A", "ä", "b" * 300] + [f"name {i % 50}" for i in range(4000)]
    df = spark.createDataFrame([(n, i) for i, n in enumerate(names)], "name string, row long").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = keys.assign_ids(df, ["name"]).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r["id"] for r in got) == list(range(1, len(names) + 1))
    assert [r["name"] for r in sorted(got, key=lambda r: r["id"])] == sorted(names, key=lambda n: (n is not None, (n or "").encode()))


def test_every_group_has_its_own_sequence(spark):
    rows = [("hot" if i % 3 else f"g{i % 4}", i) for i in range(600)]
    got, last = keys.number_rows(spark.createDataFrame(rows, "kind string, seq long"), ["seq"], {"hot": 10, "idle": 4}, "kind")
    expected, count = {}, {"hot": 10}
    for kind, seq in rows:
        count[kind] = count.get(kind, 0) + 1
        expected[seq] = count[kind]
    assert {r["seq"]: r["id"] for r in got.collect()} == expected
    assert last == {**count, "idle": 4}


def test_no_rows_keep_the_last_ids(spark):
    got, last = keys.number_rows(spark.createDataFrame([], "seq long"), ["seq"], {None: 7})
    assert got.collect() == [] and last == {None: 7}


def test_new_entries_keep_ids_and_replays_add_nothing(spark):
    # Made-up labels for the test.
    entries = spark.createDataFrame(
        [("payment", 1, "Cash", None, None), ("city", 1, "Oslo", None, None), ("branch", 1, None, "A", 1)],
        "kind string, id long, label string, branch string, city_id long")
    sales = spark.createDataFrame(
        [(10, "A", "Oslo", "Card"), (11, "A", "Bergen", "card"), (12, "B", "Bergen", "Cash"), (13, "B", "Bergen", "Card "), (14, "A", "Oslo", "")],
        "src_seq long, branch string, city string, payment string")
    sales = sales.withColumn("loaded_at", F.lit("2024-05-01 10:00:00").cast("timestamp_ntz"))
    sales = sales.withColumns({name: F.lit("x") for name in star.LABEL_DICTIONARIES if name != "payment"})
    firsts = star.label_firsts(sales)
    entries = entries.withColumn("since", F.lit(None).cast("date"))
    new, last = star.new_entries(entries, firsts, {"payment": 1, "city": 1, "branch": 1})
    got = {(r["kind"], r["id"], r["label"], r["branch"], r["city_id"]) for r in new.collect() if r["label"] != "x"}
    assert got == {("payment", 2, "Card", None, None), ("payment", 3, "card", None, None), ("payment", 4, "Card ", None, None),
                   ("payment", 5, "", None, None), ("city", 2, "Bergen", None, None), ("branch", 2, None, "A", 2), ("branch", 3, None, "B", 2)}
    again, last_again = star.new_entries(entries.unionByName(new), firsts, last)
    assert again.count() == 0 and last_again == last
