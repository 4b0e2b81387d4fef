"""A load moves its wide rows as rarely as it can, whatever Spark guesses about the size of small tables."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillstar.plans import star, warehouse
from tillstar.plans.warehouse import incremental_load
from tillstar.sources.layers import scratch_root, writing
from tillstar.sources.mart import in_mart_order


def plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_reach_the_sales_without_a_shuffle(full_wh):
    sales = star.nds_sales(full_wh.read("valid"), full_wh.dictionaries())
    facts = full_wh.fact_rows(full_wh.read("sales"))
    for df in (sales, facts, star.snowflake_join(full_wh.read("sales"), full_wh.dictionaries())):
        assert "SortMergeJoin" not in plan(df) and "hashpartitioning" not in plan(df)


def final_plan(df):
    return plan(df).split("Initial Plan")[0]


def test_mart_rows_are_sorted_before_they_are_widened(spark, full_wh):
    with writing(spark):
        steps = final_plan(full_wh.mart_rows(in_mart_order(full_wh.read("facts")))).splitlines()
    sorts, joins = ([i for i, step in enumerate(steps) if name in step] for name in (" Sort ", " BroadcastHashJoin "))
    assert len(sorts) == 1 and len(joins) == 6 and sorts[0] > max(joins)


def test_every_mart_file_is_in_date_order(full_wh):
    for part in full_wh.store.catalog.layers["mart"]:
        for file in Path(full_wh.store.path(part).removeprefix("file:")).glob("*.parquet"):
            dates = pq.ParquetFile(file).read(["date"]).column("date").to_pylist()
            assert dates == sorted(dates)


def test_large_joins_need_no_sort_while_writing(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids = spark.range(1000)
    try:
        with writing(spark):
            joined = final_plan(ids.join(ids.select("id", F.lit("x").alias("label")), "id"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in joined and "Sort" not in joined


def test_a_backlog_takes_few_runs(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(warehouse.Warehouse, "load_batch", lambda self, raw, batch: taken.append(raw.count()))
    raw = spark.range(50).select(F.timestamp_add("DAY", F.col("id").cast("int"), F.lit("2024-01-01").cast("timestamp_ntz")).alias("loaded_at"))
    incremental_load(spark, raw, scratch_root(spark, "backlog"))
    assert taken == [6, 6, 12, 24, 2]
