"""Loading the warehouse: full refresh, batches, resuming, replaying and guards."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.plans import star
from tillstar.plans.warehouse import (
    CalendarOrphanError, Warehouse, batches_by_arrival, full_refresh, incremental_load,
)
from tillstar.plans.warehouse_jobs import REPLAY_TABLES, invariants, resume_until_done, table_counts
from tillstar.sources.layers import scratch_root

from table_rows import rows


def test_full_refresh_invariants_and_shape(full_wh):
    checks = {r["check_name"]: r["passed"] for r in invariants(full_wh).collect()}
    assert checks == {k: True for k in ["raw_split", "layer_counts", "one_current", "keys", "orphans", "measures"]}
    mart = full_wh.mart()
    assert mart.columns == star.MART_COLUMNS
    types = dict(mart.dtypes)
    assert types["datetime"] == "timestamp_ntz" and types["id"] == "bigint" and types["epoch"] == "bigint"
    assert types["unit_price"] == "decimal(18,2)" and types["gross_margine_percentage"] == "decimal(18,10)"
    assert types["rating"] == "decimal(18,1)"


def test_versions_equal_entries_after_full_load(full_wh):
    for name, (key, _) in star.DIMENSIONS.items():
        dim = full_wh.table(name).filter(F.col("id") != 0)
        assert dim.filter(F.col("id") != F.col(key)).count() == 0
        assert dim.filter(~F.col("is_current")).count() == 0
    facts = full_wh.read("facts")
    sales = full_wh.read("sales")
    joined = facts.join(sales.select("src_seq", F.col("branch_id").alias("entry")), "src_seq")
    assert joined.filter(F.col("branch_id") != F.col("entry")).count() == 0


def test_snowflake_join_gives_back_valid_rows(full_wh):
    decoded = star.snowflake_join(full_wh.read("sales"), full_wh.dictionaries())
    valid = full_wh.read("valid").select(
        "src_seq", "invoice_id", *star.LABEL_COLUMNS,
        F.timestamp_add("SECOND", F.col("time"), F.col("date").cast("timestamp_ntz")).alias("datetime"),
        "unit_price", "quantity", "rating",
    )
    assert rows(decoded) == rows(valid)


@pytest.fixture(scope="module")
def batch_wh(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    return incremental_load(spark, raw, scratch_root(spark, "test-incremental"))


def test_runs_of_several_deliveries_equal_single_ones(spark, small_dir, batch_wh):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    single = incremental_load(spark, raw, scratch_root(spark, "test-single"), catch_up=1)
    for name in ["raw", "valid", "errors", "sales", "facts", "mart"] + star.ALL_DICTIONARIES + list(star.DIMENSIONS):
        assert rows(single.table(name)) == rows(batch_wh.table(name)), name
    assert len({r["start_ts"] for r in single.table("dim_branch").collect()}) > 2


def test_incremental_equals_full(full_wh, batch_wh):
    assert rows(batch_wh.mart()) == rows(full_wh.mart())
    for layer in ["valid", "errors", "sales", "facts"]:
        assert rows(batch_wh.read(layer)) == rows(full_wh.read(layer)), layer
    for name in star.ALL_DICTIONARIES:
        assert rows(batch_wh.table(name)) == rows(full_wh.table(name)), name


def test_resume_after_stops_equals_uninterrupted(spark, small_dir, batch_wh):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    resumed = resume_until_done(spark, raw, scratch_root(spark, "test-resume"), [2, 3, 7, 11])
    for name in ["raw", "valid", "errors", "sales", "facts", "mart"] + star.ALL_DICTIONARIES + list(star.DIMENSIONS):
        assert rows(resumed.table(name)) == rows(batch_wh.table(name)), name


def test_replay_only_grows_raw_and_errors(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    wh = incremental_load(spark, raw, scratch_root(spark, "test-replay"))
    before = table_counts(wh)
    name, loaded_at = batches_by_arrival(raw)[0]
    batch = raw.filter(F.col("loaded_at") == F.lit(loaded_at.isoformat(sep=" ")).cast("timestamp_ntz"))
    wh.load_batch(batch, f"replay-{name}", loaded_at.date())
    after = table_counts(wh)
    n = batch.count()
    growth = {t: after[t] - before[t] for t in REPLAY_TABLES}
    assert growth == {t: (n if t in ("raw", "errors") else 0) for t in REPLAY_TABLES}


def test_sale_outside_calendar_stops_the_fact_load(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet").limit(20)
    bad = raw.withColumn("date", F.when(F.col("src_line") == F.lit(1), F.lit("12/31/2018")).otherwise(F.col("date")))
    wh = Warehouse(spark, scratch_root(spark, "test-orphan"))
    with pytest.raises(CalendarOrphanError):
        wh.load_batch(bad, "b1", dt.date(2024, 1, 1))
    assert not wh.store.has("facts") and not wh.store.has("mart")
    assert wh.store.done("b1:dimensions")


def test_empty_delivery_gives_empty_facts_and_unknown_members(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet").limit(0)
    wh = Warehouse(spark, scratch_root(spark, "test-empty"))
    wh.load_batch(raw, "empty", dt.date(2024, 1, 1), publish="full")
    assert wh.read("facts").count() == 0 and wh.mart().count() == 0
    for name in star.DIMENSIONS:
        assert [r["id"] for r in wh.table(name).collect()] == [0]


def test_second_refresh_of_a_folder_replaces_everything(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet").orderBy("src_seq")
    root = str(tmp_path / "refreshed")
    full_refresh(spark, raw.limit(60), root)
    second = raw.filter("src_seq % 40 = 0")
    again = full_refresh(spark, second, root)
    fresh = full_refresh(spark, second, str(tmp_path / "fresh"))
    assert rows(Warehouse(spark, root).mart()) == rows(fresh.mart())
    assert again.read("raw").count() == second.count()
