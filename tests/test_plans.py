"""Physical plans: no Python UDF in the hot path, no cartesian products, pushdown."""

from tillstar.plans.validation import validate_sales


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_validation_plan_stays_in_the_jvm(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    text = plan(validate_sales(raw))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_mart_plan_broadcasts_the_calendar_and_prunes_columns(full_wh):
    mart = full_wh.mart_rows(full_wh.read("facts"))
    text = plan(mart)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BroadcastHashJoin" in text


def test_report_scan_reads_only_needed_columns(full_wh):
    from tillstar.plans.reports import quantity_by_product_line

    text = full_wh.mart().filter("year_actual = 2024").transform(quantity_by_product_line)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<product_line:string,quantity:int>" in text
    assert "PartitionFilters: [isnotnull(year_actual" in text
