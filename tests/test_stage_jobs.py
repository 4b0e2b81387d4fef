"""Delivery checks: reconciliation, re-sent files, duplicate audit, key checks."""

import pytest
from pyspark.sql import functions as F

from tillstar.operators.quality import duplicate_keys, orphans
from tillstar.plans.reference_sql import LOAD_RECONCILIATION_SQL, PRIMARY_KEY_CHECK_SQL, RESENT_FILES_SQL
from tillstar.plans.stage_jobs import duplicate_audit, reconcile, resent_files
from tillstar.plans.validation import FIELD_NAMES, validate_sales

from table_rows import duck_rows, duckdb_views, rows


def test_reconciliation_matches_reference_sql(spark, small_dir, duck):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    manifest = spark.read.parquet(f"{small_dir}/drop_manifest.parquet")
    out = reconcile(raw, manifest, validate_sales(raw))
    assert rows(out) == duck_rows(duck, LOAD_RECONCILIATION_SQL)
    assert out.filter(F.col("delivered") != F.col("valid") + F.col("rejected")).count() == 0


def test_resent_files_exact(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    first = raw.orderBy("loaded_at").first()["src_file"]
    original = raw.filter(F.col("src_file") == first)
    later = F.lit("2030-01-01 00:00:00").cast("timestamp_ntz")
    # Made-up deliveries for the test: an exact copy, and a copy with one changed field.
    copy = original.withColumn("src_file", F.lit("copy.csv")).withColumn("loaded_at", later)
    changed = original.withColumn("src_file", F.lit("changed_resent.csv")).withColumn("loaded_at", later).withColumn(
        "city", F.when(F.col("src_line") == 1, F.lit("Elsewhere")).otherwise(F.col("city")))
    data = raw.unionByName(copy).unionByName(changed)
    data.write.parquet(str(tmp_path / "raw_receipts.parquet"))
    got = rows(resent_files(spark.read.parquet(str(tmp_path / "raw_receipts.parquet"))))
    assert ("copy.csv", first) in got and all(r[0] != "changed_resent.csv" for r in got)
    assert got == duck_rows(duckdb_views(str(tmp_path)), RESENT_FILES_SQL)


def test_duplicate_audit(full_wh):
    audit = duplicate_audit(full_wh.read("raw"), full_wh.read("errors"), full_wh.read("valid"))
    dups = full_wh.read("errors").filter("sql_state = '23505'").count()
    assert audit.count() == dups
    joined = audit.join(full_wh.read("raw").select("src_seq", *FIELD_NAMES), "src_seq").join(
        full_wh.read("raw").select(F.col("src_seq").alias("kept_src_seq"), *[F.col(c).alias(f"k_{c}") for c in FIELD_NAMES]),
        "kept_src_seq")
    same = joined.select("same_content", *[F.col(c).eqNullSafe(F.col(f"k_{c}")).alias(c) for c in FIELD_NAMES]).collect()
    assert all(r["same_content"] == all(r[c] for c in FIELD_NAMES) for r in same)
    assert audit.filter(F.col("kept_src_seq") >= F.col("src_seq")).count() == 0


def test_key_checks(spark, small_dir, duck, full_wh):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    assert rows(duplicate_keys(raw.select("invoice_id"), ["invoice_id"])) == duck_rows(duck, PRIMARY_KEY_CHECK_SQL)
    assert duplicate_keys(full_wh.read("facts"), ["id"]).count() == 0
    child = spark.createDataFrame([(1, 5), (2, None), (3, 9)], "src_seq long, ref long")
    parent = spark.createDataFrame([(5,)], "id long")
    assert [r["src_seq"] for r in orphans(child, parent, ["ref"], ["id"]).collect()] == [3]


def test_supplied_tax_audit_and_late_sales(spark):
    from tillstar.plans.stage_jobs import late_sales, supplied_tax_audit
    import datetime as dt

    # Made-up valid rows: sender a computes 5%, sender b 7%, one file unannounced.
    valid = spark.createDataFrame(
        [("f1", 10.0, 2, 1.0, dt.date(2024, 1, 1), dt.datetime(2024, 1, 2)),
         ("f2", 10.0, 2, 1.4, dt.date(2023, 11, 1), dt.datetime(2024, 1, 2)),
         ("f3", 10.0, 0, 0.0, dt.date(2024, 1, 2), dt.datetime(2024, 1, 2))],
        "src_file string, unit_price double, quantity int, tax double, date date, loaded_at timestamp_ntz",
    )
    manifest = spark.createDataFrame([("f1", "a"), ("f2", "b")], "src_file string, sender string")
    got = {r["sender"]: (r["rows"], r["rows_off"], r["implied_rate"]) for r in supplied_tax_audit(valid, manifest).collect()}
    assert got["a"][:2] == (1, 0) and abs(got["a"][2] - 5) < 1e-9
    assert got["b"][:2] == (1, 1) and abs(got["b"][2] - 7) < 1e-9
    assert got["unannounced"] == (1, 0, None)
    late = {r["src_file"]: (r["sales"], r["late_sales"]) for r in late_sales(valid).collect()}
    assert late == {"f1": (1, 0), "f2": (1, 1), "f3": (1, 0)}


def test_sale_outside_the_calendar_stops_only_the_facts(spark, small_dir, tmp_path):
    from tillstar.plans import stage_jobs, warehouse_jobs
    from tillstar.plans.warehouse import CalendarOrphanError

    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    valid = validate_sales(raw).filter("outcome = 'valid'").orderBy("src_seq").first()["src_seq"]
    # One sale's date is changed for the test to a day before the calendar starts.
    early = F.when(F.col("src_seq") == valid, "12/31/2018").otherwise(F.col("date"))
    raw.withColumn("date", early).write.parquet(str(tmp_path / "raw_receipts.parquet"))
    spark.read.parquet(f"{small_dir}/drop_manifest.parquet").write.parquet(str(tmp_path / "drop_manifest.parquet"))
    folder = str(tmp_path)
    orphaned = stage_jobs.run_foreign_key_check(spark, folder).filter("relationship = 'calendar'")
    assert [r["src_seq"] for r in orphaned.collect()] == [valid]
    assert stage_jobs.run_validate_split(spark, folder).count() == raw.count()
    assert warehouse_jobs.run_nds_city(spark, folder).count() > 0
    with pytest.raises(CalendarOrphanError):
        warehouse_jobs.run_fact_sales(spark, folder)


def test_rejected_receipts_are_followed_until_repaired(spark):
    from tillstar.plans.stage_jobs import rejected_receipts

    # Made-up rows: receipt a is repaired, b known before, c open; a null id and a duplicate don't count.
    errors = spark.createDataFrame(
        [(2, "a", "22P02", "f1"), (4, "a", "23502", "f2"), (5, "b", "22007", "f9"), (6, "c", "22003", "f1"), (7, None, "22P02", "f1"), (8, "c", "23505", "f1")],
        "src_seq long, invoice_id string, sql_state string, src_file string")
    valid = spark.createDataFrame([(3, "a          "), (1, "b          ")], "src_seq long, invoice_id string")
    manifest = spark.createDataFrame([("f1", "till"), ("f2", "web")], "src_file string, sender string")
    got = [(r[0].strip(), *r[1:]) for r in rejected_receipts(errors, valid, manifest).collect()]
    assert sorted(got) == [("a", 2, 4, "23502", "web", 3, "repaired"), ("b", 1, 5, "22007", None, 1, "known"), ("c", 1, 6, "22003", "till", None, "open")]
