"""Corrections, withdrawals, merged labels and versions by date, on a few receipts made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.plans import labels
from tillstar.plans.validation import FIELD_NAMES, RAW_COLUMNS
from tillstar.plans.warehouse import full_refresh
from tillstar.sources.layers import scratch_root

from table_rows import rows

BASE = dict(branch="A", city="Oslo", customer_type="Member", gender="Female", product_line="Toys", unit_price="10.00", quantity="2", tax="1",
            total="21", date="3/5/2023", time="10:30", payment="Cash", cogs="20", gross_margin_percentage="4.7", gross_income="1", rating="8.5")


def raw_rows(spark, rows):
    """``rows``: (src_seq, src_file, invoice_id, changed fields)."""
    stamp = dt.datetime(2024, 1, 1, 8)
    values = [(seq, file, seq, stamp, *[{**BASE, "invoice_id": invoice, **over}[c] for c in FIELD_NAMES]) for seq, file, invoice, over in rows]
    text = ", ".join(f"{c} string" for c in FIELD_NAMES)
    return spark.createDataFrame(values, f"src_seq long, src_file string, src_line int, loaded_at timestamp_ntz, {text}").select(*RAW_COLUMNS)


def warehouse(spark, rows):
    return full_refresh(spark, raw_rows(spark, rows), scratch_root(spark, "test-revisions"))


def shown(wh, *columns):
    return sorted(tuple(str(v) for v in r) for r in wh.mart().select("id", "invoice_id", *columns).collect())


def consistent(wh):
    """Sales, facts and mart hold the same ids, and facts lie in the year of their date."""
    ids = [sorted(r["id"] for r in wh.table(t).collect()) for t in ("sales", "facts", "mart")]
    return ids[0] == ids[1] == ids[2] and wh.read("facts").filter("year <> date div 10000").count() == 0


def test_versions_valid_on_the_sale_date(spark):
    wh = warehouse(spark, [
        (1, "a.csv", "1", {"date": "12/31/2022"}), (2, "a.csv", "2", {"date": "1/1/2023"}), (3, "a.csv", "3", {"date": "5/9/2023"}),
        (4, "a.csv", "4", {"date": "5/10/2023"}), (5, "a.csv", "5", {"date": "6/1/2024", "payment": "Card"}),
    ])
    edits = [(1, "payment", "Cash", "Coins", "2023-05-10"), (2, "payment", "Coins", "Bank notes", "2023-05-10"), (3, "payment", "Bank notes", "Cash", "2023-08-01"),
             (4, "city", "Oslo", "Kristiania", "2024-01-01")]
    edits = spark.createDataFrame(edits, "edit_id long, dictionary string, old_label string, new_label string, day string")
    start = labels.starting_dimensions(spark, wh.read("dictionaries"), dt.date(2023, 1, 1))
    store = labels.reload_with_edits(spark, wh.dictionaries(), start, edits.withColumn("edited_at", F.col("day").cast("timestamp_ntz")),
                                     scratch_root(spark, "test-edits"))
    versions = store.read("dimensions").filter("id <> 0").withColumn("dimension", F.substring("dimension", 5, 100))
    got = labels.fact_versions_as_of(wh.read("facts"), versions).select("id", "payment_id", "payment_id_as_of", "branch_id", "branch_id_as_of", "gender_id_as_of")
    # Payment 1 is Cash, then for no whole day Coins (3), then Bank notes (4); the return to Cash adds no version.
    assert sorted(map(tuple, got.collect())) == [(1, 1, 0, 1, 0, 0), (2, 1, 1, 1, 1, 1), (3, 1, 1, 1, 1, 1), (4, 1, 4, 1, 1, 1), (5, 2, 2, 1, 2, 1)]
