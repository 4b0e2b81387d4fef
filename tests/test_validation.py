"""Validation of delivered rows: order of checks, first-wins uniqueness, quarantine."""

from pyspark.sql import functions as F

from tillstar.plans import validation as v
from tillstar.plans.reference_sql import REJECT_SUMMARY_SQL, VALIDATE_SPLIT_SQL, NOT_NULL_CHECK_SQL

from table_rows import duck_rows, rows

# A receipt made up for the test.
GOOD = {
    "invoice_id": "123-45-6789", "branch": "A", "city": "Lorvale", "customer_type": "Member",
    "gender": "Female", "product_line": "Garden tools", "unit_price": "20.00", "quantity": "7",
    "tax": "7.0", "total": "147.0", "date": "1/5/2019", "time": "13:08", "payment": "Voucher",
    "cogs": "140.00", "gross_margin_percentage": "4.761904762", "gross_income": "7.0", "rating": "9.1",
}


def raw_frame(spark, changes):
    """Raw rows made up for the test: GOOD with the given field changes, in arrival order."""
    data = []
    for seq, change in enumerate(changes, start=1):
        row = {**GOOD, **change}
        data.append((seq, "f.csv", seq, None, *[row[c] for c in v.FIELD_NAMES]))
    schema = "src_seq long, src_file string, src_line int, loaded_at timestamp_ntz, " + ", ".join(
        f"{c} string" for c in v.FIELD_NAMES)
    return spark.createDataFrame(data, schema)


def outcomes(df):
    return {r["src_seq"]: r["sql_state"] for r in df.collect()}


def test_order_of_checks_and_codes(spark):
    raw = raw_frame(spark, [
        {"invoice_id": "100-00-0001"},
        {"invoice_id": "100-00-0002", "city": None, "quantity": "x"},  # parse failure wins over null
        {"invoice_id": "100-00-0003", "city": None},
        {"invoice_id": "100-00-0004", "unit_price": "n/a", "date": "soon"},  # first failing column wins
        {"invoice_id": "100-00-0005", "date": "2/30/2024"},
        {"invoice_id": "100-00-0006", "quantity": "3000000000"},
        {"invoice_id": "100-00-0007", "quantity": "-3"},  # no range checks
        {"invoice_id": "100-00-0001"},  # duplicate of row 1
        {"invoice_id": "100-00-00012"},  # 12 characters: clashes with row 1 once fitted
        {"invoice_id": "100-00-0008", "date": "bad"},
        {"invoice_id": "100-00-0008"},  # the first row of this id failed, so this one is kept
        {"invoice_id": "100-00-0009", "city": ""},  # an empty string is not null
        {"invoice_id": "100-00-0010", "branch": "AB", "time": "25:00"},
    ])
    got = outcomes(v.validate_sales(raw))
    assert got == {
        1: None, 2: "22P02", 3: "23502", 4: "22P02", 5: "22008", 6: "22003", 7: None, 8: "23505",
        9: "23505", 10: "22007", 11: None, 12: None, 13: "22008",
    }


def test_stored_ids_reject_repeats(spark):
    raw = raw_frame(spark, [{"invoice_id": "100-00-0001"}, {"invoice_id": "200-00-0001"}])
    stored = spark.createDataFrame([("100-00-0001",)], "invoice_id string")
    assert outcomes(v.validate_sales(raw, stored)) == {1: "23505", 2: None}


def test_error_log_keeps_raw_id_and_numbers_after_start(spark):
    raw = raw_frame(spark, [{"invoice_id": "100-00-0001"}, {"invoice_id": "100-00-00012"}, {"invoice_id": None}])
    numbered, last = v.number_outcomes(v.validate_sales(raw), {"valid": 7, "error": 40})
    errors = v.error_rows(numbered).orderBy("id").collect()
    assert [(r["id"], r["invoice_id"], r["sql_state"]) for r in errors] == [
        (41, "100-00-00012", "23505"), (42, None, "23502")]
    assert all(r["message"] for r in errors)
    assert "invoice_id" in errors[1]["message"]


def test_valid_rows_keep_labels_but_fit_widths(spark):
    raw = raw_frame(spark, [{"branch": "AB", "city": " Lorvale ", "payment": "card "}])
    valid = v.valid_rows(v.number_outcomes(v.validate_sales(raw))[0]).collect()[0]
    assert (valid["branch"], valid["city"], valid["payment"]) == ("A", " Lorvale ", "card ")
    assert valid["quantity"] == 7 and valid["time"] == 13 * 3600 + 8 * 60


def test_matches_reference_sql(spark, small_dir, duck):
    raw = spark.read.parquet(f"{small_dir}/raw_receipts.parquet")
    validated = v.validate_sales(raw)
    split = validated.select("src_seq", "outcome", "sql_state")
    assert rows(split) == duck_rows(duck, VALIDATE_SPLIT_SQL)
    summary = validated.filter("sql_state is not null").groupBy("sql_state").agg(F.count(F.lit(1)))
    assert rows(summary) == duck_rows(duck, REJECT_SUMMARY_SQL)
    assert rows(v.not_null_check(raw)) == duck_rows(duck, NOT_NULL_CHECK_SQL)
    total = raw.count()
    assert validated.filter("outcome = 'valid'").count() + validated.filter("outcome = 'error'").count() == total


def test_hot_invoice_id_keeps_only_its_earliest_row(spark):
    # Made-up rows: a third of them repeat one invoice id.
    changes = [{"invoice_id": "999-99-9999" if i % 3 == 0 else f"{i:03d}-00-0000"[:11]} for i in range(900)]
    raw = raw_frame(spark, changes).repartition(7)
    got = outcomes(v.validate_sales(raw))
    hot = sorted(seq for seq, c in enumerate(changes, start=1) if c["invoice_id"] == "999-99-9999")
    assert got[hot[0]] is None
    assert all(got[s] == "23505" for s in hot[1:])
    assert sum(1 for s in got.values() if s is None) == 601
