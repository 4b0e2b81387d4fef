"""Reports over the mart, against reference SQL, and the one-scan dashboard."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from tillstar.plans import reports
from tillstar.plans.reference_sql import REPORT_SQL

from table_rows import duck_rows, rows


@pytest.mark.parametrize("name", sorted(reports.REPORTS))
def test_report_matches_reference_sql(full_wh, duck, name):
    assert rows(reports.REPORTS[name](full_wh.mart())) == duck_rows(duck, REPORT_SQL[name])


def test_dashboard_equals_each_report(full_wh):
    mart = full_wh.mart()
    dash = reports.dashboard(mart)
    measures = {
        "total_gross_income": ["gross_income"], "gross_income_by_week": ["gross_income"],
        "total_items_sold": ["quantity"], "quantity_by_product_line": ["quantity"],
        "gross_income_by_week_product_line": ["gross_income"], "total_by_gender_customer_type": ["total"],
        "total_by_gender_payment": ["total"], "payment_product_line_heatmap": ["total"],
        "activity_by_hour": ["purchases"], "activity_by_day_of_week": ["purchases"],
    }
    groups = {"total_gross_income": [], "total_items_sold": [], **reports.DASHBOARD_GROUPS}
    for name in measures:
        cols = groups[name]
        part = dash.filter(F.col("report") == reports.REPORT_ROWS[name]).select(*cols, *measures[name])
        assert rows(part) == rows(reports.REPORTS[name](mart)), name


def test_breakdowns_add_up(full_wh):
    mart = full_wh.mart()
    total = reports.total_gross_income(mart).first()[0]
    weekly = reports.gross_income_by_week(mart).agg(F.sum("gross_income")).first()[0]
    assert total == weekly
    assert reports.activity_by_hour(mart).agg(F.sum("purchases")).first()[0] == mart.count()


def test_matrix_pivots_payment_by_product_line(full_wh):
    mart = full_wh.mart()
    matrix = reports.payment_product_line_matrix(mart)
    cells = reports.payment_product_line_heatmap(mart).collect()
    lines = {r["product_line"] for r in cells}
    assert set(matrix.columns) == {"payment"} | lines
    by_payment = {r["payment"]: r for r in matrix.collect()}
    for cell in cells:
        assert by_payment[cell["payment"]][cell["product_line"]] == cell["total"]


MART = "id long, year_actual int, quarter_actual int, month_actual int, first_day_of_week date, city string, branch string, " \
    "quantity int, total decimal(18,4), gross_income decimal(18,4), rating decimal(18,1)"


def test_subtotals_and_restated_weeks(spark):
    # Made-up sales; one is a return, and one has an empty city.
    monday, later = dt.date(2024, 1, 1), dt.date(2024, 4, 1)
    sales = [(1, 2024, 1, 1, monday, "Oslo", "A", 2, "21", "1", "8.0"), (2, 2024, 1, 1, monday, "Oslo", "B", -1, "-10.5", "-0.5", "5.0"),
             (3, 2024, 2, 4, later, "", "A", 1, "10.5", "0.5", "7.0")]
    mart = spark.createDataFrame([(*s[:8], *map(decimal.Decimal, s[8:])) for s in sales], MART)
    got = {tuple(r)[:5]: (r["purchases"], r["quantity"], float(r["total"]), r["avg_rating"]) for r in reports.sales_subtotals(mart).collect()}
    # Groups by time are 1, 1, 2 and 2; those by place are 1, 2 and 3, and each month has its own places.
    assert len(got) == (1 + 1 + 2 + 2) + (2 + 2 + 2 + 2) + (3 + 3 + 3 + 3)
    assert got[(None,) * 5] == (3, 2, 21.0, pytest.approx(20 / 3))
    assert got[(2024, 1, 1, "Oslo", None)] == (2, 1, 10.5, 6.5) and got[(2024, None, None, "", "A")] == (1, 1, 10.5, 7.0)
    assert (None, None, None, None, "A") not in got
    arrivals = spark.createDataFrame([(1, "2024-01-03 10:00:00"), (2, "2024-02-07 10:00:00"), (3, "2024-01-05 10:00:00")], "id long, t string")
    weeks = reports.weekly_income_restatement(mart, arrivals.select("id", F.col("t").cast("timestamp_ntz").alias("loaded_at")))
    assert sorted((str(r[0]), str(r[1]), r[2], float(r[3]), float(r[4])) for r in weeks.collect()) == [
        ("2024-01-01", "2024-01-01", 1, 1.0, 1.0), ("2024-01-01", "2024-02-05", 1, -0.5, 0.5), ("2024-04-01", "2024-01-01", 1, 0.5, 0.5)]
