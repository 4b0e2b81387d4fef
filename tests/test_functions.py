"""Calendar, timestamp, money and text functions."""

import datetime as dt

from pyspark.sql import functions as F

from tillstar.functions import calendar, money, text


def test_calendar_size_and_keys(spark):
    cal = calendar.build_calendar(spark)
    assert cal.count() == 18263
    assert cal.columns == calendar.CALENDAR_COLUMNS
    first = cal.orderBy("id").first()
    assert first["id"] == 20190101 and first["date"] == dt.date(2019, 1, 1)


def test_calendar_matches_independent_duckdb(spark, duck):
    cal = calendar.build_calendar(spark).toPandas().set_index("id")
    ref = duck.execute("""
        SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS id, dayname(d) AS day_name,
               CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(week(d) AS INTEGER) AS week_of_year,
               CAST(date_trunc('week', d) AS DATE) AS first_day_of_week,
               CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
               CAST(last_day(d) AS DATE) AS last_day_of_month,
               monthname(d) AS month_name, strftime(d, '%m%Y') AS mmyyyy,
               CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
               isodow(d) >= 6 AS weekend
        FROM (SELECT CAST(DATE '2019-01-01' + INTERVAL (i) DAY AS DATE) AS d FROM range(18263) t(i))
    """).fetchdf().set_index("id")
    for col in ref.columns:
        left = cal[col].astype(str).tolist()
        right = ref.loc[cal.index, col].astype(str).tolist()
        assert left == right, col


def test_day_suffix_and_iso_weeks(spark):
    days = [dt.date(2019, 12, 30), dt.date(2021, 1, 3), dt.date(2024, 3, 1), dt.date(2024, 3, 2),
            dt.date(2024, 3, 3), dt.date(2024, 3, 11), dt.date(2024, 3, 12), dt.date(2024, 3, 13),
            dt.date(2024, 3, 22)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = calendar.day_columns(F.col("d"))
    got = df.select(cols["week_of_year"], cols["year_actual"], cols["day_suffix"]).collect()
    assert [tuple(r) for r in got] == [
        (1, 2019, "30th"), (53, 2021, "3rd"), (9, 2024, "1st"), (9, 2024, "2nd"), (9, 2024, "3rd"),
        (11, 2024, "11th"), (11, 2024, "12th"), (11, 2024, "13th"), (12, 2024, "22nd"),
    ]


def test_epoch_after_2038_and_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2040, 1, 1), 0), (dt.date(2023, 5, 15), 13 * 3600 + 17 * 60)], "d date, s int")
    ts = calendar.combine_date_time(F.col("d"), F.col("s"))
    got = df.select(calendar.epoch_seconds(ts).alias("e"), calendar.date_key(ts).alias("k"),
                    (calendar.from_epoch_seconds(calendar.epoch_seconds(ts)) == ts).alias("same")).collect()
    assert got[0]["e"] == 2208988800 and got[0]["k"] == 20400101 and got[0]["same"]
    assert got[1]["k"] == 20230515 and got[1]["same"]


def test_money(spark):
    df = spark.createDataFrame([(20.0, 3), (10.0, 0), (1.5, -2)], "p double, q int")
    m = money.sales_measures(F.col("p"), F.col("q"))
    got = df.select(
        money.to_decimal(m["cogs"], "decimal(18,2)").alias("cogs"),
        money.to_decimal(m["tax"], "decimal(18,4)").alias("tax"),
        money.to_decimal(m["total"], "decimal(18,4)").alias("total"),
        money.to_decimal(m["gross_margine_percentage"], "decimal(18,10)").alias("margin"),
    ).collect()
    assert [str(v) for v in got[0]] == ["60.00", "3.0000", "63.0000", "4.7619047619"]
    assert got[1]["margin"] is None
    assert str(got[2]["total"]) == "-3.1500"


def test_fitting_counts_code_points(spark):
    # A decomposed accented name: 'e' followed by a combining acute accent.
    decomposed = "Lu\u0301maresa"
    df = spark.createDataFrame([("AB", decomposed, ""), (None, None, None)], "b string, c string, e string")
    got = df.select(text.fit_char(F.col("b"), 1), text.fit_varchar(F.col("c"), 3), text.fit_char(F.col("e"), 1)).collect()
    assert tuple(got[0]) == ("A", "Lu\u0301", " ")
    assert tuple(got[1]) == (None, None, None)


def test_fold_label(spark):
    df = spark.createDataFrame([("Card ",), ("card",), ("CARD",), ("Lu\u0301maresa",), ("L\u00famaresa",), ("",)], "l string")
    got = [r[0] for r in df.select(text.fold_label(F.col("l"))).collect()]
    assert got == ["card", "card", "card", "l\u00famaresa", "l\u00famaresa", ""]
