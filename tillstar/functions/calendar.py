"""Calendar and timestamp columns.

The calendar dimension has one row per day and 28 columns derived from the
date. Every column is a built-in Spark expression of the date, so the
calendar is generated with ``spark.range`` and one ``select``; the same
expressions describe any sale date without a join when that is cheaper.
Weeks start on Monday and names are English.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2068, 12, 31)
OPEN_END = dt.date(2999, 1, 1)  # end_ts of a version that is still current

# Quarter names, first to fourth.
QUARTER_NAMES = ["First", "Second", "Third", "Fourth"]

CALENDAR_COLUMNS = [
    "id", "date", "epoch", "day_suffix", "day_name", "day_of_week", "day_of_month",
    "day_of_quarter", "day_of_year", "week_of_month", "week_of_year", "month_actual",
    "month_name", "month_name_short", "quarter_actual", "quarter_name", "year_actual",
    "first_day_of_week", "last_day_of_week", "first_day_of_month", "last_day_of_month",
    "first_day_of_quarter", "last_day_of_quarter", "first_day_of_year", "last_day_of_year",
    "mmyyyy", "mmddyyyy", "weekend",
]

# The calendar attributes that the wide sales view carries (day_suffix .. weekend).
DAY_ATTRIBUTES = CALENDAR_COLUMNS[3:]


def date_key(d: Column) -> Column:
    """Integer ``yyyymmdd`` key of a date or timestamp."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_suffix(d: Column) -> Column:
    """Day of month with its English ordinal suffix: 1st, 2nd, 3rd, 11th, 22nd."""
    day = F.dayofmonth(d)
    suffix = (
        F.when((day % 100).between(11, 13), F.lit("th"))
        .when(day % 10 == 1, F.lit("st"))
        .when(day % 10 == 2, F.lit("nd"))
        .when(day % 10 == 3, F.lit("rd"))
        .otherwise(F.lit("th"))
    )
    return F.concat(day.cast("string"), suffix)


def iso_day_of_week(d: Column) -> Column:
    """Monday is 1, Sunday is 7."""
    return (F.weekday(d) + 1).cast("int")


def week_start(d: Column) -> Column:
    """The Monday of the date's week."""
    return F.trunc(d, "week")


def day_columns(d: Column) -> dict[str, Column]:
    """All calendar attributes of date ``d``, in calendar column order."""
    quarter_start = F.trunc(d, "quarter")
    monday = week_start(d)
    return {
        "id": date_key(d),
        "date": d,
        "epoch": F.unix_date(d).cast("long") * 86400,
        "day_suffix": day_suffix(d),
        "day_name": F.date_format(d, "EEEE"),
        "day_of_week": iso_day_of_week(d),
        "day_of_month": F.dayofmonth(d),
        "day_of_quarter": (F.datediff(d, quarter_start) + 1).cast("int"),
        "day_of_year": F.dayofyear(d),
        "week_of_month": ((F.dayofmonth(d) - 1) / 7).cast("int") + 1,
        "week_of_year": F.weekofyear(d),
        "month_actual": F.month(d),
        "month_name": F.date_format(d, "MMMM"),
        "month_name_short": F.date_format(d, "MMM"),
        "quarter_actual": F.quarter(d),
        "quarter_name": F.element_at(F.array(*[F.lit(q) for q in QUARTER_NAMES]), F.quarter(d)),
        "year_actual": F.year(d),
        "first_day_of_week": monday,
        "last_day_of_week": F.date_add(monday, 6),
        "first_day_of_month": F.trunc(d, "month"),
        "last_day_of_month": F.last_day(d),
        "first_day_of_quarter": quarter_start,
        "last_day_of_quarter": F.last_day(F.add_months(quarter_start, 2)),
        "first_day_of_year": F.trunc(d, "year"),
        "last_day_of_year": F.make_date(F.year(d), F.lit(12), F.lit(31)),
        "mmyyyy": F.date_format(d, "MMyyyy"),
        "mmddyyyy": F.date_format(d, "MMddyyyy"),
        "weekend": F.weekday(d) >= 5,
    }


def build_calendar(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    end: dt.date = CALENDAR_END,
    partitions: int | None = None,
) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, keyed by ``id``."""
    days = (end - start).days + 1
    seq = spark.range(0, days, 1, partitions) if partitions else spark.range(0, days)
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    cols = day_columns(d)
    return seq.select(*[cols[name].alias(name) for name in CALENDAR_COLUMNS])


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def combine_date_time(d: Column, seconds: Column) -> Column:
    """Timestamp without time zone: the date at midnight plus whole seconds."""
    return F.timestamp_add("SECOND", seconds, d.cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a timestamp without time zone, as a long."""
    return F.timestamp_diff(
        "SECOND", _epoch(), ts
    ).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Inverse of :func:`epoch_seconds`."""
    return F.timestamp_add(
        "SECOND", seconds, _epoch()
    )
