"""Parsing text fields into types, with the SQLSTATE of each failure."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillstar.functions import parsing


def parsed(spark, kind, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    value, state = parsing.parse(kind, F.col("t"))
    return [(r[0], r[1]) for r in df.select(value, state).collect()]


def test_doubles(spark):
    got = parsed(spark, "double", ["67.58", "-3", "1e3", ".5", "n/a", "12.5d", "", "1e999", None, " 1", "NaN"])
    assert got == [
        (67.58, None), (-3.0, None), (1000.0, None), (0.5, None),
        (None, "22P02"), (None, "22P02"), (None, "22P02"), (None, "22003"), (None, None),
        (None, "22P02"), (None, "22P02"),
    ]


def test_integers(spark):
    got = parsed(spark, "int", ["7", "-3", "0", "7.5", "3000000000", "2147483647", "-2147483648", "", None, "99999999999999999999999999999999999999999"])
    assert got == [
        (7, None), (-3, None), (0, None), (None, "22P02"), (None, "22003"), (2147483647, None),
        (-2147483648, None), (None, "22P02"), (None, None), (None, "22003"),
    ]


def test_dates(spark):
    got = parsed(spark, "date", ["5/15/2023", "2024-02-29", "2/30/2024", "13/1/2023", "soon", "", None, "2023-1-5", "5/15/2023\n", "1/1/0000"])
    assert got == [
        (dt.date(2023, 5, 15), None), (dt.date(2024, 2, 29), None), (None, "22008"), (None, "22008"),
        (None, "22007"), (None, "22007"), (None, None), (None, "22007"), (None, "22007"), (None, "22008"),
    ]


def test_times(spark):
    got = parsed(spark, "time", ["9:05", "21:34:59", "25:00", "12:60", "noon", "", None, "00:00", "9:05\n"])
    assert got == [
        (9 * 3600 + 5 * 60, None), (21 * 3600 + 34 * 60 + 59, None), (None, "22008"), (None, "22008"),
        (None, "22007"), (None, "22007"), (None, None), (0, None), (None, "22007"),
    ]


@pytest.mark.parametrize("kind", ["double", "int", "date", "time"])
def test_null_always_passes(spark, kind):
    assert parsed(spark, kind, [None]) == [(None, None)]
