"""Tolerant parsing of raw retail text."""

import datetime as dt

from pyspark.sql import functions as F

from reelcart.functions import parsing as P


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_int_text(spark):
    values = ["3", "+4", "-2", "3 ", " 3", "1.0", "two", "-", "", None, "99999999999"]
    assert _one_col(spark, values, P.int_or_null) == [3, 4, -2, None, None, None, None, None, None, None, None]
    spaced = _one_col(spark, values, lambda c: P.int_or_null(c, allow_outer_spaces=True))
    assert spaced[:5] == [3, 4, -2, 3, 3] and spaced[5] is None


def test_decimal_text(spark):
    values = ["11.95", "700", "$11.95", "1,200.00", "n/a", "7,5", ".5", "1.", "1e3", None]
    assert _one_col(spark, values, P.decimal_text_to_double) == [
        11.95, 700.0, None, None, None, None, 0.5, 1.0, None, None,
    ]


def test_strict_time_requires_padding_and_reads_20yy(spark):
    values = ["06/27/19 18:31", "6/27/19 18:31", "12/31/97 23:59", "02/30/19 10:00",
              "01/01/20 24:00", "2019-06-20 15:39", "soon", None]
    got = _one_col(spark, values, P.parse_retail_time)
    assert got == [dt.datetime(2019, 6, 27, 18, 31), None, dt.datetime(2097, 12, 31, 23, 59),
                   None, None, None, None, None]


def test_loose_time_accepts_unpadded_and_pivots_century(spark):
    values = ["3/4/19 5:06", "03/04/19 05:06", "12/31/97 23:59", "1/1/68 0:00", "1/1/69 0:00",
              "2/29/96 1:00", "2/30/19 1:00", "3/4/19 5:6", "003/4/19 5:06", "3/4/2019 5:06", None]
    got = _one_col(spark, values, P.parse_loose_retail_time)
    assert got == [
        dt.datetime(2019, 3, 4, 5, 6), dt.datetime(2019, 3, 4, 5, 6), dt.datetime(1997, 12, 31, 23, 59),
        dt.datetime(2068, 1, 1, 0, 0), dt.datetime(1969, 1, 1, 0, 0), dt.datetime(1996, 2, 29, 1, 0),
        None, None, None, None, None,
    ]


ADDRESSES = [
    "1 Oak St, Albany, NY 12207",
    "1 Oak St, Apt 2, Albany, NY 12207",
    "1 Oak St, Albany, NY 12207-1234",
    "1 Oak St Albany NY 12207",
    "1 Oak St,  Albany,  NY 12207",
    "1 Oak St, San José, CA 90001",
]


def test_address_regex(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "a string")
    city, state = P.address_city_state_regex("a")
    rows = [tuple(r) for r in df.select(city, state).collect()]
    assert rows == [("Albany", "NY"), ("Albany", "NY"), ("", ""), ("", ""), ("", ""), ("San José", "CA")]


def test_address_split(spark):
    df = spark.createDataFrame([(a,) for a in ADDRESSES], "a string")
    city, state = P.address_city_state_split("a")
    rows = [tuple(r) for r in df.select(city, state).collect()]
    assert rows == [("Albany", "NY"), ("Apt 2", "Albany"), ("Albany", "NY"), (None, None),
                    ("Albany", "NY"), ("San José", "CA")]


def test_spanish_month_name(spark):
    df = spark.range(0, 14).select(P.spanish_month_name(F.col("id").cast("int")).alias("m"))
    names = [r.m for r in df.collect()]
    assert names[0] is None and names[13] is None
    assert names[1:13] == P.SPANISH_MONTHS
