"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crimescope.functions import (
    celsius_text,
    clock_bucket,
    extract_numbers,
    parse_date,
    parse_point,
    round_coordinate,
    time_bucket,
    to_local_time,
    weather_category,
    weather_icon,
)


def one_column(spark, values, type_name):
    return spark.createDataFrame([(v,) for v in values], f"v {type_name}")


def test_time_bucket_boundaries(spark):
    values = [0, 575, 599, 600, 729, 730, 899, 900, 1199, 1200, 1629, 1630, 1899, 1900, 2359, 2360, 2400, -1, None, 1275]
    got = [r[0] for r in one_column(spark, values, "int").select(time_bucket("v")).collect()]
    assert got == ["before dawn", "before dawn", "before dawn", "early morning", "early morning", "morning rush",
                   "morning rush", "late morning", "late morning", "afternoon", "afternoon", "evening rush",
                   "evening rush", "night", "night", None, None, None, None, "afternoon"]


def test_clock_bucket_default_and_legacy(spark):
    df = spark.createDataFrame([(0, 15), (7, 30), (16, 30), (24, 0), (23, 59), (25, 0)], "h int, m int")
    rows = df.select(clock_bucket("h", "m").alias("a"), clock_bucket("h", "m", legacy=True).alias("b")).collect()
    assert [r.a for r in rows] == ["before dawn", "morning rush", "evening rush", "night", "night", None]
    assert [r.b for r in rows] == [None, "early morning", "afternoon", "night", "night", None]


def test_weather_category_and_icon(spark):
    codes = [200, 450, 600, 741, 800, 801, None, 951, 100, 350]
    rows = one_column(spark, codes, "int").select(weather_category("v").alias("c"), weather_icon("v").alias("i")).collect()
    assert [r.c for r in rows] == ["Rain", None, "Rain", "Mist", "Clear", "Clouds", "Clear", "Clouds", None, "Rain"]
    assert [r.i for r in rows] == ["11d", "10d", "10d", "50d", "01d", "02d", None, "02d", None, "10d"]


def test_celsius_text_rounds_half_even_without_grouping(spark):
    kelvin = [289.55, 273.15, 1500.0, 260.0, None]
    got = [r[0] for r in one_column(spark, kelvin, "double").select(celsius_text("v")).collect()]
    assert got == [f"{k - 273.15:.1f}" if k is not None else None for k in kelvin]


def test_parse_point_accepts_only_two_decimals(spark):
    texts = ["(34.0522, -118.2437)", "34.0522, -118.2437", "(0, 0)", "(0.0, 0.0)", None, "N/A",
             "(34.05 -118.24)", "(34.123456, -118.5)", "(1e3, 2)", "(34.1, -118.2, 5)", " ( 34.1 ,  -118.2 ) "]
    rows = one_column(spark, texts, "string").select(parse_point("v").alias("p")).collect()
    got = [None if r.p is None else (r.p.lat, r.p.lon) for r in rows]
    assert got == [(34.0522, -118.2437), (34.0522, -118.2437), None, (0.0, 0.0), None, None, None,
                   (34.123456, -118.5), None, None, (34.1, -118.2)]


def test_parse_date_forms(spark):
    texts = ["07/04/2020", "7/4/2020", " 07/04/2020 ", "2020-07-04", "02/30/2020", "13/45/2019", "",
             None, "07/04/2020 12:00:00 AM", "2020-7-4"]
    got = [r[0] for r in one_column(spark, texts, "string").select(parse_date("v")).collect()]
    d = dt.date(2020, 7, 4)
    assert got == [d, d, d, d, None, None, None, None, None, None]


def test_local_time_follows_daylight_saving(spark):
    texts = ["2024-01-01 07:59:59 +0000 UTC", "2024-01-01 08:00:00 +0000 UTC", "2024-03-10 10:00:00 +0000 UTC",
             "2024-11-03 08:30:00 +0000 UTC", "2024-11-03 09:30:00 +0000 UTC", "garbage"]
    got = [r[0] for r in one_column(spark, texts, "string").select(to_local_time("v")).collect()]
    assert got == [dt.datetime(2023, 12, 31, 23, 59, 59), dt.datetime(2024, 1, 1, 0, 0),
                   dt.datetime(2024, 3, 10, 3, 0), dt.datetime(2024, 11, 3, 1, 30),
                   dt.datetime(2024, 11, 3, 1, 30), None]


def test_local_time_ignores_session_zone(spark):
    df = one_column(spark, ["2024-06-01 12:00:00 +0000 UTC"], "string")
    before = df.select(to_local_time("v")).first()[0]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(to_local_time("v")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after == dt.datetime(2024, 6, 1, 5, 0)


def test_extract_numbers(spark):
    texts = ["(34.05, -118.2)", "(0, 0)", "N/A", None, "-.5 and +3.25, 7"]
    got = [r[0] for r in one_column(spark, texts, "string").select(extract_numbers("v")).collect()]
    assert got == [["34.05", "-118.2"], ["0", "0"], [], None, ["-.5", "+3.25", "7"]]


@pytest.mark.parametrize("value,expected", [(34.123456, 34.1235), (34.12345, 34.1234), (34.12355, 34.1236),
                                            (-118.24375, -118.2438), (1.0, 1.0)])
def test_round_coordinate_half_even_on_decimal_text(spark, value, expected):
    assert one_column(spark, [value], "double").select(round_coordinate("v")).first()[0] == expected


def test_date_and_hhmm(spark):
    from crimescope.functions import date_and_hhmm
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 7, 5),), (None,)], "t timestamp_ntz")
    got = [r[0] for r in df.select(date_and_hhmm("t")).collect()]
    assert got[0].date == dt.date(2024, 1, 2) and got[0].hhmm == "0705"
    assert got[1].date is None and got[1].hhmm is None


def test_dedupe_by_key_keeps_the_first_row_by_order(spark):
    from crimescope.operators.aggregates import dedupe_by_key
    df = spark.createDataFrame([(1, 3, "c"), (1, 2, "b"), (2, 5, None), (2, 5, "a"), (None, 1, "z")],
                               "k int, seq int, v string")
    got = sorted(tuple(r) for r in dedupe_by_key(df, "k", [F.col("seq"), F.col("v").isNull(), F.col("v")]).collect()
                 if r.k is not None)
    assert got == [(1, 2, "b"), (2, 5, "a")]


def test_first_by_key_matches_the_one_pass_first_row(spark):
    from crimescope.operators.aggregates import first_by_key, first_by_order
    # Made-up code lines: repeated smallest ids with differing labels, NULL labels, a NULL key.
    rows = [(1, 10, "b"), (1, 10, "a"), (1, 11, "0"), (2, 7, None), (2, 7, "x"), (2, 9, "a"),
            (3, 4, None), (None, 1, "z"), (4, 5, "same"), (4, 5, "same")]
    df = spark.createDataFrame(rows, "code int, report_id bigint, label string")
    tie = [F.col("label").isNull(), F.col("label")]
    got = sorted(tuple(r) for r in first_by_key(df, "code", "report_id", "label", tie).collect())
    want = sorted(tuple(r) for r in first_by_order(df.filter(F.col("code").isNotNull()), "code", "label",
                                                   [F.col("report_id"), *tie]).collect())
    assert got == want == [(1, "a"), (2, "x"), (3, None), (4, "same")]
