"""Scalar functions on boundary values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from tidemart.functions import numeric, text, time


def one(spark, col, rows, schema):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(col).collect()]


def test_business_day_starts_at_four(spark):
    rows = [(dt.datetime(2024, 3, 2, 3, 59, 59),), (dt.datetime(2024, 3, 2, 4, 0, 0),)]
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType())])
    assert one(spark, time.business_date("ts"), rows, schema) == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_epoch_ms_to_local(spark):
    rows = [(0,), (None,), (1704067200000,)]
    schema = T.StructType([T.StructField("ms", T.LongType())])
    assert one(spark, time.epoch_ms_to_local("ms"), rows, schema) == [None, None, dt.datetime(2024, 1, 1, 8, 0)]


def test_epoch_text_that_is_not_a_number_gives_null(spark):
    schema = T.StructType([T.StructField("ms", T.StringType())])
    assert one(spark, time.epoch_ms_to_local("ms"), [("x",)], schema) == [None]


def test_epoch_conversion_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        schema = T.StructType([T.StructField("ms", T.LongType())])
        assert one(spark, time.epoch_ms_to_local("ms"), [(1704067200000,)], schema) == [dt.datetime(2024, 1, 1, 8)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_spreadsheet_serial(spark):
    schema = T.StructType([T.StructField("s", T.StringType())])
    got = one(spark, time.serial_to_timestamp("s"), [("45292.5",), ("",), ("abc",)], schema)
    assert got == [dt.datetime(2024, 1, 1, 12, 0), None, None]
    assert one(spark, time.serial_to_date("s"), [("45298",)], schema) == [dt.date(2024, 1, 7)]


def test_path_levels_repeat_the_last_level(spark):
    schema = T.StructType([T.StructField("p", T.StringType())])
    rows = [("a>b",), ("a>b>c>d",), ("",), (None,)]
    assert one(spark, text.path_level("p", 3), rows, schema) == ["b", "c", "", None]
    assert one(spark, text.path_level("p", 1), rows, schema) == ["a", "a", "", None]
    assert one(spark, text.path_level("p", -1), rows, schema) == ["b", "d", "", None]


def test_format_amount(spark):
    schema = T.StructType([T.StructField("x", T.DecimalType(20, 5))])
    rows = [(Decimal("9999.9"),), (Decimal("10000"),), (None,), (Decimal("123456.78"),), (Decimal("0.05"),)]
    assert one(spark, numeric.format_amount("x"), rows, schema) == ["9999.9元", "1.0万", None, "12.3万", "0.1元"]


def test_format_percent(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType())])
    assert one(spark, numeric.format_percent("x"), [(0.125,), (None,), (1.0,)], schema) == ["12.50%", "-", "100.00%"]


def test_roi_score(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType())])
    rows = [(5.99,), (6.0,), (8.0,), (10.0,), (11.0,)]
    assert one(spark, numeric.roi_score("x"), rows, schema) == [0.0, 0.8, 1.0, 1.1, 1.2]


def test_share_score(spark):
    schema = T.StructType([T.StructField("x", T.DoubleType())])
    rows = [(0.1,), (0.25,), (0.3,), (0.45,), (0.6,), (0.61,)]
    assert one(spark, numeric.share_score("x"), rows, schema) == [1.5, 1.125, 1.0, 0.75, 0.0, 0.0]


def test_safe_ratio_and_later_of(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])
    rows = [(1, 0), (1, 4), (None, 2), (3, None)]
    assert one(spark, numeric.safe_ratio("a", "b"), rows, schema) == [None, 0.25, None, None]
    assert one(spark, numeric.later_of("a", "b"), rows, schema) == [1, 4, 2, None]


def test_scale_units_is_exact(spark):
    schema = T.StructType([T.StructField("x", T.LongType())])
    got = one(spark, numeric.scale_units("x", 100000), [(123456789,)], schema)
    assert got == [Decimal("1234.56789")]


def test_join_array_and_json_list(spark):
    schema = T.StructType([T.StructField("a", T.ArrayType(T.StringType())), T.StructField("j", T.StringType())])
    rows = [(["x", "y"], "[]"), ([], "[1]"), (None, None)]
    assert one(spark, text.join_array("a", ">"), rows, schema) == ["x>y", "", ""]
    assert one(spark, text.json_list_nonempty("j"), rows, schema) == [False, True, False]
