"""Silver casts on the documented edge cases."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from layerlake.functions import casts as C


def one(spark, col, value):
    return spark.createDataFrame([(value,)], "v string").select(col(F.col("v")).alias("r")).first()["r"]


def test_int_truncates(spark):
    assert [one(spark, C.cast_int, v) for v in ("3.9", "-3.9", "1e2", " 7 ", "")] == [3, -3, 100, 7, None]


def test_int_overflow_fails(spark):
    with pytest.raises(Exception):
        one(spark, C.cast_int, "3000000000")
    assert one(spark, lambda c: C.cast_int(c, on_error="null"), "3000000000") is None


def test_bigint_through_double(spark):
    assert one(spark, C.cast_bigint, "9007199254740993") == 9007199254740992
    assert one(spark, lambda c: C.cast_bigint(c, exact=True), "9007199254740993") == 9007199254740993


def test_oid_strict(spark):
    assert one(spark, C.cast_oid, "42") == 42
    with pytest.raises(Exception):
        one(spark, C.cast_oid, "3.0")


def test_guid_width(spark):
    assert one(spark, C.cast_guid, "{12345678-1234-1234-1234-123456789ABC}") == "{12345678-1234-1234-1234-123456789AB"
    assert one(spark, C.cast_guid, "abc") == "abc" + " " * 33


@pytest.mark.parametrize(
    "ms,expected",
    [
        ("0", dt.datetime(1969, 12, 31, 19, 0, 0)),
        ("-1500", dt.datetime(1969, 12, 31, 18, 59, 59)),
        ("1709251200999", dt.datetime(2024, 2, 29, 19, 0, 0)),
        ("1710053999000", dt.datetime(2024, 3, 10, 1, 59, 59)),
        ("1710054000000", dt.datetime(2024, 3, 10, 3, 0, 0)),
        ("1730611800000", dt.datetime(2024, 11, 3, 1, 30, 0)),
        ("1730615400000", dt.datetime(2024, 11, 3, 1, 30, 0)),
        ("2147483648000", dt.datetime(2038, 1, 18, 22, 14, 8)),
    ],
)
def test_epoch_ms_eastern(spark, ms, expected):
    assert one(spark, C.cast_epoch_ms, ms) == expected


def test_epoch_ms_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert one(spark, C.cast_epoch_ms, "0") == dt.datetime(1969, 12, 31, 19, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_offset_minutes(spark):
    assert one(spark, C.utc_offset_minutes, "1710054000000") == -240
    assert one(spark, C.utc_offset_minutes, "0") == -300


def test_decimals(spark):
    assert one(spark, C.cast_double, "1.123456785") == Decimal("1.12345679")
    assert one(spark, C.cast_double, "1e-5") == Decimal("0.00001000")
    assert one(spark, C.cast_single, "-1.0000005") == Decimal("-1.000001")
    with pytest.raises(Exception):
        one(spark, C.cast_single, "1000000")


def test_blob(spark):
    assert bytes(one(spark, C.cast_blob, "ab")) == b"ab" + b"\x00" * 28


def test_round_half_away(spark):
    r = spark.createDataFrame([(0.00015,), (-0.00015,)], "v double").select(C.round_measure(F.col("v"), 4).alias("r")).collect()
    assert [x.r for x in r] == [0.0002, -0.0002]


def test_service_url(spark):
    rows = spark.createDataFrame(
        [("https://gis.example.test/arcgis/rest/services/A/FeatureServer/0",), ("https://legacy.example.test",)], "u string"
    ).select(C.split_service_url(F.col("u")).alias("s")).collect()
    assert rows[0].s.base_url == "https://gis.example.test"
    assert rows[0].s.service_path == "arcgis/rest/services/A/FeatureServer/0"
    assert rows[1].s.base_url == "https://legacy.example.test" and rows[1].s.service_path is None


@pytest.mark.parametrize("cast", [C.cast_int, C.cast_bigint, C.cast_epoch_ms, C.cast_double])
def test_only_decimal_spellings_are_numbers(spark, cast):
    for value in ("5d", "0x1p3", "NaN", "Infinity"):
        with pytest.raises(Exception):
            one(spark, cast, value)
        assert one(spark, lambda c: cast(c, on_error="null"), value) is None


def test_empty_text_is_null_for_numbers_only(spark):
    assert one(spark, C.cast_int, "") is None and one(spark, C.cast_epoch_ms, "") is None
    assert one(spark, lambda c: C.cast_text(c, 10), "") == ""
    assert one(spark, C.cast_guid, "") == " " * 36
    assert bytes(one(spark, C.cast_blob, "")) == bytes(30)


def test_offsets_tell_the_repeated_hour_apart(spark):
    half_past_one = dt.datetime(2023, 11, 5, 1, 30)
    for value, offset in (("1699162200000", -240), ("1699165800000", -300)):
        assert one(spark, C.cast_epoch_ms, value) == half_past_one
        assert one(spark, C.utc_offset_minutes, value) == offset
