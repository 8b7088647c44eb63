"""Tests for splitting, decoding and casting raw lines. The malformed lines are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from eventlens.functions.text import decode_utf8, words
from eventlens.functions.times import epoch_seconds, utc_date, utc_hour, format_utc
from eventlens.sources import ACCESS_LOG, BEHAVIOR, SENSOR, from_rows, schemas
from tests.support import assert_same_rows

INF = float("inf")


def make_lines_df(spark, lines):
    return from_rows(spark, [(line,) for line in lines], schemas.NUMBERED_LINES)


def parse_outcomes(spark, line_format, lines):
    """Map each line to its parsed fields, or to the rejection reason if it is malformed."""
    rows = line_format.check(make_lines_df(spark, lines)).collect()
    return {
        row.line: row.reason or tuple(row[name] for name in line_format.names)
        for row in rows
    }


def test_parses_behavior_lines(spark):
    expected = {
        "1,100,7,pv,1511658000": (1, 100, 7, "pv", 1511658000),
        "\t+3, -0200 ,7\x00,\x1f pv\t,0\r,extra,": (3, -200, 7, "pv", 0),
        '1,2,3,"PV"\u00a0,4102444799': (1, 2, 3, '"PV"\u00a0', 4102444799),
        "-9223372036854775808,2,2147483647,,-0": (-(2**63), 2, 2**31 - 1, "", 0),
        f"{'0' * 30}1,2,3,pv,5": (1, 2, 3, "pv", 5),
        "": "too_few_fields",
        ",,,,,": "too_few_fields",
        "1,100,7,pv,": "too_few_fields",
        "1,100,7,pv, ": "bad_time",
        "1,100,7,pv,,x": "bad_time",
        "x,100,7,pv,-1": "bad_time",
        "1,100,7,pv,4102444800": "bad_time",
        "1,100,7,pv,5.0": "bad_time",
        "9223372036854775808,100,7,pv,5": "bad_number",
        "1,100,2147483648,pv,5": "bad_number",
        "1,1e3,7,pv,5": "bad_number",
        "1,1.,7,pv,5": "bad_number",
        "1,+,7,pv,5": "bad_number",
        "1,1 0,7,pv,5": "bad_number",
        "1,\u0663,7,pv,5": "bad_number",
        "1,\u00a0100,7,pv,5": "bad_number",
        "1,100\x7f,7,pv,5": "bad_number",
        "1,100\x85,7,pv,5": "bad_number",
    }
    assert parse_outcomes(spark, BEHAVIOR, expected) == expected


def test_parses_access_log_lines(spark):
    expected = {
        "a - u 17/05/2015:10:05:03 +0800 GET /a?x=1 200": (
            "a",
            "u",
            1431857103,
            "GET",
            "/a?x=1",
        ),
        "   01/01/1970:00:00:00    x": ("", "", 0, "", ""),
        "a - - 31/12/2099:23:59:59 - get /\t  ": ("a", "-", 4102444799, "get", "/\t"),
        "a - - 29/02/2024:00:00:00 - GET /": ("a", "-", 1709164800, "GET", "/"),
        "a - - 17/05/2015:10:05:03 +0000 GET  ": "too_few_fields",
        "        ": "too_few_fields",
    }
    bad_times = [
        "29/02/2023:00:00:00",
        "32/01/2024:00:00:00",
        "00/01/2024:00:00:00",
        "7/5/2015:10:05:03",
        "17/May/2015:10:05:03",
        "17/05/2015:24:00:00",
        "17/05/2015:23:59:60",
        "31/12/1969:23:59:59",
        "01/01/2100:00:00:00",
        "17/05/2015:10:05:03\n",
        "1\u0663/05/2015:10:05:03",
    ]
    expected |= {f"a - - {time} - GET /": "bad_time" for time in bad_times}
    assert parse_outcomes(spark, ACCESS_LOG, expected) == expected


def test_parses_sensor_lines(spark):
    values = {"35.8": 35.8, "+.5": 0.5, "5.": 5.0, "-1E+2\t": -100.0}
    values |= {"-Infinity": -INF, "1e999": INF}
    bad_values = ["nan", "+Infinity", "inf", "1.5d", "0x1p3", ".", "1e", " "]
    expected = {
        **{f" S1 , 100, {text}": ("S1", 100, value) for text, value in values.items()},
        **{f"s1,100,{text}": "bad_number" for text in bad_values},
        ",100,1,extra": ("", 100, 1.0),
        "s1,100,,,": "too_few_fields",
        "s1,1709240400000,hot": "bad_time",
    }
    assert parse_outcomes(spark, SENSOR, expected) == expected


def test_parsing_is_strict_by_default(spark):
    lines = make_lines_df(spark, ["1,100,7,pv,5", "x,100,7,buy,5"])
    assert BEHAVIOR.parse(lines, strict=False).count() == 1
    with pytest.raises(PySparkException, match=r"behavior_lines \(bad_number\): x,100"):
        BEHAVIOR.parse(lines).filter("behavior = 'pv' AND user_id IS NOT NULL").count()


def test_words_drops_only_trailing_empty_tokens(spark):
    expected = {
        "a b a": ["a", "b", "a"],
        "A a a,": ["A", "a", "a,"],
        " a  b  ": ["", "a", "", "b"],
        "a\tb\u00a0c \n": ["a\tb\u00a0c", "\n"],
        "": [""],
        "  ": [],
    }
    tokenized = make_lines_df(spark, expected).select("line", words(F.col("line")))
    assert dict(tokenized.collect()) == expected


def test_decode_utf8_replaces_invalid_bytes_per_unicode_standard(spark):
    boundary_bytes = b"\x41\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5"
    values = [
        bytes(octets)
        for length in range(5)
        for octets in product(boundary_bytes, repeat=length)
    ]
    df = spark.createDataFrame([(value,) for value in values], "value BINARY")
    decoded = df.select("value", decode_utf8(F.col("value")))
    assert_same_rows(
        decoded, [(value, value.decode(errors="replace")) for value in values]
    )


def test_time_functions_use_utc_and_round_down(spark):
    timestamps = spark.sql(
        "SELECT TIMESTAMP_NTZ '1969-12-31 23:59:59.999999' AS naive, timestamp_micros(-1) AS zoned"
    )
    for column in timestamps.columns:
        epoch_s = epoch_seconds(timestamps, column)
        converted = timestamps.select(
            epoch_s, format_utc(epoch_s), utc_date(epoch_s), utc_hour(epoch_s)
        )
        assert tuple(map(str, converted.first())) == (
            "-1",
            "1969-12-31 23:59:59",
            "1969-12-31",
            "23",
        )
