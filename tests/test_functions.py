"""Boundary value tests for column expressions. All names, numbers and addresses are synthetic."""

from __future__ import annotations

import math
import sys
import unicodedata
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from martsmith.functions import labels, numbers, rules, text, times
from tests.comparison import utc, collect_values


@pytest.fixture
def x(spark):
    return col("x")


def assert_maps(frame, data_type: str, expression, expected: dict) -> None:
    assert (
        dict(
            zip(
                expected, collect_values(frame(f"x {data_type}", *expected), expression)
            )
        )
        == expected
    )


def test_space_separators_match_unicode_zs_category():
    separators = {
        chr(code)
        for code in range(sys.maxunicode)
        if unicodedata.category(chr(code)) == "Zs"
    }
    assert set(text.SPACE_SEPARATORS) == separators


def test_trimming_preserves_tabs_and_inner_spaces(frame, x):
    assert_maps(
        frame,
        "string",
        text.trim_spaces(x),
        {"　 a b ": "a b", "\ta\n": "\ta\n", None: None},
    )
    assert_maps(
        frame,
        "string",
        text.is_blank(x),
        {None: True, "": True, " 　": True, "\t": False},
    )


def test_integers_are_parsed_strictly(frame, x):
    invalid = ["", " 1", "1\n", "+1", "1.0", "1e3", "１", "-", "1234567890", None]
    expected = {"007": 7, "-0": 0, "-999999999": -999_999_999} | dict.fromkeys(invalid)
    assert_maps(frame, "string", text.parse_integer(x), expected)


def test_timestamps_are_parsed_strictly_and_default_to_utc(frame, x):
    valid = {
        "2020-02-29T23:59:59": utc("2020-02-29T23:59:59"),
        "2019-01-01T00:00:00.000001Z": utc("2019-01-01T00:00:00.000001"),
        "2019-01-01T00:00:00.25+09:00": utc("2018-12-31T15:00:00.25"),
    }
    invalid = [
        "2019-02-29T00:00:00",
        "2019-01-01T24:00:00",
        "2019-01-01 00:00:00",
        "2019-01-01",
        "now",
        None,
    ]
    assert_maps(
        frame, "string", text.parse_iso_timestamp(x), valid | dict.fromkeys(invalid)
    )


def test_timestamps_are_truncated_in_utc_including_before_epoch(frame, x):
    year_end = utc("2024-12-31T23:59:59.999999")
    pre_epoch = utc("1969-12-31T23:30:00.5")
    assert_maps(
        frame,
        "timestamp",
        times.utc_date(x),
        {year_end: date(2024, 12, 31), pre_epoch: date(1969, 12, 31)},
    )
    assert_maps(frame, "timestamp", times.utc_hour(x), {year_end: 23, pre_epoch: 23})
    floored = {year_end: utc("2024-12-31T23:00"), pre_epoch: utc("1969-12-31T23:00")}
    assert_maps(frame, "timestamp", times.floor_time(x, times.HOUR), floored)
    assert_maps(
        frame, "date", times.utc_midnight(x), {date(2024, 3, 1): utc("2024-03-01")}
    )


def test_full_years_between_truncates_toward_zero(frame, x):
    expected = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2026, 2, 27): 0,
        date(2026, 2, 28): -1,
        None: None,
    }
    assert_maps(frame, "date", times.full_years_between(x, date(2025, 2, 28)), expected)


def test_ratios_round_half_away_from_zero_without_double_rounding(frame):
    df = frame("a bigint, b bigint", (1, 8), (-1, 8), (10**12 - 1, 8 * 10**12), (1, 0))
    quotients = collect_values(df, numbers.rounded_ratio(col("a"), col("b")))
    assert quotients == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.12"), None]


def test_cents_to_units_preserves_precision(frame, x):
    assert_maps(
        frame,
        "bigint",
        numbers.cents_to_units(x),
        {-1: Decimal("-0.01"), 999_999_999: Decimal("9999999.99")},
    )


def test_stddev_of_constant_column_is_zero_across_partitions(spark, x):
    constant_df = spark.range(1000, numPartitions=7).select(
        (col("id") * 0 + 0.1).alias("x")
    )
    assert collect_values(constant_df, numbers.sample_stddev(x)) == [0.0]
    assert collect_values(constant_df.limit(1), numbers.sample_stddev(x)) == [None]


def test_score_at_threshold_does_not_exceed_it(frame, x):
    expected = {3.0: False, math.nextafter(3, 4): False, -3.0001: True, None: False}
    assert_maps(frame, "double", numbers.exceeds_threshold(x, 3), expected)


def test_bucket_boundaries_and_matching_labels(frame, x):
    assert_maps(
        frame, "int", labels.bucket_below(x, {"a": 5}, "z"), {4: "a", 5: "z", None: "z"}
    )
    assert_maps(frame, "int", labels.bucket_at_most(x, {"a": 5}, "z"), {5: "a", 6: "z"})
    assert_maps(
        frame,
        "int",
        labels.bucket_at_least(x, {"a": 5, "b": 1}, "z"),
        {5: "a", 4: "b", 0: "z"},
    )
    assert_maps(
        frame,
        "int",
        labels.all_matching_labels({"big": x > 5, "odd": x % 2 == 1}),
        {7: ["big", "odd"], None: []},
    )


def test_nan_and_infinite_amounts_are_invalid_regardless_of_bounds(frame, x):
    expected = {1e300: False, math.nan: True, math.inf: True, -math.inf: True}
    assert_maps(frame, "double", rules.invalid_amount(x, -math.inf, math.inf), expected)


def test_percentage_validation_supports_percent_and_fraction_scales(frame, x):
    assert_maps(
        frame, "double", rules.invalid_percentage(x), {100.0: False, 100.1: True}
    )
    assert_maps(
        frame,
        "double",
        rules.invalid_percentage(x, as_fraction=True),
        {1.0: False, 1.1: True},
    )


def test_contact_rules(frame, x):
    phones = {
        "090-1234-5678": False,
        "090-1234-5678\n": True,
        "": True,
        "９0-1234-5678": True,
        None: None,
    }
    assert_maps(frame, "string", rules.malformed_phone(x), phones)
    emails = {
        "a@Bad.test": True,
        "a@bad.test@c": True,
        "a@b@bad.test": False,
        "bad.test": False,
    }
    assert_maps(frame, "string", rules.denied_email_domain(x, ["BAD.test"]), emails)
    assert_maps(
        frame,
        "string",
        rules.invalid_length(x, 2, 3),
        {" a ": True, "😀😀😀": False, "abcd": True},
    )
