"""Tests for the scalar cleaning functions. Card numbers and names are synthetic."""

from decimal import Decimal

import pytest

from tellerhouse.functions.amounts import parse_amount
from tellerhouse.functions.text import (
    truncate_string,
    compact_card_groups,
    digits_only,
    folded,
    full_name,
    strip_card_spaces,
)
from tellerhouse.functions.times import (
    hour_start,
    parse_timestamp,
    second_before,
    timestamp_text,
    to_seconds,
)
from tests.support.frames import at, make_df


def assert_maps(spark, function, cases, data_type="string"):
    cases = {**cases, None: None}
    df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", function("value")).collect()) == cases


def test_truncate_string_counts_code_points_and_maps_empty_to_null(spark):
    cases = {"abcdef": "abc", "": None, " ": " ", "😀😀😀😀": "😀😀😀"}
    assert_maps(spark, lambda text: truncate_string(text, 3), cases)


def test_strip_card_spaces_removes_only_ascii_spaces(spark):
    assert_maps(
        spark,
        strip_card_spaces,
        {" 0000 0001  42": "0000000142", "00\u00a001": "00\u00a001", "  ": ""},
    )


def test_compact_card_groups_requires_space_after_first_group(spark):
    cases = {
        "0000 0001 0000 0042": "0000000100000042",
        "0000000100000042": None,
        " 1234": None,
        "12 34567": "1256",
    }
    assert_maps(spark, compact_card_groups, cases)


def test_normalizes_text_for_comparison(spark):
    assert_maps(spark, folded, {" ЁЛКА ": "ёлка", "\tA": "\ta"})
    assert_maps(spark, digits_only, {"00-12 №3": "00123", "٣": None})


def test_full_name_keeps_separators_for_null_parts(spark):
    names_df = make_df(
        spark,
        "a string, b string, c string",
        [("Ann", "Lee", None), (None, None, None)],
    )
    assert [
        name for (name,) in names_df.select(full_name("a", "b", "c")).collect()
    ] == ["Ann Lee ", "  "]


def test_parse_amount(spark):
    valid = {
        "1046,50": "1046.50",
        "7": "7",
        "0.005": "0.01",
        "-0,005": "-0.01",
        "0" * 50 + "1,004" + "9" * 50: "1",
    }
    invalid = [
        "1.046,50",
        "nan",
        "1e3",
        "+1",
        " 1",
        "1\n",
        "1,",
        ",5",
        "",
        "١",
        "9999999999999999,995",
        "9" * 60,
    ]
    assert_maps(
        spark,
        parse_amount,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_parse_amount_with_zero_scale(spark):
    assert_maps(
        spark,
        lambda text: parse_amount(text, scale=0),
        {"1046,50": Decimal(1047), "-0,5": Decimal(-1)},
    )


def test_parse_timestamp_requires_valid_time_in_exact_format(spark):
    valid = [
        "2024-02-29 23:59:59",
        "2024-03-10 02:30:00",
        "1582-10-10 00:00:00",
        "9999-12-31 00:00:00",
    ]
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2024-1-01 00:00:00",
        "2024-01-01T00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:00.5",
        "2024-01-01",
        "NaT",
    ]
    assert_maps(
        spark,
        parse_timestamp,
        {text: at(text) for text in valid} | dict.fromkeys(invalid),
    )


@pytest.mark.parametrize(
    ("pattern", "text", "expected"),
    [
        ("yyyy-MM-dd", "2024-01-28", "2024-01-28"),
        ("dd.MM.yyyy", "31.12.9999", "9999-12-31"),
        ("yyyy.MM.dd", "1800.01.02", "1800-01-02"),
        ("yyyy-MM-dd HH-mm-ss", "2024-01-28 10-20-30", "2024-01-28 10:20:30"),
    ],
)
def test_parse_timestamp_with_custom_pattern(spark, pattern, text, expected):
    assert_maps(
        spark,
        lambda value: parse_timestamp(value, pattern),
        {text: at(expected), "31x12x9999": None},
    )


def test_timestamps_in_dst_gap_do_not_shift(spark):
    in_dst_gap = at("2024-03-10 02:30:15.9")
    pre_epoch = at("1899-12-31 23:59:59.999999")
    ntz = "timestamp_ntz"
    assert_maps(
        spark,
        to_seconds,
        {in_dst_gap: at("2024-03-10 02:30:15"), pre_epoch: at("1899-12-31 23:59:59")},
        ntz,
    )
    assert_maps(spark, hour_start, {in_dst_gap: at("2024-03-10 02:00")}, ntz)
    assert_maps(
        spark, second_before, {at("2024-03-10 03:00"): at("2024-03-10 02:59:59")}, ntz
    )
    assert_maps(
        spark,
        timestamp_text,
        {in_dst_gap: "2024-03-10 02:30:15", at("9999-12-31"): "9999-12-31 00:00:00"},
        ntz,
    )
