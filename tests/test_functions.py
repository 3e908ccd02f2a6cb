"""Tests that column expressions return the expected value or null for typical and edge-case input.

The corrupted strings are synthetic test data.
"""

from datetime import UTC, date, datetime
from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from tallyflow.functions import names, numbers, text, times
from tests.builders import make_df
from tests.compare import collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_cases(function, cases: dict, data_type: str = "string") -> None:
        input_df = make_df(spark, {"value": data_type}, [(value,) for value in cases])
        results = [
            result
            for (result,) in collect_rows(input_df.select(function(F.col("value"))))
        ]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def generate_random_texts(fragments: list[str]) -> list[str]:
    rng = Random(3)
    return ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(2_000)]


def test_parse_integer_accepts_only_ascii_integers_in_range(check):
    invalid_cases = dict.fromkeys(
        ["2147483648", " 1", "1\n", "1.0", "1e3", "٤", "", "-", None]
    )
    check(
        lambda value: numbers.parse_integer(value, "int"),
        {"+7": 7, "-007": -7, **invalid_cases},
    )


def test_parse_double_accepts_only_finite_decimals(check):
    invalid_cases = dict.fromkeys(["NaN", "inf", "1e999", "12d", "0x1p3", ".", " 1"])
    check(
        numbers.parse_double, {"5.": 5.0, "-.5": -0.5, "1E3": 1000.0, **invalid_cases}
    )


def test_finite_returns_null_for_nan_and_infinity(check):
    check(numbers.finite, {-1.5: -1.5, nan: None, inf: None, -inf: None}, "double")


def test_floor_division_is_exact_for_negative_and_large_numbers(check):
    cases = {value: value // 10 for value in (-11, -10, -1, 0, 9, 2**63 - 1)}
    check(lambda value: numbers.floor_div(value, 10), cases, "bigint")


def test_drop_ratio_is_zero_unless_high_value_is_positive(check):
    check(
        lambda high: numbers.drop_ratio(high, F.lit(20)),
        {80: 0.75, 0: 0, -1: 0},
        "float",
    )


def test_label_by_threshold_uses_inclusive_lower_bounds(check):
    check(
        lambda value: numbers.label_by_threshold(
            value, "green", [(80, "red"), (50, "amber")]
        ),
        {49.9: "green", 50: "amber", 79.9: "amber", 80: "red", None: None},
        "double",
    )


def test_parse_time_requires_valid_timestamp_in_exact_format(check):
    out_of_range = ["2023-02-29 00:00:00", "2024-03-10 24:00:00", "0000-01-01 00:00:00"]
    malformed = [
        "2024-3-10 02:30:00",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30:00 ",
        "2024-03-10",
    ]
    dst_gap_case = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    check(times.parse_time, dst_gap_case | dict.fromkeys(out_of_range + malformed))


def test_parse_date_requires_given_separator(check):
    cases = {"2024/02/29": date(2024, 2, 29), "2024-02-29": None, "2023/02/29": None}
    check(lambda value: times.parse_date(value, "/"), cases)


def test_epoch_seconds_are_formatted_in_utc(check):
    cases = {-1: "1969-12-31 23:59:59", 1_710_037_800: "2024-03-10 02:30:00"}
    check(times.utc_text, cases | {2**32: "2106-02-07 06:28:16"}, "bigint")


def test_timestamps_round_to_epoch_aligned_intervals(check):
    epoch = datetime(1970, 1, 1)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    floor_cases = {epoch: epoch, before_epoch: datetime(1969, 12, 31, 23, 59, 45)}
    check(lambda ts: times.floor_time(ts, 15), floor_cases, "timestamp")
    check(
        lambda ts: times.ceil_time(ts, 15),
        {epoch: epoch, before_epoch: epoch},
        "timestamp",
    )
    check(times.utc_date, {ts: ts.date() for ts in floor_cases}, "timestamp")


def test_naive_datetimes_are_treated_as_utc():
    assert times.epoch_seconds(datetime(1970, 1, 2)) == times.DAY
    assert times.from_epoch(times.DAY) == datetime(1970, 1, 2, tzinfo=UTC)


def test_strip_removes_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip, {"\n\u00a0 a \t b\u3000\r": "a \t b", "\u200ba": "\u200ba", " ": ""}
    )


def test_links_match_at_any_position_and_end_at_whitespace(check):
    cases = {"seehttp://a\u00a0b": "see\u00a0b", "www.a http WWW.b": " http WWW.b"}
    check(text.remove_links, cases)
    check(text.count_links, dict.fromkeys(cases, 1))


def test_tokens_are_lowercase_without_numbers_or_possessives(check):
    cases = {
        "''Bat's 42 42's 4_2 ÉTÉ—x's's www.a don't": [
            "bat",
            "4_2",
            "été",
            "x's",
            "don't",
        ],
        "' ٤٢": [],
    }
    check(text.tokens, cases)


def test_singular_preserves_double_s_suffix(check):
    check(text.singular, {"bats": "bat", "boss": "boss", "bat": "bat"})


def test_column_names_support_duplicates_and_special_characters(spark):
    assert names.deduplicate_names(["a", "A", "a_2", "b"]) == ["a", "A_2", "a_2_2", "b"]
    assert collect_rows(spark.range(1).toDF("a.`b").select(names.column("a.`b"))) == [
        (0,)
    ]
