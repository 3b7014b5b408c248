from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, explode, expr, lit

from flockhouse.functions import dates
from flockhouse.functions.measures import percentage
from flockhouse.functions.text import (
    fold_name,
    has_any_word,
    contains_any,
    parse_integer,
)
from flockhouse.operators.tables import seed_table
from tests.support import utc, values


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of `expected` to its value."""

    def assert_mapping(column_fn, expected):
        input_df = spark.range(1).select(
            explode(array(*map(lit, expected))).alias("value")
        )
        assert [
            row[0] for row in input_df.select(column_fn(col("value"))).collect()
        ] == list(expected.values())

    return assert_mapping


def test_parse_integer_accepts_only_digits_sign_and_surrounding_spaces(check):
    valid_cases = {
        "0": 0,
        "1": 1,
        " 1": 1,
        "0 ": 0,
        "01": 1,
        "+7": 7,
        "-2147483648": -(2**31),
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "true",
        "1.0",
        "1\n",
        "\t1",
        "- 1",
        "2147483648",
        "١",
    ]
    check(parse_integer, valid_cases | dict.fromkeys(invalid_inputs))


def test_leading_date_key_requires_valid_date_and_ignores_suffix(check):
    valid_cases = {
        "2024-02-29": 20240229,
        "2024-01-02T01:30:00+08:00": 20240102,
        "0001-01-01 junk": 10101,
    }
    invalid_inputs = [
        None,
        "",
        "TBC",
        "2023-02-29",
        "0000-01-01",
        "2024-1-2",
        "2024",
        " 2024-01-02",
        "2024-01-2 ",
    ]
    check(dates.leading_date_key, valid_cases | dict.fromkeys(invalid_inputs))


def test_local_date_uses_given_timezone_instead_of_session_timezone(check):
    dawn_service = utc("2024-01-06T22:30")
    before_epoch = utc("1969-12-31T23:59:59.5")
    check(
        lambda ts: dates.local_date(ts, "UTC"),
        {dawn_service: date(2024, 1, 6), before_epoch: date(1969, 12, 31)},
    )
    check(
        lambda ts: dates.local_date(ts, "+08:00"),
        {dawn_service: date(2024, 1, 7), None: None},
    )


@pytest.mark.parametrize(
    ("as_of", "age"),
    [(date(2021, 2, 28), 12), (date(2021, 3, 1), 13), (date(2008, 2, 28), -1)],
)
def test_leap_day_birthday_falls_on_march_first_in_non_leap_years(check, as_of, age):
    check(
        lambda birth_date_key: dates.age_in_years(birth_date_key, as_of),
        {20080229: age},
    )


def test_add_months_clamps_to_month_end():
    assert dates.add_months(date(2024, 8, 31), -6) == date(2024, 2, 29)
    assert dates.add_months(date(2026, 3, 15), -3) == date(2025, 12, 15)
    assert dates.add_months(date(2025, 12, 31), 2) == date(2026, 2, 28)


def test_seed_table_accepts_mixed_integer_sizes_and_nulls(spark):
    rows = [(None, 1), ("a", 2**40)]

    assert values(seed_table(spark, rows, "name string, row_count bigint")) == rows


def test_percentage_matches_decimal_half_up_rounding(spark):
    pairs_df = spark.range(200 * 400).select(
        (col("id") % 200 - 50).alias("part"), expr("id div 200").alias("whole")
    )

    for numerator, denominator, result in pairs_df.withColumn(
        "result", percentage("part", "whole")
    ).collect():
        expected = (
            float(
                (Decimal(100 * numerator) / denominator).quantize(
                    Decimal("0.1"), ROUND_HALF_UP
                )
            )
            if denominator
            else None
        )
        assert result == expected, (numerator, denominator)


def test_contains_any_ignores_case_and_word_boundaries_but_not_spaces(check):
    expected = {
        "Commissioning": True,
        "d&d night": True,
        "a en b": True,
        "EN b": False,
        "axb": False,
        None: None,
    }
    check(lambda text: contains_any(text, ["MISSION", "D&D", " EN ", "a.b"]), expected)


def test_has_any_word_uses_ascii_word_boundaries(check):
    expected = {
        "NXG-led": True,
        "校CC园": True,
        "nxg": False,
        "ACCESS": False,
        "CC2": False,
        "_CC": False,
    }
    check(lambda text: has_any_word(text, ["NXG", "CC"]), expected)


def test_fold_name_normalizes_case_accents_and_punctuation_but_keeps_vowel_signs(check):
    check(
        fold_name,
        {" ZOÉ-Ann ": "zoeann", "Zoe\N{COMBINING ACUTE ACCENT} Ann": "zoeann"},
    )
    check(fold_name, {"O'Neil": "oneil", "किरण": "किरण", None: ""})
