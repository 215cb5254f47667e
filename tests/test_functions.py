"""Tests for row-level parsing, flags and exact arithmetic. The malformed inputs are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.functions import lines, money, parsing
from tillhouse.ingest.records import field_count


def apply(spark, column_fn, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def check(spark, column_fn, expected):
    assert apply(spark, column_fn, expected) == expected


def test_parse_integer_truncates_fractions_and_returns_null_for_invalid_input(spark):
    valid_cases = {
        "12": 12,
        "12.0": 12,
        "12.7": 12,
        "-12.7": -12,
        " +3 ": 3,
        ".5": 0,
        "5.": 5,
    }
    boundary_cases = {
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0" * 50 + "7": 7,
    }
    invalid_inputs = [
        "2147483648",
        "1e3",
        "n/a",
        "12 pcs",
        "\t1",
        "1\n",
        "",
        ".",
        "-",
        "١٢",
        None,
    ]
    expected = {**valid_cases, **boundary_cases, **dict.fromkeys(invalid_inputs)}
    check(spark, lambda text: parsing.parse_integer(text, "int"), expected)


def test_parse_integer_preserves_ids_beyond_double_precision(spark):
    expected = {"9007199254740993.0": 9007199254740993, "9" * 19: None}
    check(spark, lambda text: parsing.parse_integer(text, "bigint"), expected)


def test_parse_price_rounds_half_up_to_four_decimals(spark):
    valid_cases = {
        "2.5499999999999998": "2.55",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
    }
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    invalid_inputs = ["2,55", "£2.55", "NaN", "1e2", "99999999999999.99995"]
    check(spark, parsing.parse_price, {**expected, **dict.fromkeys(invalid_inputs)})


def test_parse_time_requires_iso_format_and_preserves_times_in_dst_gap(spark):
    dst_gap_inputs = ["2023-03-26 01:30:00", "2023-03-26T01:30", " 2023-03-26 01:30 "]
    invalid_inputs = [
        "2023-02-30 10:00",
        "2023-03-26",
        "2023",
        "3/26/2023 1:30",
        "2023-03-26 01:30Z",
    ]
    expected = {
        **dict.fromkeys(dst_gap_inputs, datetime(2023, 3, 26, 1, 30)),
        **dict.fromkeys(invalid_inputs),
    }
    check(spark, parsing.parse_time, expected)


def test_parse_time_with_extra_format_is_timezone_naive(spark):
    expected = {
        "3/26/2023 1:30": datetime(2023, 3, 26, 1, 30),
        "07/04/2023 00:15": datetime(2023, 7, 4, 0, 15),
        "2023-07-04 00:15": datetime(2023, 7, 4, 0, 15),
        "2/30/2023 9:15": None,
        "26/3/2023 9:15": None,
    }
    check(spark, lambda text: parsing.parse_time(text, "M/d/yyyy H:mm"), expected)


def test_fee_codes_are_recognised_after_cleaning(spark):
    non_product_codes = [None, "", "  ", "post", " M ", "Bank Charges", "DOT", "c2"]
    expected = {
        **dict.fromkeys(non_product_codes, False),
        **dict.fromkeys(["10a", "POST\t", "POSTER"], True),
    }
    check(
        spark,
        lambda code: lines.is_product_code(lines.clean_stock_code(code)),
        expected,
    )


def test_fee_codes_can_be_overridden(spark):
    check(
        spark,
        lambda code: lines.is_product_code(code, ["DEBT"]),
        {"POST": True, "DEBT": False},
    )


def test_field_count_ignores_quoted_commas(spark):
    expected = {
        "a": 1,
        ",,": 3,
        '"a,b",c': 2,
        '"a"",b",c': 2,
        'a,"b,c': 2,
        '4" x,5" y': 2,
    }
    check(spark, field_count, {**expected, '"' + "x," * 20_000 + '",y': 2})


@pytest.mark.parametrize(
    ("part", "whole", "rate", "percent"),
    [
        (57, 800, 0.0713, 7.13),
        (1, 3, 0.3333, 33.33),
        (0, 0, 0.0, 0.0),
        (2**62, 2**62, 1.0, 100.0),
    ],
)
def test_shares_round_half_up(spark, part, whole, rate, percent):
    numerator, denominator = F.lit(part), F.lit(whole)
    shares = [
        money.rounded_share(numerator, denominator, 4),
        money.rounded_share(numerator, denominator, 2, percent=True),
    ]
    assert tuple(spark.range(1).select(*shares).first()) == (rate, percent)


def test_line_amount_is_exact_at_type_limits(spark):
    quantity = -(2**31)
    price = Decimal("99999999999999.9999")
    df = create_df(spark, [(quantity, price)], "quantity int, price decimal(18,4)")
    exact, rounded = df.select(money.line_amount(), money.rounded_line_amount()).first()
    assert exact == Decimal("-214748364799999999785251.6352")
    assert rounded == Decimal("-214748364799999999785251.64")
