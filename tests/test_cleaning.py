"""Tests for text, number, date and JSON cleaning rules. The malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F

from pricelake.functions.dates import iso_date, week_start
from pricelake.functions.documents import DOCUMENT, with_parsed_document
from pricelake.functions.numbers import (
    lenient_price,
    percentage,
    strict_price,
    whole_won,
)
from pricelake.functions.object_keys import extract_key_code, extract_date_key
from pricelake.functions.text import pad_code, strip
from pricelake.gold.statistics import tag_channel, tag_market_category
from pricelake.operators.cleaning import (
    add_calendar,
    assemble_dates,
    split_product_name,
)
from pricelake.schemas import build_schema
from pricelake.sources.parquet import literal_table
from tests.builders import day, values


def make_single_column_df(spark, column_name: str, cases):
    return literal_table(spark, [[case] for case in cases], build_schema(column_name))


def evaluate_cases(spark, column_fn, cases, column_name: str = "code") -> dict:
    return dict(
        values(
            make_single_column_df(spark, column_name, cases).withColumn(
                "result", column_fn(column_name)
            )
        )
    )


@pytest.mark.parametrize("parser", [strict_price, lenient_price])
def test_prices_parse_to_finite_numbers_or_null(spark, parser):
    expected = {"5,500": 5500, "\u30004,500\t": 4500, "4.5e3": 4500, "-.5": -0.5}
    expected |= dict.fromkeys(
        [None, "", "-", "1d", "nan", "inf", "1e999", "4,500원", "0x10", "５"]
    )
    assert evaluate_cases(spark, parser, expected) == expected


def test_only_lenient_parser_accepts_internal_whitespace(spark):
    cases = ["1 000", "1\xa0000"]
    assert evaluate_cases(spark, lenient_price, cases) == dict.fromkeys(cases, 1000)
    assert evaluate_cases(spark, strict_price, cases) == dict.fromkeys(cases)


def test_percentage_tolerates_only_surrounding_spaces(spark):
    expected = {" 1.5 ": 1.5, "1,5": None, "1.5%": None, "1.5\n": None}
    assert evaluate_cases(spark, percentage, expected) == expected


def test_won_rounding_is_half_even_despite_floating_point_error(spark):
    expected = {2.5: 2, 3.5: 4, -0.4: 0, 2.5000000001: 2, None: None}
    assert evaluate_cases(spark, whole_won, expected, "price") == expected


def test_pad_code_does_not_truncate(spark):
    expected = {"1": "01", "": "00", "123": "123", None: None}
    assert evaluate_cases(spark, pad_code, expected) == expected


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(spark):
    expected = {"\xa0 a\u3000b\n": "a\u3000b", "\u200ba": "\u200ba"}
    assert evaluate_cases(spark, strip, expected) == expected


def test_iso_dates_must_be_valid_and_zero_padded(spark):
    expected = {"2024-02-29": day("2024-02-29")}
    expected |= dict.fromkeys(
        ["2025-02-29", "2026-1-5", "2026", "2026-01-05 ", "2026-01-05\n"]
    )
    assert evaluate_cases(spark, iso_date, expected) == expected


def test_week_start_is_consistent_across_year_boundary(spark):
    expected = dict.fromkeys([day("2025-12-29"), day("2026-01-04")], day("2025-12-29"))
    assert evaluate_cases(spark, week_start, expected, "res_dt") == expected


def test_market_dates_are_assembled_from_year_and_month_day(spark):
    date_parts = [
        ("2026", " 1/5 "),
        (None, "12/31"),
        ("2025", "2/30"),
        ("2025", "12-17"),
        ("", "1/5"),
    ]
    dates_df = assemble_dates(
        spark.createDataFrame(date_parts, "yyyy string, regday string")
    )
    assert values(dates_df, "res_dt") == [
        day("2026-01-05"),
        day("2025-12-31"),
        None,
        None,
        None,
    ]


def test_calendar_uses_iso_weeks_and_defaults_for_null_dates(spark):
    dates_df = make_single_column_df(
        spark, "res_dt", [day("2025-12-29"), day("2026-01-04"), None]
    )
    assert values(add_calendar(dates_df).drop("res_dt")) == [
        (1, 0, "월요일", False),
        (1, 6, "일요일", True),
        (None, None, "알수없음", False),
    ]


def test_product_names_split_on_first_slash(spark):
    names_df = split_product_name(
        make_single_column_df(spark, "code", ["a/b/c", "a", " a / b"]), "code"
    )
    assert values(names_df, "item_nm", "kind_nm") == [
        ("a", "b/c"),
        ("a", None),
        (" a ", " b"),
    ]


def test_supermarket_channel_requires_exact_suffix(spark):
    expected = {
        "A-유통": "유통",
        "A-유통점": "전통",
        "유통": "전통",
        "A-유통 ": "전통",
        "": "전통",
    }
    assert (
        dict(values(tag_channel(make_single_column_df(spark, "market_nm", expected))))
        == expected
    )


def test_market_category_is_second_field_of_market_name(spark):
    expected = {
        "A- 조합 ": "조합",
        "a-b-c": "b",
        "a-": "",
        " stall ": " stall ",
        None: None,
    }
    assert (
        dict(
            values(
                tag_market_category(make_single_column_df(spark, "market_nm", expected))
            )
        )
        == expected
    )


def test_entire_document_must_be_valid_json(spark):
    malformed = ["{} x", "{}{}", "{},{}", "{}]", "{'a': 1}", '{"a":', "", None]
    expected = {' {\n"a": 1}\n': True, "{}": True} | dict.fromkeys(malformed, False)
    parsed_df = with_parsed_document(
        make_single_column_df(spark, "body", expected), "body"
    )
    assert dict(parsed_df.select("body", DOCUMENT.is_object()).collect()) == expected


def test_key_parsing_uses_feed_date_format_and_distinguishes_missing_from_empty(spark):
    expected = {
        "raw/feed/dt=2026-01-09/kind=06/data.json": (20260109, None, "06"),
        "raw/feed/dt=20260109/kind=/data.json": (None, 20260109, ""),
        "raw/feed/dt=2026-02-30/subkind=1/data.json": (None, None, None),
    }
    key_parts = F.struct(
        extract_date_key("api-17"),
        extract_date_key("api-10"),
        extract_key_code("kind_cd"),
    )
    assert (
        evaluate_cases(spark, lambda _: key_parts, expected, "object_key") == expected
    )
