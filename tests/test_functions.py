"""Tests for the column functions, using explicit cases and property-based comparisons with Python. Malformed inputs are synthetic."""

import datetime
import math
import re
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from buyerlens.functions import formatting
from buyerlens.functions.parsing import parse_date, parse_money, parse_number
from buyerlens.functions.text import (
    NULL_TOKENS,
    nullify_tokens,
    equals_ignore_case,
    title_case,
    upper_case,
)
from buyerlens.functions.vectors import Block, squared_distances
from buyerlens.support.bounded import create_local_dataframe
from tests import brute_force

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def text_batches(alphabet: str):
    return st.lists(st.text(alphabet, max_size=9), min_size=80, max_size=80)


def evaluate_column_function(spark, function, values, value_type="string") -> list:
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {value_type}"
    )
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_function_cases(spark, function, cases: dict, value_type="string") -> None:
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, value_type)))
        == cases
    )


def test_nullify_tokens_requires_exact_match(spark):
    unchanged = {text: text for text in (" NA", "na", "none", " ", "NAN", "0", None)}
    assert_function_cases(
        spark, lambda _: nullify_tokens("value"), dict.fromkeys(NULL_TOKENS) | unchanged
    )


def test_title_case_starts_a_word_after_any_non_letter(spark):
    cases = {
        "ile-de-FRANCE": "Ile-De-France",
        "\t USA\xa0\n": "Usa",
        "pellam's reach": "Pellam'S Reach",
        "a_ b__c _": "A_ B__C _",
        "district 9b": "District 9B",
        "north  orrin": "North  Orrin",
        "верхний ТОЛЬСК": "Верхний Тольск",
        "星蓮湾": "星蓮湾",
        "cost $1\\x": "Cost $1\\X",
        " \t": "",
        None: None,
        "ab " * 20_000: ("Ab " * 20_000).strip(),
    }
    assert_function_cases(spark, title_case, cases)


@few_examples
@given(text_batches("aBzéÉñЖж _-'9.$\t\n\xa0"))
def test_case_conversion_matches_python(spark, texts):
    assert evaluate_column_function(spark, title_case, texts) == [
        text.strip().title() for text in texts
    ]
    assert evaluate_column_function(spark, upper_case, texts) == [
        text.strip().upper() for text in texts
    ]


def test_equals_ignore_case_ignores_only_case_and_surrounding_whitespace(spark):
    cases = {
        "Sold": True,
        "\xa0sOLD\t\n": True,
        "Sold - Pending": False,
        "Unsold": False,
        "": False,
        None: None,
    }
    assert_function_cases(spark, lambda text: equals_ignore_case(text, "Sold"), cases)


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "4": 4.0,
        " 3.5\xa0": 3.5,
        "-1": -1.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.1e3": 1100.0,
        "1e-999": 0.0,
    }
    invalid = [
        "4/5",
        "4f",
        "14d",
        "1,250",
        "0x10",
        "inf",
        "Infinity",
        "1e999",
        "٣",
        ".",
        "e3",
        "1 2",
    ]
    assert_function_cases(
        spark, parse_number, valid | dict.fromkeys([*invalid, *NULL_TOKENS, None])
    )


def test_parse_money_is_exact_to_the_cent(spark):
    valid = {
        "$312,450.75": "312450.75",
        " $ 1,158,556.80 ": "1158556.80",
        "-$5.005": "-5.01",
        "1.005": "1.01",
        "3.125E+05": "312500",
        "0." + "4" * 60: "0.44",
        "9999999999999999.99": "9999999999999999.99",
        "1e-999999999": "0",
        "0e999999999": "0",
    }
    invalid = [
        "1.2M",
        "$",
        "$-",
        "($3,500.00)",
        "€412.000,00",
        "1e16",
        "9999999999999999.995",
        "1e999999999",
    ]
    expected = {
        text: Decimal(amount) for text, amount in valid.items()
    } | dict.fromkeys([*invalid, *NULL_TOKENS, None])
    assert_function_cases(spark, parse_money, expected)


@few_examples
@given(text_batches("0159" * 3 + ".e-+ "))
def test_number_and_money_parsing_match_python(spark, texts):
    def is_valid_number(text: str) -> bool:
        return bool(
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", text.strip())
        ) and math.isfinite(float(text))

    def expected_money(text: str) -> Decimal | None:
        if is_valid_number(text) and abs(float(text)) < 1e16:
            return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        return None

    assert evaluate_column_function(spark, parse_number, texts) == [
        float(text) if is_valid_number(text) else None for text in texts
    ]
    assert evaluate_column_function(spark, parse_money, texts) == [
        expected_money(text) for text in texts
    ]


def test_parse_date_handles_mixed_formats(spark):
    valid = dict.fromkeys(
        ["1984-03-09", "1984-3-9", "3/9/1984", " 03-09-1984\t"],
        datetime.date(1984, 3, 9),
    )
    valid |= {"0001-01-01": datetime.date.min, "2/29/2000": datetime.date(2000, 2, 29)}
    invalid = [
        "2/29/1900",
        "25/12/1984",
        "3/9/84",
        "3/9-1984",
        "1984/03/09",
        "1984-03-09 10:00",
        "0000-01-01",
        "1984",
    ]
    assert_function_cases(
        spark, parse_date, valid | dict.fromkeys([*invalid, *NULL_TOKENS, None])
    )


@pytest.mark.parametrize("decimals", [1, 2])
def test_rounding_matches_numpy(spark, decimals):
    values = [6.25, 93.75, 1.015, 2.675, -0.125, 1581201.025]
    expected = dict(zip(values, np.round(values, decimals))) | {None: None}
    assert_function_cases(
        spark,
        lambda value: formatting.round_like_numpy(value, decimals),
        expected,
        "double",
    )


def test_number_formatting(spark):
    assert_function_cases(
        spark,
        formatting.format_percent,
        {6.25: "6.2%", 0.35: "0.3%", 100.0: "100.0%", None: None},
        "double",
    )
    assert_function_cases(
        spark,
        formatting.format_dollars,
        {1234567.5: "$1,234,568", 0.5: "$0", -1200.0: "$-1,200"},
        "double",
    )
    assert_function_cases(
        spark,
        lambda value: formatting.format_decimal(value, 2),
        {1234.5: "1234.50", 2.675: "2.67"},
        "double",
    )
    assert_function_cases(spark, formatting.format_count, {12345: "12,345"}, "bigint")


def test_block_stores_only_nonzero_columns():
    vectors = np.zeros((3, 1000))
    vectors[[0, 0, 2], [5, 900, 5]] = 1.5, 2, -1
    block = Block.from_arrow(Block(vectors, np.arange(1000)).to_arrow())
    centres = np.random.default_rng(0).normal(size=(4, 1000))

    assert block.matrix.shape == (3, 2)
    assert np.array_equal(block.widened(1000), vectors)
    assert np.allclose(
        squared_distances(*block.aligned_with(Block.of(centres))),
        brute_force.pairwise_distances(centres, vectors) ** 2,
    )


def test_distance_between_identical_vectors_is_exactly_zero():
    vectors = np.random.default_rng(0).normal(scale=100, size=(500, 16))
    assert not squared_distances(vectors, vectors).diagonal().any()
