"""Tests that column expressions accept exactly the intended input formats. The malformed values are synthetic."""

import datetime
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmill.functions import flags, measures, parsing
from tests import brute_force


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(map(tuple, df.select("text", expression).collect()))


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


@pytest.mark.usefixtures("either_ansi_mode")
def test_parse_day_accepts_only_strict_iso_dates(spark):
    valid_date = "2021-05-24"
    texts = {
        None,
        "",
        "2021",
        "2021-11-31",
        "2021-02-29",
        "2020-02-29",
        "0000-01-01",
        "9999-12-31",
        "24.05.2021",
    }
    for position, n_removed, inserted in itertools.product(
        range(11), (0, 1, 2), ["", *" \nT-+:09x٣", " 1", "1T", "--"]
    ):
        texts.add(valid_date[:position] + inserted + valid_date[position + n_removed :])
    expected = {text: brute_force.day(text) for text in texts}
    assert evaluate(spark, parsing.parse_day(F.col("text")), texts) == expected
    assert expected[valid_date] == datetime.date(2021, 5, 24)


@pytest.mark.usefixtures("either_ansi_mode")
@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parsing.parse_number,
            {"12": 12.0, "-.5": -0.5, "1e3": 1000.0},
            ["n/a", "NaN", "inf", "1e999", "1d", " 1"],
        ),
        (
            parsing.parse_counter,
            {"3.0": 3, "+7": 7, "-2147483648": -(2**31)},
            ["2.5", "2147483648", "true", "3 "],
        ),
        (
            parsing.parse_bigint,
            {"007": 7, "-5": -5, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1.0", "1\n", "1e3"],
        ),
        (
            parsing.parse_numeric_id,
            {"12": 12.0, "1.25": 1.25},
            ["1.", ".5", "1.2.3", "-4", "1e3", "(not set)"],
        ),
    ],
)
def test_numeric_parsers_parse_valid_input_and_return_null_otherwise(
    spark, parse, readable, unreadable
):
    expected = readable | dict.fromkeys([*unreadable, "", None])
    assert evaluate(spark, parse(F.col("text")), expected) == expected


def test_conversion_flag_uses_case_sensitive_substring_match(spark):
    expected = {
        "sub_submit_success": 1,
        "x_sub_call_number_click_2": 1,
        "SUB_SUBMIT_SUCCESS": 0,
        "sub_": 0,
        None: 0,
    }
    assert evaluate(spark, flags.conversion_flag("text"), expected) == expected


def test_conversion_keywords_match_literally_and_empty_list_matches_nothing(spark):
    assert evaluate(
        spark, flags.conversion_flag("text", ["a.c", "(x"]), ["a.c", "abc"]
    ) == {"a.c": 1, "abc": 0}
    assert evaluate(spark, flags.conversion_flag("text", []), ["a"]) == {"a": 0}


def test_organic_flag_requires_exact_medium_match(spark):
    expected = {
        "organic": 1,
        "(none)": 1,
        "Organic": 0,
        "referral ": 0,
        "organic_social": 0,
        None: 0,
    }
    assert evaluate(spark, flags.organic_flag("text"), expected) == expected


def test_ratio_rounding_matches_numpy(spark):
    ratios = [
        numerator / denominator
        for numerator in range(60)
        for denominator in (7, 8, 40, 200)
    ]
    rounded = evaluate(
        spark,
        measures.round_two_decimals(F.col("text").cast("double")),
        map(repr, ratios),
    )
    assert rounded == {repr(ratio): np.round(ratio, 2) for ratio in ratios}
