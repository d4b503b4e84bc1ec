"""Tests for column expressions, on edge cases where the obvious Spark built-in gives the wrong result."""

from datetime import date

from blotter.functions.keys import composite_key, content_digest
from blotter.functions.measures import classify, per_thousand, relative_change
from blotter.functions.months import (
    month_diff,
    month_key,
    parse_month,
    parse_period,
    season_of,
)
from blotter.functions.text import normalise_text, parse_number, trimmed_length


def assert_expression_results(spark, schema, expression, cases):
    """Check ``expression`` against ``cases``, which maps an input (or tuple of inputs) to its expected value."""
    rows = [
        arguments if isinstance(arguments, tuple) else (arguments,)
        for arguments in cases
    ]
    results = spark.createDataFrame(rows, schema).select(expression).collect()
    assert dict(zip(cases, (row[0] for row in results))) == cases


def test_parse_month_uses_year_prefix_and_month_suffix(spark):
    valid = {
        "2016-06": 201606,
        "2016/12": 201612,
        "201601": 201601,
        "2016 and 07": 201607,
        "0001-02": 102,
    }
    invalid = [
        "2016-13",
        "2016-00",
        "2016-6",
        "06-2016",
        "+016-06",
        " 016-06",
        "2016-06\n",
        "２０１６-06",
        "",
        None,
    ]
    assert_expression_results(
        spark, "a string", parse_month("a"), {**valid, **dict.fromkeys(invalid)}
    )


def test_parse_period_uses_year_month_prefix(spark):
    cases = {
        "2016-06": 201606,
        "2016-06-12 10:00": 201606,
        "201606": None,
        "2016-6-01": None,
        None: None,
    }
    assert_expression_results(spark, "a string", parse_period("a"), cases)


def test_month_arithmetic_handles_year_boundaries(spark):
    cases = {
        (201511, 201602): 3,
        (201602, 201511): -3,
        (201601, 201601): 0,
        (201601, None): None,
    }
    assert_expression_results(spark, "a int, b int", month_diff("a", "b"), cases)
    assert_expression_results(
        spark, "a date", month_key("a"), {date(2016, 1, 31): 201601, None: None}
    )


def test_december_is_winter(spark):
    seasons = "win win spr spr spr sum sum sum aut aut aut win".split()
    assert_expression_results(
        spark, "a int", season_of("a"), dict(enumerate(seasons, start=201601))
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {"1.50": 1.5, " -2e1 ": -20.0, "+.5": 0.5, "7.": 7.0, "-0": 0.0}
    invalid = [
        "NaN",
        "Infinity",
        "1e999",
        "12,5",
        "1d",
        "0x10",
        "\t5",
        "5\n",
        ".",
        "",
        None,
    ]
    assert_expression_results(
        spark, "a string", parse_number("a"), {**valid, **dict.fromkeys(invalid)}
    )


def test_only_trailing_spaces_are_ignored(spark):
    assert_expression_results(
        spark,
        "a string",
        normalise_text("a"),
        {" ÉtÉ  ": " été", "A\t": "a\t", None: None},
    )
    assert_expression_results(
        spark,
        "a string",
        trimmed_length("a"),
        {" 🙂  ": 2, "a\n": 2, " ": 0, None: None},
    )


def test_composite_keys_are_unpadded_and_null_on_overflow(spark):
    cases = {
        (2016, 7): 20167,
        (201606, 1042): 2016061042,
        (2016, -7): None,
        (2016, 2**62): None,
    }
    assert_expression_results(
        spark,
        "a int, b bigint",
        composite_key("a", "b"),
        {**cases, (None, 7): None, (2016, None): None},
    )


def test_content_digest_distinguishes_nulls_empty_strings_and_embedded_separators(
    spark,
):
    rows = [
        (None, ""),
        ("", None),
        ("", ""),
        (None, None),
        ("a|1:b", None),
        ("a", "b"),
        ("a|", "b"),
        ("a", "|b"),
    ]
    digests_df = spark.createDataFrame(rows, "a string, b string").select(
        content_digest("a", "b")
    )
    assert digests_df.distinct().count() == len(rows)


def test_division_by_zero_returns_null(spark):
    assert_expression_results(
        spark,
        "a double, b double",
        relative_change("a", "b"),
        {(3.0, 2.0): 0.5, (1.0, -2.0): -1.5, (1.0, 0.0): None},
    )
    assert_expression_results(
        spark, "a int, b int", per_thousand("a", "b"), {(9, 3000): 3.0, (1, 0): None}
    )


def test_classify_returns_first_matching_group(spark):
    assert_expression_results(
        spark,
        "a int",
        classify("a", {"x": [1, 2], "y": [2, 3]}, "z"),
        {2: "x", 3: "y", 4: "z", None: "z"},
    )
