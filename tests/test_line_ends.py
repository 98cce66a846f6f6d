"""A line break at the end of a field is part of its value, and equal labels have no R^2."""

from __future__ import annotations

from cinemetric.functions import checks, text


def test_line_break_is_no_digit(spark):
    row = spark.createDataFrame([("1995\n", "1995")], "a string, b string")
    found = row.select(checks.matches("a", checks.FOUR_DIGITS_PATTERN), checks.matches("b", checks.FOUR_DIGITS_PATTERN)).first()
    assert tuple(found) == (False, True)


def test_line_break_is_a_token(spark):
    row = spark.createDataFrame([("a,\n", "a,,")], "a string, b string")
    assert tuple(row.select(text.split_tokens("a", ","), text.split_tokens("b", ",")).first()) == (["a", "\n"], ["a"])
