"""Tokenising agrees with a plain-Python statement of the split rule on generated strings."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from cinemetric.functions.text import split_tokens, title_tokens


def jvm_split(s: str, sep: str) -> list[str]:
    """Split keeping inner and leading empty tokens, dropping trailing ones; '' gives ['']."""
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def cleaned_title(s: str) -> list[str]:
    return jvm_split(re.sub(r"[^A-Za-z0-9 ]", "", s), " ")


ALPHABET = st.sampled_from(["a", "B", "7", " ", ",", "!", "é", "東", " ", "😀", "-"])
STRINGS = st.lists(st.text(ALPHABET, max_size=12), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(STRINGS)
def test_list_split_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(split_tokens("s", ",")).collect()]
    assert got == [jvm_split(v, ",") for v in values]


@settings(max_examples=8, deadline=None)
@given(STRINGS)
def test_title_tokens_match_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(title_tokens("s")).collect()]
    assert got == [cleaned_title(v) for v in values]


def test_invalid_arguments_are_refused():
    import pytest

    from cinemetric.functions.text import cap_list

    with pytest.raises(ValueError):
        cap_list("directors", 0)
    with pytest.raises(ValueError):
        split_tokens("genres", ", ")
