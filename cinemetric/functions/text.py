"""Text and list columns as JVM-side Spark expressions.

Raw list attributes (genres, directors, writers) and titles are delimited
strings.  Splitting follows the JVM ``String.split`` rule the catalogue
tools use: trailing empty tokens are dropped, inner and leading ones stay,
an empty string gives ``[""]`` and a string of separators only gives ``[]``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters a cleaned title keeps: ASCII letters, digits and the space.
TITLE_DROP_PATTERN = "[^A-Za-z0-9 ]"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: Column | str) -> Column:
    """True where a raw field holds a value: neither null nor the empty string."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def missing(c: Column | str) -> Column:
    c = col(c)
    return c.isNull() | (c == F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Delete every character except ASCII letters, digits and spaces; case is kept."""
    return F.regexp_replace(col(c), TITLE_DROP_PATTERN, "")


def split_tokens(c: Column | str, sep: str) -> Column:
    """Split on a literal one-character separator, dropping trailing empty tokens."""
    if len(sep) != 1:
        raise ValueError("separator must be a single character")
    c = col(c)
    quoted = re.escape(sep)
    trimmed = F.regexp_replace(c, rf"{quoted}+\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, quoted, -1))
    )


def title_tokens(c: Column | str) -> Column:
    """Clean a title and split it into words on single spaces."""
    return split_tokens(clean_text(c), " ")


def token_count(c: Column | str) -> Column:
    return F.size(col(c))


def cap_list(c: Column | str, n: int) -> Column:
    """Keep the first ``n`` tokens of a list (no padding)."""
    if n < 1:
        raise ValueError("cap must be at least 1")
    return F.slice(col(c), 1, n)


def list_slots(c: Column | str, n: int, prefix: str, fill: str = "") -> list[Column]:
    """Spread the first ``n`` tokens of a list over columns ``prefix1..prefixN``.

    A slot past the end of the list holds ``fill``, never null.
    """
    c = col(c)
    return [
        F.coalesce(F.get(c, i), F.lit(fill)).alias(f"{prefix}{i + 1}") for i in range(n)
    ]
