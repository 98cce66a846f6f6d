"""Value checks for raw string fields.

Each check is a regular expression applied JVM-side; a cast follows only
once the pattern has matched, so no malformed value ever reaches a cast that
would fail the job under ANSI semantics.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinemetric.functions.text import col

# A whole number with an optional sign, as an integer parser accepts it.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same with white space allowed around the number.
PADDED_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"
FOUR_DIGITS_PATTERN = r"^[0-9]{4}\z"
DIGITS_PATTERN = r"^[0-9]+\z"
FLAG_VALUES = ("0", "1")
# A delimited list with an empty token (leading, trailing or doubled comma) or any white space, no-break spaces included.
BAD_LIST_PATTERN = r"(^,)|(,\z)|(,,)|[\s\p{Z}\x{85}]"
# A list whose every token is a person key: "nm" followed by digits.
PERSON_LIST_PATTERN = r"^nm[0-9]+(,nm[0-9]+)*\z"

# Title types the catalogue publishes.
TITLE_TYPES = (
    "movie", "tvEpisode", "short", "tvSeries", "tvMovie",
    "video", "tvMiniSeries", "videoGame", "tvSpecial", "tvShort",
)


def matches(c: Column | str, pattern: str) -> Column:
    return col(c).rlike(pattern)


def is_integer(c: Column | str) -> Column:
    """True where the string is a whole number that fits in a 32-bit int."""
    c = col(c)
    return matches(c, INTEGER_PATTERN) & c.try_cast("int").isNotNull()


def is_padded_decimal(c: Column | str) -> Column:
    return matches(c, PADDED_DECIMAL_PATTERN)


def strip_spaces(c: Column | str) -> Column:
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def to_int(c: Column | str) -> Column:
    """Cast a string already checked by :func:`is_integer`."""
    return col(c).try_cast("int")


def to_double(c: Column | str) -> Column:
    """Cast a string already checked by :func:`is_padded_decimal`."""
    return strip_spaces(c).try_cast("double")
