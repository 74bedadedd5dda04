"""Field splitting and value tests for comma-separated trip lines.

The feeds are read as raw lines, not through the CSV reader: quotes are ordinary characters,
trailing commas are dropped before splitting, and a header can repeat anywhere in a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits with an optional point and exponent, or NaN. `\z` is the absolute
# end of the text, so a value ending in a line terminator does not pass.
NUMBER_REGEX = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z|^[+-]?NaN\z"
INTEGER_REGEX = r"^[+-]?[0-9]+\z"
# Empty or only Unicode decimal digits (any script).
DIGITS_REGEX = r"^\p{Nd}*\z"
TRAILING_COMMAS_REGEX = r",+\z"
# Characters up to U+0020 at either end of a line (spaces, tabs, carriage returns).
EDGE_CONTROL_REGEX = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split a line on `sep` after deleting all trailing separators; quotes are not special."""
    trailing = TRAILING_COMMAS_REGEX if sep == "," else f"{sep}+\\z"
    return F.split(F.regexp_replace(line, trailing, ""), sep, -1)


def field_count(line: Column) -> Column:
    return F.size(split_fields(line))


def is_number(value: Column) -> Column:
    """True when the value, trimmed of spaces, is a number; false for null."""
    return F.coalesce(F.trim(value).rlike(NUMBER_REGEX), F.lit(False))


def is_integer(value: Column) -> Column:
    return F.coalesce(F.trim(value).rlike(INTEGER_REGEX), F.lit(False))


def all_digits(value: Column) -> Column:
    """True when every character is a decimal digit; the empty string passes."""
    return F.coalesce(value.rlike(DIGITS_REGEX), F.lit(False))


def to_double(value: Column) -> Column:
    """Parse a value that passed `is_number`; anything else gives null, never an error."""
    return F.trim(value).try_cast("double")


def clean_bike_line(line: Column) -> Column:
    """Trim control characters and spaces at both ends, then delete every double quote."""
    return F.translate(F.regexp_replace(line, EDGE_CONTROL_REGEX, ""), '"', "")
