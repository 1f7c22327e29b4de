"""Delimited-field and number parsing as built-in Spark expressions.

Lines are split the way Java's ``String.split(",")`` does: at every comma,
with no quoting or trimming, after trailing empty fields are dropped.  Dropping
trailing empty fields is the same as trimming trailing commas first.  Splits
take a limit so that long trailing junk is never cut into fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number (optional sign, digits with an optional fraction or a bare
# fraction, optional exponent) between optional white space and control
# characters, captured as group 1; possessive quantifiers keep the match linear.
_PADDED_DECIMAL = (
    r"^[\x00-\x20\x7f]*+([+-]?+(?:[0-9]++(?:[.][0-9]*+)?+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+)"
    r"[\x00-\x20\x7f]*+$"
)
# White space and ASCII control characters (carriage returns included).
_BLANK_ANY = r"[\x00-\x20\x7f]"


def field_list(line: Column, limit: int) -> Column:
    """Split at commas after dropping trailing empty fields; at most ``limit`` parts.

    The last part holds the unsplit rest of the line when there are more fields.
    """
    return F.split(F.rtrim(line, F.lit(",")), ",", limit)


def is_blank(text: Column) -> Column:
    """True when nothing but white space and control characters remains."""
    return F.length(F.regexp_replace(text, _BLANK_ANY, "")) == 0


def parse_decimal(text: Column) -> Column:
    """Read a decimal number to the nearest double; null when unreadable.

    Surrounding white space and control characters are ignored.  One regular
    expression strips, validates and extracts; an unreadable text extracts as
    the empty string, which casts to null.
    """
    return F.regexp_extract(text, _PADDED_DECIMAL, 1).try_cast("double")
