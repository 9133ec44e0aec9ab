"""Lenient number parsing for text feeds and report rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed plain decimal with a point: 25, -3.5, 25., .5
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def trimmed(c) -> Column:
    """Text with surrounding white space removed."""
    return F.regexp_replace(_c(c), r"^\s+|\s+$", "")


def lenient_decimal(c) -> Column:
    """Parse text as a double; anything but a plain decimal (comma, NaN, words, empty) is null."""
    t = trimmed(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def whole_int(c) -> Column:
    """A parsed number as int when it is whole and fits, else null (25.0 -> 25, 25.5 -> null)."""
    d = lenient_decimal(c)
    return F.when(d == F.floor(d), d.try_cast("int"))


def round_half_away(c, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with halves away from zero, through an exact decimal."""
    return F.round(_c(c).cast("decimal(38,12)"), digits).cast("double")
