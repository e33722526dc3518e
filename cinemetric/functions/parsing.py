"""Column expressions that type the raw text fields of landed files.

Every expression here is a built-in Spark expression (regex plus ``try_cast``),
so it stays inside whole-stage code generation and gives the same answer
whether the session runs with ANSI casts on or off.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters: space, tab, line feed, vertical tab,
# form feed and carriage return.
WS = r"[ \t\n\x0B\f\r]"

# An integer field: optional surrounding white space, an optional sign and
# decimal digits. ``\z`` anchors at the very end (``$`` would also match before
# a final line terminator).
_INTEGER_FIELD = rf"^{WS}*([+-]?[0-9]+){WS}*\z"

# The least and the greatest rating, unless a caller names another scale.
RATING_SCALE = ("0", "5")
# A rating as written: digits and dots only, no trimming.
RATING_CHARS = r"^[0-9.]+\z"
# One decimal number: ``5``, ``5.``, ``.5`` or ``4.25``; not ``.`` or ``1.2.3``.
RATING_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# A decimal number (already known to match RATING_NUMBER) whose exact value lies
# in [0, 5]: any leading zeros, then an integer part of 0 to 4 with any
# fraction, or 5 with an all-zero fraction. Checking the text keeps values such
# as ``5.0000000000000000001`` out, which a double would round to 5.
RATING_IN_RANGE = r"^0*([0-4]?(\.[0-9]*)?|5(\.0*)?)\z"
# Both checks at once: a digit first (after an optional dot), then a number in [0, 5].
RATING_VALID = r"^(?=\.?[0-9])(0*[0-4]?(\.[0-9]*)?|0*5(\.0*)?)\z"


def parse_integer(field: Column | str, type_name: str = "int") -> Column:
    """Integer value of a text field, or NULL when it is not an integer.

    The field passes when, ignoring surrounding white space, it is an optional
    sign and decimal digits whose value fits ``type_name`` (``int`` or
    ``bigint``). ``'007'`` gives 7; ``'1.5'``, ``'12e3'`` and overflow give NULL.
    """
    c = F.col(field) if isinstance(field, str) else field
    return F.regexp_extract(c, _INTEGER_FIELD, 1).try_cast(type_name)


def parse_id(field: Column | str) -> Column:
    """A 32-bit id, or NULL when the field is not a valid integer."""
    return parse_integer(field, "int")


def parse_epoch_seconds(field: Column | str) -> Column:
    """A 64-bit event time in seconds since the epoch, or NULL."""
    return parse_integer(field, "bigint")


def is_missing(field: Column | str) -> Column:
    """True when the field is NULL or holds only spaces (U+0020)."""
    c = F.col(field) if isinstance(field, str) else field
    return c.isNull() | (F.trim(c) == F.lit(""))


def rating_has_bad_chars(field: Column | str) -> Column:
    """True when the rating, as written, holds a character other than digits and dots."""
    c = F.col(field) if isinstance(field, str) else field
    return ~c.rlike(RATING_CHARS)


def _in_range(number: Column, scale: tuple[str, str]) -> Column:
    """True when a text that matches ``RATING_NUMBER`` lies within ``scale``, both ends included.

    Whole parts are compared as numbers and fractions as text without trailing
    zeros, so digits beyond the precision of any number type count too.
    """
    whole = F.coalesce(F.regexp_extract(number, r"^0*([0-9]*)", 1).try_cast("decimal(38,0)"), F.lit(Decimal(0)))
    too_long = F.length(F.regexp_extract(number, r"^0*([0-9]*)", 1)) > 38
    value = F.struct(whole.alias("whole"), F.regexp_extract(number, r"\.([0-9]*?)0*\z", 1).alias("fraction"))
    bounds = []
    for bound in scale:
        left, _, right = f"{Decimal(bound):f}".partition(".")
        bounds.append(F.struct(F.lit(Decimal(left)).cast("decimal(38,0)").alias("whole"), F.lit(right.rstrip("0")).alias("fraction")))
    return ~too_long & (value >= bounds[0]) & (value <= bounds[1])


def rating_is_valid_number(field: Column | str, scale: tuple[str, str] = RATING_SCALE) -> Column:
    """True when the rating text reads as one decimal number within ``scale``."""
    c = F.col(field) if isinstance(field, str) else field
    return c.rlike(RATING_NUMBER) & (c.rlike(RATING_IN_RANGE) if scale == RATING_SCALE else _in_range(c, scale))


def rating_is_valid(field: Column | str, scale: tuple[str, str] = RATING_SCALE) -> Column:
    """True when the rating, exactly as written, is one decimal number within ``scale``."""
    c = F.col(field) if isinstance(field, str) else field
    return c.rlike(RATING_VALID) if scale == RATING_SCALE else rating_is_valid_number(c, scale)


def parse_rating(field: Column | str) -> Column:
    """The rating as a double (only meaningful once the rating checks pass)."""
    c = F.col(field) if isinstance(field, str) else field
    return c.try_cast("double")
