"""Number coercion with the feed's zero-fill rules.

The feed turns any text that is not a valid number into zero instead of
failing.  Integers must be plain: an optional sign and ASCII digits, within
32 bits, with no padding.  Doubles accept padding, decimal literals with an
optional exponent and an optional d/D/f/F suffix, and NaN and signed Infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text: optional sign, one or more ASCII digits.
INT_LITERAL = r"\A[+-]?[0-9]+\z"

# Whole (trimmed) text: a decimal literal with optional exponent and type
# suffix, or one of the special values NaN, Infinity, +Infinity, -Infinity.
DOUBLE_LITERAL = (
    r"\A(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?"
    r"|NaN|[+-]?Infinity)\z"
)

# Padding removed before reading a double: control and space characters,
# code points U+0000 to U+0020.
PADDING_CHARS = "".join(chr(c) for c in range(0x21))


def is_int_literal(text: Column) -> Column:
    """True where the text is a plain integer literal inside 32 bits."""
    return F.coalesce(text.rlike(INT_LITERAL) & text.try_cast("int").isNotNull(), F.lit(False))


def coerce_int(text: Column) -> Column:
    """Text to INT; 0 where it is null, padded, decimal, suffixed or out of range."""
    return F.coalesce(F.when(text.rlike(INT_LITERAL), text.try_cast("int")), F.lit(0))


def trim_padding(text: Column) -> Column:
    """Text without leading and trailing padding characters."""
    return F.trim(text, F.lit(PADDING_CHARS))


def is_double_literal(text: Column) -> Column:
    """True where the trimmed text is a number literal the feed accepts."""
    return F.coalesce(trim_padding(text).rlike(DOUBLE_LITERAL), F.lit(False))


def coerce_trimmed_double(trimmed: Column) -> Column:
    """Already-trimmed text to DOUBLE; 0.0 where it is not a number literal."""
    return F.coalesce(F.when(trimmed.rlike(DOUBLE_LITERAL), trimmed.try_cast("double")), F.lit(0.0))


def coerce_double(text: Column) -> Column:
    """Text to DOUBLE; 0.0 where the trimmed text is not a number literal."""
    return coerce_trimmed_double(trim_padding(text))
