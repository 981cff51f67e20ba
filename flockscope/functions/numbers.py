"""Lenient number parsing: bad or oversized values become null instead of failing.

Casts go through ``try_cast`` so they behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by digits.
INT_TEXT = r"^[+-]?[0-9]+\z"
# An optional sign, digits, an optional fraction and an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_MAX_DOUBLE = 1.7976931348623157e308


def is_int_text(c: Column) -> Column:
    return c.rlike(INT_TEXT)


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def to_int32(c: Column) -> Column:
    """The 32-bit integer a field spells (sign plus digits), else null."""
    return F.when(is_int_text(c), c.try_cast("int"))


def int32_overflows(c: Column) -> Column:
    """True for sign-plus-digits text outside the 32-bit range."""
    return is_int_text(c) & c.try_cast("int").isNull()


def finite(d: Column) -> Column:
    """The double itself when finite, else null (NaN and infinities)."""
    return F.when(~F.isnan(d) & (F.abs(d) <= F.lit(_MAX_DOUBLE)), d)


def to_finite_double(c: Column) -> Column:
    """The value of a finite decimal number, else null (NaN included)."""
    return finite(F.when(is_decimal_text(c), c.try_cast("double")))


def to_decimal_double(c: Column) -> Column:
    """The value of decimal-number text, else null; no finiteness check."""
    return F.when(is_decimal_text(c), c.try_cast("double"))


def truncate_to_int(c: Column) -> Column:
    """Truncate toward zero to a 32-bit integer; null if out of range."""
    return c.try_cast("int")
