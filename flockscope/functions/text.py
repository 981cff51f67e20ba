"""Text handling for delimited lines, matching how the source files were written.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of code 0 to 32: what a Java-style trim removes at both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(33))


def trim_ctl(c: Column) -> Column:
    """Remove characters of code 32 or less at both ends (tabs included).

    Spark's native ``trim(BOTH chars FROM s)``, not a regular expression.
    """
    return F.trim(c, F.lit(CONTROL_AND_SPACE))


def drop_final_cr(c: Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(c, r"\r\z", "")


def split_every(c: Column, sep: str = ",") -> Column:
    """Split at every separator, keeping empty fields, trailing ones included."""
    return F.split(c, sep, -1)


def split_dropping_trailing(c: Column, sep: str = ",") -> Column:
    """Split at every separator, then discard trailing empty fields."""
    return F.split(F.regexp_replace(c, f"{sep}+\\z", ""), sep, -1)


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, null when the line is shorter."""
    return F.get(arr, i)


def empty_to_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def null_to_empty(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def is_blank(c: Column) -> Column:
    """True when a non-null value is empty after trimming."""
    return c.isNotNull() & (trim_ctl(c) == "")


def is_padded(c: Column) -> Column:
    """True when a non-null value differs from its trimmed form."""
    return c.isNotNull() & (trim_ctl(c) != c)


def has_no_white_space(c: Column) -> Column:
    """Non-empty text without any white space inside."""
    return c.rlike(r"^\S+\z")


def format_record(*cols: Column, sep: str = ",") -> Column:
    """Render columns as text joined by ``sep``; nulls become empty fields."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])
