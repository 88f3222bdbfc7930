"""Numeric checks on text columns.

Every registry column arrives as text. These expressions decide which texts count as numbers
without ever failing a row: they use ``try_cast`` and regular expressions, never ANSI casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus, digits, optional fraction: the only coordinate text the gold layer trusts.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Optional sign and digits: a count written as an integer.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def numeric_or_null(c: Column | str) -> Column:
    """The original text when Spark can read it as a float, else NULL.

    "Readable" is exactly Spark's cast: surrounding spaces, exponents, ``NaN``, ``Infinity``,
    ``d``/``f`` suffixes and hexadecimal floats pass; a decimal comma fails. The text itself,
    padding included, is what is kept.
    """
    c = _as_column(c)
    return F.when(c.try_cast("float").isNotNull(), c)


def plain_decimal(c: Column | str) -> Column:
    """Double value of text that, after trimming spaces, is a plain decimal number; else NULL."""
    t = F.trim(_as_column(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def count_value(c: Column | str) -> Column:
    """Non-negative integer written as text (spaces trimmed); empty, other or negative text is NULL."""
    t = F.trim(_as_column(c))
    v = F.when(t.rlike(PLAIN_INTEGER), t.try_cast("bigint"))
    return F.when(v >= 0, v)


def shortest_decimal_text(c: Column | str) -> Column:
    """Double as decimal text with at least one fraction digit (``-33.0``), Spark's string cast.

    This is the text the silver layer has always stored for a municipality coordinate. Magnitudes
    below 0.001 would be written in scientific notation (``1.0E-4``); coordinates never are.
    """
    return _as_column(c).cast("string")
