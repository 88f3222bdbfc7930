"""Text standardisation for names that must compare equal across sources."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters (both cases) and the base letter each one maps to, position by position.
ACCENTED = "ÁÀÂÃÄáàâãäÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÕÖóòôõöÚÙÛÜúùûüÇçÑñ"
BASE_LETTERS = "AAAAAaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNn"


def standardize_text(c: Column | str) -> Column:
    """Map accents to base letters, upper-case, collapse white-space runs and trim; NULL stays NULL.

    Apostrophes, hyphens and other characters are kept. Standardising twice changes nothing.
    """
    c = F.col(c) if isinstance(c, str) else c
    unaccented = F.upper(F.translate(c, ACCENTED, BASE_LETTERS))
    return F.trim(F.regexp_replace(unaccented, r"\s+", " "))


def blank(c: Column | str) -> Column:
    """True when the text is non-NULL and empty or only spaces, tabs or no-break spaces."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~c.rlike("[^ \t ]")


def missing(c: Column | str) -> Column:
    """True when the text is NULL or blank."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | blank(c)
