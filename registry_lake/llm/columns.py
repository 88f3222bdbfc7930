"""Columns whose names may hold spaces, dots or backticks."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """The column of exactly this name."""
    return F.col("`" + name.replace("`", "``") + "`")


def record_of(names: Iterable[str]) -> Column:
    """The columns as one struct; without any, it has a null field."""
    return F.struct(*([named(n).alias(n) for n in names] or [F.lit(None).cast("int").alias("none")]))
