"""Choosing rows out of monthly snapshots.

A snapshot table holds every month the registry published, plus late correction files that
land after the next month's file. "The current row" of a key is the one from the latest file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.registry import LANDED_AT, PERIOD, SERVICE, UNIT


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = LANDED_AT) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_col``.

    Rows that tie on ``keys`` and ``order_col`` must be identical copies, so any of them is the
    answer. ``row_number() = 1`` lets Spark cut each group to one row before the shuffle
    (``WindowGroupLimit``), so repeats and superseded rows never cross the network twice.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def latest_period(df: DataFrame) -> Column:
    """The greatest ``period`` of ``df``, as a scalar subquery evaluated once per query."""
    return df.select(F.max(PERIOD)).scalar()


def period_value(df: DataFrame, period: str | None) -> Column:
    """``period`` as a literal, or the newest period of ``df`` when ``period`` is None."""
    return F.lit(period) if period is not None else latest_period(df)


def of_period(df: DataFrame, period: Column) -> DataFrame:
    """Rows of one snapshot (repeats kept). The filter reaches the Parquet scan."""
    return df.where(F.col(PERIOD) == period)


def current_establishments(est: DataFrame, period: Column) -> DataFrame:
    """Establishments of one snapshot: one row per unit, from its latest file."""
    return latest_per_key(of_period(est, period), [UNIT])


def offers(services: DataFrame, period: Column) -> DataFrame:
    """Distinct (unit, service) pairs of one snapshot: what each establishment offers."""
    return of_period(services, period).select(UNIT, SERVICE).distinct()
