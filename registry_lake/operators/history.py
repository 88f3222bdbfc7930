"""Establishments across snapshots: versioned history, a merged current table and churn."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_lake.operators.snapshots import latest_per_key
from registry_lake.registry import LANDED_AT, PERIOD, UNIT


def period_index(df: DataFrame) -> DataFrame:
    """``(period, period_no)`` for the distinct periods of ``df``, numbered 1, 2, ... in order.

    One row per month: the window runs over the distinct periods, never over the facts.
    """
    periods = df.select(PERIOD).distinct()
    return periods.withColumn("period_no", F.row_number().over(Window.orderBy(PERIOD)))


def _same(cols: Sequence[str], prev: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"{prev}{c}"))
    return cond


def versions(rows: DataFrame, tracked: Sequence[str], keys: Sequence[str] = (UNIT,)) -> DataFrame:
    """Maximal runs of consecutive periods in which a key is present with unchanged ``tracked``.

    ``rows`` holds one row per period for each of the ``keys``, by default an establishment. Values
    compare exactly, NULL equal to NULL; a period without the key ends its run. Output: the keys,
    ``valid_from``, ``valid_to``, the tracked values and ``is_current`` (the run reaches the last
    period).
    """
    idx = period_index(rows)
    last = idx.select(F.max(PERIOD)).scalar()
    w = Window.partitionBy(*keys).orderBy("period_no")
    numbered = rows.join(idx, PERIOD)
    prev = numbered.select(
        "*",
        F.lag("period_no").over(w).alias("_prev_no"),
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in tracked],
    )
    starts = (F.col("_prev_no").isNull() | (F.col("_prev_no") != F.col("period_no") - 1)
              | ~_same(tracked, "_prev_"))
    runs = prev.withColumn(
        "_run", F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    first = F.min(F.struct("period_no", *tracked))
    return runs.groupBy(*keys, "_run").agg(
        F.min(PERIOD).alias("valid_from"),
        F.max(PERIOD).alias("valid_to"),
        first.alias("_v"),
    ).select(
        *keys, "valid_from", "valid_to", *[F.col(f"_v.{c}").alias(c) for c in tracked],
        (F.col("valid_to") == last).alias("is_current"),
    )


def as_of(facts: DataFrame, history: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """``facts`` with the establishment's version that was valid in each row's period.

    Adds ``version_from``, which together with the unit names the version, and its ``attributes``;
    all are NULL where the history has none for that period. A unit's versions don't overlap, so no
    fact is doubled. The join is on the unit, which has few versions whatever the size of the facts.
    """
    v = history.select(F.col(UNIT).alias("_unit"), F.col("valid_from").alias("version_from"),
                       F.col("valid_to").alias("_to"), *attributes)
    return facts.join(v, (F.col(UNIT) == F.col("_unit")) & F.col(PERIOD).between(F.col("version_from"), F.col("_to")),
                      "left").drop("_unit", "_to")


def months_present(rows: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Each of ``keys`` once, with the numbers of the ``months`` that it has rows in; and all months by number.

    While counting, a month is one bit, so a key takes the same little room however many rows it has.
    """
    periods = [r[0] for r in rows.select(PERIOD).distinct().orderBy(PERIOD).collect()]
    number = F.array_position(F.array(*map(F.lit, periods)).cast("array<string>"), F.col(PERIOD)) - 1
    firsts = range(0, max(len(periods), 1), 64)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("_no") % 64).cast("int"))
    seen = rows.select(*keys, number.alias("_no")).groupBy(*keys).agg(*(
        F.bit_or(F.when(F.col("_no").between(first, first + 63), bit).otherwise(F.lit(0).cast("long"))).alias(f"_from_{first}")
        for first in firsts))
    months = F.concat(*(F.filter(F.array(*map(F.lit, range(first, max(min(first + 64, len(periods)), 1)))),
                                 lambda no: F.getbit(f"_from_{first}", no - first) == 1) for first in firsts))
    return seen.select(*keys, months.alias("months")), periods


def runs_by_version(facts: DataFrame, history: DataFrame, keys: Sequence[str], attributes: Sequence[str]) -> DataFrame:
    """Longest runs of consecutive periods in which ``keys`` have facts and the establishment's version is the same.

    ``keys`` include the unit. Output: the keys, ``valid_from``, ``valid_to``, ``version_from`` and the
    version's ``attributes``; these are NULL while the history has no version. Each key is joined as one
    row, however many months it has.
    """
    present, periods = months_present(facts, keys)
    listed = F.array(*map(F.lit, periods)).cast("array<string>")
    numbers = F.array(*map(F.lit, range(len(periods)))).cast("array<int>")
    within = F.filter(numbers, lambda no: F.get(listed, no).between(F.col("valid_from"), F.col("valid_to")))
    valid = history.select(UNIT, F.struct(F.col("valid_from").alias("version_from"), *attributes).alias("version"), within.alias("valid"))
    # The months in which a unit has no version are one more row, without a version.
    gaps = valid.groupBy(UNIT).agg(F.flatten(F.collect_list("valid")).alias("valid")).select(
        UNIT, F.lit(None).cast(valid.schema["version"].dataType).alias("version"), F.array_except(numbers, "valid").alias("valid"))
    joined = present.join(valid.unionByName(gaps).where(F.size("valid") > 0), UNIT, "left").select(
        *keys, "version", F.coalesce(F.array_intersect("months", "valid"), "months").alias("months"))
    # A run begins with a month whose predecessor is missing and ends with one whose successor is.
    runs = joined.select(*keys, "version", F.explode(F.arrays_zip(
        F.array_except("months", F.transform("months", lambda no: no + 1)).alias("first"),
        F.array_except("months", F.transform("months", lambda no: no - 1)).alias("last"))).alias("run"))
    return runs.select(*keys, F.get(listed, F.col("run.first")).alias("valid_from"), F.get(listed, F.col("run.last")).alias("valid_to"),
                       *(F.col(f"version.{c}").alias(c) for c in ("version_from", *attributes)))


def merge_snapshot(current: DataFrame | None, snapshot: DataFrame, period: str,
                   attributes: Sequence[str]) -> DataFrame:
    """Upsert one snapshot (one row per unit) into the current table by unit code.

    A unit in the snapshot is inserted or replaced; a unit absent from it keeps its last row.
    ``active`` marks units present in this, the latest merged snapshot.
    """
    s = snapshot.select(UNIT, *[F.col(c).alias(f"_s_{c}") for c in attributes]).withColumn(
        "_seen", F.lit(True)
    )
    if current is None:
        return s.select(
            UNIT, F.lit(period).alias("first_period"), F.lit(period).alias("last_period"),
            F.lit(True).alias("active"), *[F.col(f"_s_{c}").alias(c) for c in attributes],
        )
    joined = current.join(s, UNIT, "full_outer")
    seen = F.coalesce(F.col("_seen"), F.lit(False))
    return joined.select(
        UNIT,
        F.coalesce("first_period", F.lit(period)).alias("first_period"),
        F.when(seen, F.lit(period)).otherwise(F.col("last_period")).alias("last_period"),
        seen.alias("active"),
        *[F.when(seen, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in attributes],
    )


def presence_changes(presence: DataFrame) -> DataFrame:
    """Per (unit, period) after the first: whether the unit ``opened`` or ``closed`` then.

    ``presence`` holds (unit, period) pairs. Each pair is compared with the unit's presence in
    the previous period by one full outer join on (unit, period number); the result holds every
    unit present in a period or in the one before it.
    """
    idx = period_index(presence)
    present = presence.select(UNIT, PERIOD).distinct().join(idx, PERIOD)
    now = present.select(UNIT, "period_no", F.lit(True).alias("_now"))
    before = present.select(UNIT, (F.col("period_no") + 1).alias("period_no"),
                            F.lit(True).alias("_before"))
    both = now.join(before, [UNIT, "period_no"], "full_outer").join(idx, "period_no")
    return both.where(F.col("period_no") > 1).select(
        UNIT, PERIOD,
        (F.col("_now").isNotNull() & F.col("_before").isNull()).alias("opened"),
        (F.col("_before").isNotNull() & F.col("_now").isNull()).alias("closed"),
    )


def latest_rows(df: DataFrame) -> DataFrame:
    """One row per (unit, period): the one from the latest file."""
    return latest_per_key(df, [UNIT, PERIOD], LANDED_AT)


def extend_history(history: DataFrame, snapshot: DataFrame, period: str,
                   tracked: Sequence[str]) -> DataFrame:
    """Apply one more snapshot (one row per unit, the period after the history's last) to a
    history from :func:`versions`.

    Current versions whose tracked values are unchanged are extended to ``period``; changed or
    vanished ones are closed (no longer current) and a changed or new unit gets a new version
    starting at ``period``. Closed versions pass through untouched, so the step only closes or
    adds versions. One join on the unit code, between the current versions and the snapshot.
    """
    closed = history.where(~F.col("is_current"))
    current = history.where(F.col("is_current"))
    snap = snapshot.select(UNIT, *[F.col(c).alias(f"_n_{c}") for c in tracked]).withColumn(
        "_seen", F.lit(True))
    joined = current.join(snap, UNIT, "full_outer")
    present = F.col("_seen").isNotNull()
    had = F.col("valid_from").isNotNull()
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(c).eqNullSafe(F.col(f"_n_{c}"))
    keep_cols = [UNIT, "valid_from", "valid_to", *tracked, "is_current"]
    extended = joined.where(had & present & same).select(
        UNIT, "valid_from", F.lit(period).alias("valid_to"), *tracked,
        F.lit(True).alias("is_current"))
    ended = joined.where(had & ~(present & same)).select(
        UNIT, "valid_from", "valid_to", *tracked, F.lit(False).alias("is_current"))
    opened = joined.where(present & ~(had & same)).select(
        UNIT, F.lit(period).alias("valid_from"), F.lit(period).alias("valid_to"),
        *[F.col(f"_n_{c}").alias(c) for c in tracked], F.lit(True).alias("is_current"))
    return (closed.select(*keep_cols).unionByName(extended).unionByName(ended)
            .unionByName(opened))
