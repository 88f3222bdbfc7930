"""Who lives within reach of what: points near each other, and sites that reach the most people.

Nothing compares all points with all points. The Earth is cut into cells at least as tall as the
reach; each point of a lookup table names the few cells that can hold anything near it, and only
points in those cells are measured.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.geo import EARTH_RADIUS_KM, haversine_km
from registry_lake.sources.tables import bounded_dimension


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / F.lit(size)).cast("long")


def within_reach(points: DataFrame, others: DataFrame, reach_km: float) -> DataFrame:
    """All pairs of a point and another row at most ``reach_km`` apart, across the date line too.

    ``points`` is a lookup table with ``lat`` and ``lon``. ``others`` has ``o_lat`` and ``o_lon``; it
    may be of any size and isn't shuffled unless the lookup is too large to broadcast. All columns
    of both are returned.
    """
    reach = math.degrees(reach_km / EARTH_RADIUS_KM) + 1e-9
    around = max(1, int(360 / reach))
    size = 360 / around
    # The farthest meridian within reach; near a pole it is any.
    widest = F.when(F.abs("lat") + reach < 90, F.degrees(F.asin(F.least(F.lit(1.0), F.lit(
        math.sin(math.radians(reach))) / F.cos(F.radians("lat")))))).otherwise(F.lit(180.0)) + 1e-9
    wrap = lambda cell: F.pmod(cell, F.lit(around))
    rows = F.sequence(_cell(F.col("lat") - reach, size), _cell(F.col("lat") + reach, size))
    columns = F.array_distinct(F.transform(
        F.sequence(_cell(F.col("lon") - widest, size), _cell(F.col("lon") + widest, size)), wrap))
    probes = points.withColumn("_row", F.explode(rows)).withColumn("_column", F.explode(columns))
    placed = others.withColumns({"_row": _cell(F.col("o_lat"), size), "_column": wrap(_cell(F.col("o_lon"), size))})
    return placed.join(bounded_dimension(probes), ["_row", "_column"]).where(
        haversine_km(F.col("lat"), F.col("lon"), F.col("o_lat"), F.col("o_lon")) <= reach_km).drop("_row", "_column")


def choose_sites(near: DataFrame, served: DataFrame, services: DataFrame, sites: int) -> DataFrame:
    """For each service, up to ``sites`` places that reach the most people who lack it, one by one.

    ``near`` has a row (``site``, ``point``, ``inhabitants``) for each point within reach of a site,
    ``served`` the distinct (``service``, ``point``) already served, ``services`` each ``service``
    once. Output: ``service``, ``rank``, ``site`` and ``gained``, the people newly served; ties go to
    the smallest site, and choosing stops when nobody would be gained.

    What each site gains is summed up once. Choosing a site only takes away what its newly served
    points counted for their neighbours, so later rounds touch few rows.
    """
    def counted(points: DataFrame) -> DataFrame:
        """People among these (service, point) for each site near them."""
        return points.join(near, "point").groupBy("service", "site").agg(F.sum("inhabitants").alias("_lost"))

    def less(gains: DataFrame, points: DataFrame) -> DataFrame:
        left = F.col("gained") - F.coalesce("_lost", F.lit(0))
        return gains.join(counted(points), ["service", "site"], "left").select(
            "service", "site", left.alias("gained")).where("gained > 0")

    everyone = near.groupBy("site").agg(F.sum("inhabitants").alias("gained"))
    codes = services.select(F.collect_set("service")).scalar()
    gains = less(everyone.withColumn("service", F.explode(codes)), served).checkpoint()
    chosen = []
    for rank in range(1, sites + 1):
        best = gains.groupBy("service").agg(F.min(F.struct(-F.col("gained"), "site")).alias("b")).select(
            "service", F.lit(rank).alias("rank"), "b.site", (-F.col("b.col1")).alias("gained")).checkpoint()
        chosen.append(best)
        if rank < sites:
            new = best.select("service", "site").join(near, "site").select("service", "point").join(
                served, ["service", "point"], "left_anti").checkpoint()
            gains, served = less(gains, new).checkpoint(), served.unionByName(new)
    out = chosen[0]
    for part in chosen[1:]:
        out = out.unionByName(part)
    return out
