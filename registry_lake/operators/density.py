"""Density maps whose cells get smaller where there are more points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Levels counted in one round; points in cells that are full even at the last one go on to the next.
LEVELS_PER_ROUND = 6


def adaptive_cells(points: DataFrame, most: int, degrees: float = 16.0) -> DataFrame:
    """Undivided cells of a quadtree over ``lat`` and ``lon``: ``level``, ``cell_lat``, ``cell_lon``, ``n``.

    Cells have sides of ``degrees`` at level 0 and half of that at each further one. A cell with more
    than ``most`` points is divided, unless all of them coincide. Points in one place are counted
    once for all, and each round counts several levels at once, so hot places make no hot task.
    """
    places = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    done, level = None, 0
    while True:
        levels = F.explode(F.sequence(F.lit(level), F.lit(level + LEVELS_PER_ROUND - 1)))
        side = F.lit(degrees) / F.pow(F.lit(2.0), "level")
        cell = lambda axis: F.floor(F.col(axis) / side).cast("long").alias(f"cell_{axis}")
        counted = places.withColumn("level", levels).groupBy("level", cell("lat"), cell("lon")).agg(
            F.sum("n").alias("n"), (F.count(F.lit(1)) > 1).alias("several")).checkpoint()
        key = ["level", "cell_lat", "cell_lon"]
        full = counted.where((F.col("n") > most) & F.col("several")).select(key)
        # A cell is on the map if it isn't divided, but the cell above it is.
        above = full.select(*((F.col("level") + 1).alias("level"), *(F.col(c).alias(f"_{c}") for c in key[1:])))
        parent = [F.col("level"), *(F.shiftright(c, 1).alias(f"_{c}") for c in key[1:])]
        undivided = counted.join(full, key, "left_anti")
        found = undivided.where(F.col("level") == level).unionByName(
            undivided.select("*", *parent[1:]).join(above, ["level", "_cell_lat", "_cell_lon"], "left_semi").select(counted.columns))
        done = found if done is None else done.unionByName(found)
        last = full.where(F.col("level") == level + LEVELS_PER_ROUND - 1)
        if last.isEmpty():
            return done.select(F.col("level").cast("int").alias("level"), "cell_lat", "cell_lon", "n")
        # Only the points of cells still divided at the last level go on, one level further.
        places = places.withColumn("level", F.lit(level + LEVELS_PER_ROUND - 1)).select(
            "lat", "lon", "n", "level", cell("lat"), cell("lon")).join(last, key, "left_semi").select("lat", "lon", "n").checkpoint()
        level += LEVELS_PER_ROUND
