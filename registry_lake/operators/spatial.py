"""Spatial operators: exact nearest neighbour by expanding grids, and grid-density clusters.

Nearest provider
----------------
Comparing every point with every provider of a service is a cross join. Instead, providers are
bucketed into grid cells; each (point, service) looks only at the 3x3 block of cells around it.
The pairs to answer are bounded by the lookup tables and are broadcast (after a size check);
providers, which grow with the data, stay where they are and each one emits its nine
neighbouring cells, so no shuffle moves providers and a dense cell never lands in one task.
The best candidate found is provably the nearest when its distance is below the block's *safe
radius* -- a lower bound on the great-circle distance from the point to anything outside the
block -- so it is accepted; the rest move on to a grid four times coarser. After the coarsest
grid the few pairs still open are compared with every provider of their service, so the answer
is exact for every pair. Each round's answers and open pairs are checkpointed, so the lineage
stays short and no round recomputes earlier ones.

Safe radius: a point outside the block differs from the probe by at least ``m_lat`` degrees of
latitude or ``m_lon`` of longitude (the probe's margins to the block's edges). Great-circle
distance is at least ``R * m_lat`` in the first case, and in the second at least
``2R asin(sqrt(cos(lat) * cos(min(90, |lat| + m_lat))) * sin(m_lon / 2))`` by the haversine
formula; ``m_lon`` is also capped by the distance to the antimeridian, where cells wrap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.functions.geo import EARTH_RADIUS_KM, haversine_km
from registry_lake.sources.tables import bounded_dimension

GRID_DEGREES = (0.2, 0.8, 3.2, 12.8)
# Above this many open pairs a round falls back to a shuffle join (AQE splits skewed cells).
MAX_BROADCAST_PAIRS = 2_000_000


def _cell(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("long")


def _safe_radius_km(lat: Column, lon: Column, size: float) -> Column:
    cx, cy = _cell(lat, size), _cell(lon, size)
    m_lat = F.least(lat - (cx - 1) * size, (cx + 2) * size - lat)
    m_lon = F.least(lon - (cy - 1) * size, (cy + 2) * size - lon, 180.0 - F.abs(lon))
    far_lat = F.least(F.abs(lat) + m_lat, F.lit(90.0))
    lat_bound = F.radians(m_lat) * EARTH_RADIUS_KM
    lon_bound = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(
        F.greatest(F.lit(0.0), F.cos(F.radians(lat)) * F.cos(F.radians(far_lat)))
    ) * F.sin(F.radians(F.greatest(m_lon, F.lit(0.0))) / 2)))
    return F.least(lat_bound, lon_bound)


def _best(cands: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Closest candidate per key, ties to the smallest provider id.

    ``min(struct(distance, provider))`` is an aggregate, so each task keeps only its best
    candidate per key before the shuffle; a window would ship every candidate.
    """
    best = F.min(F.struct("distance_km", "provider", "lat", "lon")).alias("_b")
    return cands.groupBy(*keys).agg(best).select(*keys, "_b.*")


def nearest(points: DataFrame, providers: DataFrame, grids: Sequence[float] = GRID_DEGREES
            ) -> DataFrame:
    """Nearest provider of each (point, service) pair, ties to the smallest provider id.

    ``points``: ``(point, service, lat, lon)`` -- one row per pair to answer.
    ``providers``: ``(provider, service, p_lat, p_lon)``.
    Output: ``(point, service, provider, distance_km)``.
    """
    keys = ["point", "service"]
    # Providers at the same point of the same service tie on distance, and ties go to the
    # smallest id: keeping only that one per point is exact and shrinks dense clusters.
    providers = providers.groupBy("service", "p_lat", "p_lon").agg(
        F.min("provider").alias("provider")).checkpoint()
    open_pairs = points.checkpoint()
    answered = []
    for size in grids:
        # A provider lies in a pair's 3x3 block exactly when the pair's cell lies in the
        # provider's block, so pairs keep one row (their own cell) and each provider emits its
        # nine neighbouring cells. Pairs are bounded by the lookups (places x services) while
        # providers grow with the data: broadcasting the pairs lets every task stream its own
        # providers -- no shuffle of providers, no task owning a dense cell -- and the best
        # candidate per pair is pre-aggregated in each task before the only shuffle.
        probes = open_pairs.select(
            *keys, "lat", "lon",
            _cell(F.col("lat"), size).alias("cx"), _cell(F.col("lon"), size).alias("cy"),
        )
        cells = providers.select(
            "provider", "service", "p_lat", "p_lon",
            F.explode(F.array(*[
                F.struct((_cell(F.col("p_lat"), size) + dx).alias("cx"),
                         (_cell(F.col("p_lon"), size) + dy).alias("cy"))
                for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            ])).alias("c"),
        ).select("provider", "service", "p_lat", "p_lon", "c.cx", "c.cy")
        cands = cells.join(bounded_dimension(probes, MAX_BROADCAST_PAIRS),
                           ["service", "cx", "cy"]).select(
            *keys, "lat", "lon", "provider",
            haversine_km(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
            .alias("distance_km"),
        )
        best = _best(cands, keys).withColumn(
            "_ok", F.col("distance_km") < _safe_radius_km(F.col("lat"), F.col("lon"), size)
        ).where("_ok").drop("_ok").checkpoint()
        answered.append(best.select(*keys, "provider", "distance_km"))
        open_pairs = open_pairs.join(best.select(*keys), keys, "left_anti").checkpoint()
    rest = providers.join(bounded_dimension(open_pairs, MAX_BROADCAST_PAIRS), "service").select(
        *keys, "lat", "lon", "provider",
        haversine_km(F.col("lat"), F.col("lon"), F.col("p_lat"), F.col("p_lon"))
        .alias("distance_km"),
    )
    answered.append(_best(rest, keys).select(*keys, "provider", "distance_km"))
    out = answered[0]
    for part in answered[1:]:
        out = out.unionByName(part)
    return out


def grid_cells(points: DataFrame, lat: str, lon: str, size: float) -> DataFrame:
    """``points`` with integer cell coordinates ``cx``, ``cy`` of a ``size``-degree grid."""
    return points.withColumns({"cx": _cell(F.col(lat), size), "cy": _cell(F.col(lon), size)})


def block_memberships(cells: DataFrame) -> DataFrame:
    """Each cell's four 2x2 blocks: two cells share a block exactly when they touch (8-way)."""
    return cells.select(
        F.concat_ws(":", "cx", "cy").alias("node"),
        F.explode(F.array(*[
            F.concat_ws(":", F.col("cx") - dx, F.col("cy") - dy)
            for dx in (0, 1) for dy in (0, 1)
        ])).alias("group"),
    )
