"""Approximate nearest neighbours by counting collisions on single projections.

All vectors of a block are projected on random lines, and each line keeps them in sorted order. For
a query, a window around its own place on every line grows step by step. Vectors that fall into
enough of the windows are near with high probability; they, and only they, are compared exactly.
Growing the windows stands for hashing again with wider buckets, so one index serves all distances.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_lake.llm.vectors import search_blocks, usable

LINES = 48
# A vector is compared once it lies in the windows of this share of the lines.
THRESHOLD = 0.7
FIRST_WIDTH, GROWTH = 0.4, 1.3
# The windows grow until this share of a block has been compared.
ENOUGH = 0.08


class LineIndex:
    """Unit vectors in sorted order along ``LINES`` random directions."""

    def __init__(self, units: np.ndarray, lines: int = LINES):
        self.units = units
        self.directions = np.random.default_rng(11).standard_normal((units.shape[1], lines))
        places = units @ self.directions
        self.order = np.argsort(places, axis=0, kind="stable").T
        self.places = np.sort(places, axis=0).T

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Vectors that collide with the unit vector ``query`` often enough."""
        enough = min(len(self.units), k + 1 + int(ENOUGH * len(self.units)))
        center = query @ self.directions
        low = high = np.array([np.searchsorted(p, c) for p, c in zip(self.places, center)])
        counts, width = np.zeros(len(self.units), np.int64), FIRST_WIDTH
        while True:
            below = np.array([np.searchsorted(p, c - width) for p, c in zip(self.places, center)])
            above = np.array([np.searchsorted(p, c + width, "right") for p, c in zip(self.places, center)])
            # Only what the wider windows add is counted.
            new = [o[a:b] for o, *ends in zip(self.order, below, low, high, above) for a, b in (ends[:2], ends[2:])]
            counts += np.bincount(np.concatenate(new), minlength=len(counts))
            found = np.flatnonzero(counts >= THRESHOLD * len(self.order))
            if len(found) >= enough:
                return found
            low, high, width = below, above, width * GROWTH


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """For each row that ``is_query`` holds for, the ``k`` others of the largest cosine found.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine in double precision; equal ones
    go to the smaller id. Blocks with few rows return all of them. Null, empty and zero vectors, and
    those with a null or non-finite component, take no part. Keys must be unique integers; other
    columns are ignored.
    """
    def search(query_ids, queries, ids, points):
        norms = np.linalg.norm(points, axis=1)
        index = LineIndex(points / norms[:, None])
        out = []
        for id_, query in zip(query_ids, queries):
            norm = np.linalg.norm(query)
            found = index.candidates(query / norm, k)
            found = found[ids[found] != id_]
            cosines = points[found] @ query / (norms[found] * norm)
            best = np.lexsort((ids[found], -cosines))[:k]
            out.append((np.full(len(best), id_), ids[found][best], cosines[best]))
        return tuple(map(np.concatenate, zip(*out)))

    # The largest component becomes 1: a cosine doesn't depend on length, and lengths can't vanish.
    largest = F.array_max(F.transform(vector, lambda x: F.abs(x.cast("double"))))
    wide = F.transform(vector, lambda x: x.cast("double") / largest)
    rows = vectors.where(usable(vector) & F.exists(vector, lambda x: x != 0)).select(
        F.col(key).alias("vec_id"), wide.alias("vector"), is_query.alias("asked"))
    return search_blocks(rows, F.col("asked"), k, "double", search)
