"""Density cells, similar names and column dependencies against brute force."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations
from math import floor

import pytest
from conftest import assert_same_rows

from registry_lake.operators import density
from registry_lake.sources.lake import VersionedTable


def quadtree(points, most, level=0):
    """Undivided cells of a list of points, dividing one cell at a time."""
    cells = defaultdict(list)
    for lat, lon in points:
        cells[floor(lat / (16 / 2 ** level)), floor(lon / (16 / 2 ** level))].append((lat, lon))
    for cell, held in cells.items():
        if len(held) > most and len(set(held)) > 1:
            yield from quadtree(held, most, level + 1)
        else:
            yield level, *cell, len(held)


@pytest.mark.parametrize("most", [1, 3, 50])
def test_cells_equal_a_quadtree(spark, most):
    r = random.Random(most)
    points = [(r.gauss(-15, 3), r.gauss(-50, 3)) for _ in range(300)]
    # Made up: places that coincide, nearly coincide, and lie on cell borders.
    points += [(-15.5, -47.25)] * 60 + [(-15.5, -47.25 + i * 1e-7) for i in range(3)] + [(0.0, 0.0), (-16.0, 16.0), (90.0, -180.0)]
    got = density.adaptive_cells(spark.createDataFrame(points, "lat double, lon double"), most)
    assert sorted(map(tuple, got.collect())) == sorted(quadtree(points, most))
    assert density.adaptive_cells(spark.createDataFrame([], "lat double, lon double"), most).count() == 0


def broken_rules(rows, columns, tolerance):
    found, doubtful = {}, set()
    for a, b in permutations(columns, 2):
        groups = defaultdict(list)
        for row in rows:
            if all((row[c] or "").strip(" \t\xa0") for c in (a, b)):
                groups[row[a]].append((row[b], row["CO_UNIDADE"]))
        groups = {v: g for v, g in groups.items() if len(g) > 1}
        n, bad = sum(map(len, groups.values())), sum(len(g) - max(Counter(o for o, _ in g).values()) for g in groups.values())
        if n and bad <= tolerance * n:
            found[a, b] = n, bad
            doubtful |= {(a, b, u, v, o) for v, g in groups.items() if len({o for o, _ in g}) > 1 for o, u in g}
    return found, doubtful
