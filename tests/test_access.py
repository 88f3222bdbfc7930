"""Site recommendations, coverage drivers and bed catchments, by brute force and by SQL."""

from __future__ import annotations

import datetime as dt
import random
from math import asin, cos, radians, sin, sqrt

import pytest
from conftest import assert_same_rows, write_tables

from registry_lake.operators import coverage

LANDED = dt.datetime(2024, 9, 1)


def km(a, b):
    (lat, lon), (lat2, lon2) = a, b
    h = sin(radians(lat2 - lat) / 2) ** 2 + cos(radians(lat)) * cos(radians(lat2)) * sin(radians(lon2 - lon) / 2) ** 2
    return 2 * 6371.0 * asin(sqrt(h))


def test_reach_crosses_the_date_line_and_the_poles(spark):
    r = random.Random(5)
    places = [(r.choice([89.9, -89.5, 0, 60, r.uniform(-90, 90)]), r.choice([180, -180, 179.8, -179.9, r.uniform(-180, 180)]))
              for _ in range(250)]
    points = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(places)], "a int, lat double, lon double")
    others = points.toDF("b", "o_lat", "o_lon")
    got = sorted((x.a, x.b) for x in coverage.within_reach(points, others, 120).collect())
    assert got == sorted((i, j) for i, p in enumerate(places) for j, q in enumerate(places) if km(p, q) <= 120)


def made_up_registry(spark, folder, towns, services, providers):
    """``towns``: (code, lat, lon, people); ``providers``: (unit, service, lat, lon)."""
    unit = "CO_UNIDADE string, period string, file_modified_at timestamp"
    return write_tables(spark, folder, {
        "tb_municipio": ("CO_MUNICIPIO string, NO_MUNICIPIO string, CO_SIGLA_ESTADO string", [(t, f"Town {t}", "AA") for t, *_ in towns]),
        "gazetteer": ("gazetteer_id long, place_name string, state_code string, feature_class string, latitude double, longitude double",
                      [(i, f"TOWN {t}", "aa", "municipality", lat, lon) for i, (t, lat, lon, _) in enumerate(towns)]),
        "municipality_population": ("municipality_code string, year long, inhabitants long",
                                    [(t, 2024, n) for t, *_, n in towns] + [(t, 2025, 10 ** 9) for t, *_ in towns]),
        "tb_servico_especializado": ("CO_SERVICO string", [(s,) for s in services]),
        "tb_estabelecimento": (unit + ", NU_LATITUDE string, NU_LONGITUDE string",
                               [(u, "202408", LANDED, str(lat), str(lon)) for u, _, lat, lon in providers]),
        "rl_estab_serv_class": (unit + ", CO_SERVICO string", [(u, "202408", LANDED, s) for u, s, *_ in providers]),
    })


def greedy(towns, services, providers):
    rows = []
    for service in services:
        served = {t for t, lat, lon, _ in towns for _, s, *at in providers if s == service and km((lat, lon), at) <= 50}
        for rank in (1, 2, 3):
            gain = {t: sum(n or 0 for u, a, b, n in towns if u not in served and km((lat, lon), (a, b)) <= 50)
                    for t, lat, lon, _ in towns}
            best = min(gain, key=lambda t: (-gain[t], t))
            if gain[best] <= 0:
                break
            rows.append((service, rank, best, gain[best]))
            at = next((lat, lon) for t, lat, lon, _ in towns if t == best)
            served |= {u for u, a, b, _ in towns if km(at, (a, b)) <= 50}
    return sorted(rows)
