"""Analytic jobs: history, merge, churn, sketches, co-occurrence, distances and clusters."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, duck, rows_of

from registry_lake.operators import history
from registry_lake.plans import analytics

CASES = [
    (analytics.establishment_history, analytics.ESTABLISHMENT_HISTORY_SQL),
    (analytics.service_offer_history, analytics.SERVICE_OFFER_HISTORY_SQL),
    (analytics.establishment_current_upsert, analytics.ESTABLISHMENT_CURRENT_UPSERT_SQL),
    (analytics.establishment_churn, analytics.ESTABLISHMENT_CHURN_SQL),
    (analytics.service_cooccurrence, analytics.SERVICE_COOCCURRENCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_nearest_provider_matches_brute_force(spark, sf0001):
    assert_same_rows(analytics.nearest_provider_distance(spark, sf0001), sf0001,
                     analytics.NEAREST_PROVIDER_DISTANCE_SQL)


def test_upsert_remerge_changes_nothing(spark, sf001, tmp_path):
    lake = str(tmp_path)
    first = rows_of(analytics.establishment_current_upsert(spark, sf001, lake_dir=lake))
    est = spark.read.parquet(f"{sf001}/tb_estabelecimento.parquet")
    assert analytics.merge_into_current(spark, est, lake, "202405") is False
    assert analytics.merge_into_current(spark, est, lake, "202408") is False
    again = rows_of(analytics.establishment_current_upsert(spark, sf001, lake_dir=lake))
    assert first == again


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_five_percent(spark, request, which):
    sf001 = request.getfixturevalue(which)
    exact = dict(duck(sf001).sql(
        "SELECT CO_SERVICO, count(DISTINCT CO_UNIDADE) FROM rl_estab_serv_class GROUP BY 1"
    ).fetchall())
    got = dict(rows_of(analytics.approx_distinct_establishments(spark, sf001)))
    assert set(got) == set(exact)
    for code, n in exact.items():
        assert abs(got[code] - n) <= 0.05 * n


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_quantiles_rank_error(spark, request, which):
    sf001 = request.getfixturevalue(which)
    con = duck(sf001)
    ks = con.sql("""
      WITH p AS (SELECT max(period) AS p FROM tb_estabelecimento),
      cur AS (SELECT DISTINCT CO_UNIDADE, first(CO_MUNICIPIO_GESTOR ORDER BY file_modified_at DESC) AS m
              FROM tb_estabelecimento WHERE period = (SELECT p FROM p) GROUP BY 1),
      k AS (SELECT CO_UNIDADE, count(DISTINCT CO_SERVICO) AS k FROM rl_estab_serv_class
            WHERE period = (SELECT p FROM p) GROUP BY 1)
      SELECT coalesce(mu.CO_SIGLA_ESTADO, 'UNKNOWN'), coalesce(k.k, 0)
      FROM cur LEFT JOIN k USING (CO_UNIDADE) LEFT JOIN tb_municipio mu ON mu.CO_MUNICIPIO = cur.m
    """).fetchall()
    by_state: dict[str, list[int]] = {}
    for state, k in ks:
        by_state.setdefault(state, []).append(k)
    for row in analytics.approx_offer_quantiles(spark, sf001).collect():
        values = sorted(by_state[row.state])
        n = len(values)
        assert row.n_establishments == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_frequent_services(spark, request, which):
    sf001 = request.getfixturevalue(which)
    counts = dict(duck(sf001).sql(
        "SELECT CO_SERVICO, count(*) FROM rl_estab_serv_class GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = dict(rows_of(analytics.approx_frequent_services(spark, sf001)))
    for code, n in counts.items():
        if n >= 0.05 * total:
            assert code in got
        if n < 0.04 * total:
            assert code not in got
    for code, est in got.items():
        assert abs(est - counts[code]) <= 0.01 * counts[code]


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


STD = ("trim(regexp_replace(upper(translate({c}, 'ÁÀÂÃÄáàâãäÉÈÊËéèêëÍÌÎÏíìîïÓÒÔÕÖóòôõöÚÙÛÜúùûüÇçÑñ', "
       "'AAAAAaaaaaEEEEeeeeIIIIiiiiOOOOOoooooUUUUuuuuCcNn')), '\\s+', ' ', 'g'))")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duplicate_clusters_brute_force(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = duck(folder).sql(f"""
      WITH p AS (SELECT max(period) AS p FROM tb_estabelecimento),
      cur AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY CO_UNIDADE ORDER BY file_modified_at DESC) AS rn
        FROM tb_estabelecimento WHERE period = (SELECT p FROM p)) WHERE rn = 1)
      SELECT CO_UNIDADE, CO_MUNICIPIO_GESTOR, {STD.format(c='NO_RAZAO_SOCIAL')},
             {STD.format(c='NO_LOGRADOURO')}, trim(NU_ENDERECO, ' '), trim(CO_CEP, ' ')
      FROM cur WHERE CO_MUNICIPIO_GESTOR IS NOT NULL
    """).fetchall()
    pairs = []
    by_key: dict = {}
    for unit, mun, name, street, number, cep in rows:
        pairs.append((unit, unit))
        if name is not None:
            by_key.setdefault(("n", mun, name), []).append(unit)
        if street and number and cep and number != "S/N":
            by_key.setdefault(("a", mun, street, number, cep), []).append(unit)
    for members in by_key.values():
        pairs += [(members[0], m) for m in members[1:]]
    want = _components(pairs)
    got = {r.CO_UNIDADE: (r.cluster_id, r.cluster_size)
           for r in analytics.duplicate_establishment_clusters(spark, folder).collect()}
    assert got == want


def test_hotspots_cover_dense_cells(spark, sf001):
    clusters = analytics.facility_hotspot_clusters(spark, sf001).collect()
    assert clusters
    assert all(c.n_establishments >= 3 * 1 and c.n_cells >= 1 for c in clusters)
    assert all(c.min_lat <= c.center_lat <= c.max_lat for c in clusters)
    assert {c.concentration for c in clusters} <= {"high", "medium", "low"}


def test_components_of_a_long_chain(spark):
    from registry_lake.operators.graph import link_components

    chain = spark.range(1000).selectExpr("id AS left", "id + 1 AS right")
    odd = spark.createDataFrame([(None, 5), (7, 7), (2000, 2001), (2001, 2000)], "left long, right long")
    found = {r.node: r.component for r in link_components(chain.unionByName(odd)).collect()}
    assert found == {i: 0 for i in range(1001)} | {2000: 2000, 2001: 2000}


def test_components_of_shared_groups(spark):
    from registry_lake.operators.graph import connected_components

    rows = [(f"n{i:03}", "hot") for i in range(50)] + [("n007", "g"), ("x", "g"), ("alone", "h")]
    df = spark.createDataFrame(rows + rows[:3], "node string, group string")
    found = {r.node: r.component for r in connected_components(df).collect()}
    assert found == {n: "alone" if n == "alone" else "n000" for n, _ in rows}


def test_history_grows_one_snapshot_at_a_time(spark, odd):
    from registry_lake.operators import history
    from registry_lake.registry import TRACKED_ESTABLISHMENT_COLUMNS as TRACKED

    est = spark.read.parquet(f"{odd}/tb_estabelecimento.parquet")
    rows = history.latest_rows(est).select("CO_UNIDADE", "period", *TRACKED).cache()
    periods = sorted(r[0] for r in rows.select("period").distinct().collect())
    built = history.versions(rows.where(rows.period == periods[0]), TRACKED)
    for p in periods[1:]:
        before = {(r.CO_UNIDADE, r.valid_from): r for r in built.collect()}
        built = history.extend_history(built, rows.where(rows.period == p).drop("period"),
                                       p, TRACKED).checkpoint()
        after = {(r.CO_UNIDADE, r.valid_from): r for r in built.collect()}
        for key, old in before.items():
            new = after[key]
            assert [new[c] for c in TRACKED] == [old[c] for c in TRACKED]
            assert new.valid_to in (old.valid_to, p)
    assert rows_of(built) == rows_of(history.versions(rows, TRACKED))


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_duplicate_clusters_match_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(analytics.duplicate_establishment_clusters(spark, folder), folder,
                     analytics.DUPLICATE_ESTABLISHMENT_CLUSTERS_SQL)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_hotspots_match_brute_force(spark, request, which):
    import math
    import re

    folder = request.getfixturevalue(which)
    rows = duck(folder).sql("""
      WITH p AS (SELECT max(period) AS p FROM tb_estabelecimento)
      SELECT * EXCLUDE (rn) FROM (
        SELECT CO_UNIDADE, NU_LATITUDE, NU_LONGITUDE,
               row_number() OVER (PARTITION BY CO_UNIDADE ORDER BY file_modified_at DESC) AS rn
        FROM tb_estabelecimento WHERE period = (SELECT p FROM p)) WHERE rn = 1
    """).fetchall()
    cells: dict[tuple[int, int], int] = {}
    for _, la, lo in rows:
        vals = []
        for t in (la, lo):
            t = None if t is None else t.strip(" ")
            vals.append(float(t) if t is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", t)
                        else None)
        lat, lon = vals
        if lat is None or lon is None or not (-90 <= lat <= 90 and -180 <= lon <= 180):
            continue
        key = (math.floor(lat / 0.1), math.floor(lon / 0.1))
        cells[key] = cells.get(key, 0) + 1
    dense = {c: n for c, n in cells.items() if n >= 3}
    seen, clusters = set(), []
    for start in sorted(dense):
        if start in seen:
            continue
        stack, members = [start], []
        seen.add(start)
        while stack:
            cx, cy = stack.pop()
            members.append((cx, cy))
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (cx + dx, cy + dy)
                    if nb in dense and nb not in seen:
                        seen.add(nb)
                        stack.append(nb)
        ids = sorted(f"{cx}:{cy}" for cx, cy in members)
        clusters.append((ids[0], len(members), sum(dense[m] for m in members)))
    got = sorted((r.cluster_id, r.n_cells, r.n_establishments)
                 for r in analytics.facility_hotspot_clusters(spark, folder).collect())
    assert got == sorted(clusters)


def test_offers_follow_gaps_and_versions(spark):
    """Made up: a unit that moves, vanishes for a month and comes back, and a service with a gap."""
    from registry_lake.operators import history

    units = spark.createDataFrame([("u", "01", "A"), ("u", "02", "B"), ("u", "04", "B"), ("u", "05", "B"), ("v", "03", "C")],
                                  "CO_UNIDADE string, period string, CO_TIPO_UNIDADE string")
    offers = spark.createDataFrame([("u", s, f"0{p}") for s, months in {"x": (1, 2, 3, 4, 5), "y": (1, 4)}.items() for p in months]
                                   + [("other", "x", "05")], "CO_UNIDADE string, CO_SERVICO string, period string")
    joined = history.as_of(offers, history.versions(units, ["CO_TIPO_UNIDADE"]), ["CO_TIPO_UNIDADE"])
    assert joined.count() == offers.count()
    got = history.versions(joined, ["version_from", "CO_TIPO_UNIDADE"], ["CO_UNIDADE", "CO_SERVICO"]).drop("is_current")
    assert sorted(map(tuple, got.collect())) == [
        ("other", "x", "05", "05", None, None), ("u", "x", "01", "01", "01", "A"), ("u", "x", "02", "02", "02", "B"),
        ("u", "x", "03", "03", None, None), ("u", "x", "04", "05", "04", "B"), ("u", "y", "01", "01", "01", "A"),
        ("u", "y", "04", "04", "04", "B")]


def test_a_stored_history_is_extended(spark, odd, tmp_path):
    lake = str(tmp_path / "lake")
    est = spark.read.parquet(f"{odd}/tb_estabelecimento.parquet")
    for last in ("202405", "202407", "202408", "202408"):
        folder = str(tmp_path / f"{last}")
        est.where(est.period <= last).write.mode("overwrite").parquet(f"{folder}/tb_estabelecimento.parquet")
        got = analytics.establishment_history(spark, folder, lake)
    assert_same_rows(got, odd, analytics.ESTABLISHMENT_HISTORY_SQL)
    # One version for the first run and one for each later month.
    assert len(list((tmp_path / "lake" / "establishment_history").glob("v*"))) == 4


def test_offers_are_followed_over_many_months_without_sorting_them(spark, sf001, capsys):
    analytics.service_offer_history(spark, sf001).explain()
    assert "Window" not in capsys.readouterr().out
    # Made up: 70 months; the unit is registered from month 10 on and changes its type in month 66.
    month = lambda i: f"{2018 + i // 12}{i % 12 + 1:02}"
    offered = [("u", "100", month(i)) for i in range(70) if i not in (20, 21)] * 2 + [
        *(("v", "100", month(i)) for i in (20, 21, 69)), ("u", "200", month(0))]
    known = [("u", month(10), month(65), "A"), ("u", month(66), month(69), "B")]
    got = history.runs_by_version(
        spark.createDataFrame(offered, "CO_UNIDADE string, CO_SERVICO string, period string"),
        spark.createDataFrame(known, "CO_UNIDADE string, valid_from string, valid_to string, kind string"),
        ["CO_UNIDADE", "CO_SERVICO"], ["kind"])
    assert sorted(map(tuple, got.collect())) == [
        ("u", "100", month(0), month(9), None, None), ("u", "100", month(10), month(19), month(10), "A"),
        ("u", "100", month(22), month(65), month(10), "A"), ("u", "100", month(66), month(69), month(66), "B"),
        ("u", "200", month(0), month(0), None, None), ("v", "100", month(20), month(21), None, None),
        ("v", "100", month(69), month(69), None, None)]
