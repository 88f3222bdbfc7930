"""Municipality indicators against their SQL and by rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import assert_same_rows, write_tables

from registry_lake.plans import indicators
from registry_lake.sources.lake import VersionedTable

COLUMNS = ["period", "CO_MUNICIPIO", "state", "region", "n_establishments", "n_services", "beds_existing", "inhabitants",
           "establishments_per_10000", "establishments_change", "services_change"]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    got = indicators.municipality_indicators(spark, folder)
    assert got.columns == COLUMNS
    assert_same_rows(got, folder, indicators.MUNICIPALITY_INDICATORS_SQL)


def test_expected_rows(spark, tmp_path):
    early, late = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 5)
    key = "CO_UNIDADE string, period string, file_modified_at timestamp"
    a, b = "1100010000001", "1100010000002"
    folder = write_tables(spark, tmp_path / "tables", {
        "tb_municipio": ("CO_MUNICIPIO string, NO_MUNICIPIO string, CO_SIGLA_ESTADO string",
                         [("110001", "Here", "AA"), ("110002", "There", None)]),
        "tb_estado": ("CO_UF string, CO_SIGLA_ESTADO string, NO_ESTADO string, NO_REGIAO string", [("11", "AA", "A", "North")]),
        # The second unit moves to the other town by a late correction.
        "tb_estabelecimento": (key + ", CO_MUNICIPIO_GESTOR string", [
            (a, "202312", early, "110001"), (a, "202401", early, "110001"), (b, "202401", early, "110001"),
            (b, "202401", late, "110002"), ("1100010000003", "202401", early, None)]),
        "rl_estab_serv_class": (key + ", CO_SERVICO string", [
            (a, "202401", early, "100"), (a, "202401", early, "100"), (a, "202401", early, "101"), (b, "202401", early, "100"),
            ("gone", "202401", early, "102")]),
        "rl_estab_complementar": (key + ", CO_LEITO string, QT_EXIST string", [
            (a, "202401", early, "01", "5"), (a, "202401", late, "01", " 7 "), (a, "202401", early, "02", "-1"), (b, "202401", early, "01", "2")]),
        "municipality_population": ("municipality_code string, year long, inhabitants long", [
            ("110001", 2023, 5_000), ("110001", 2024, 20_000), ("110001", 2024, 20_000), ("110002", 2024, None)]),
    })
    expected = [
        ("202312", "110001", "AA", "North", 1, 0, 0, 5_000, 2.0, None, None),
        ("202312", "110002", "UNKNOWN", "UNKNOWN", 0, 0, 0, 0, None, None, None),
        ("202401", "110001", "AA", "North", 1, 2, 9, 20_000, 0.5, 0, 2),
        ("202401", "110002", "UNKNOWN", "UNKNOWN", 1, 1, 0, 0, None, 1, 1),
    ]
    for _ in range(2):
        got = indicators.municipality_indicators(spark, folder, str(tmp_path / "lake"))
        assert sorted(map(tuple, got.collect())) == expected
    assert VersionedTable(f"{tmp_path}/lake/gold/municipality_indicators").read(spark).count() == 4
