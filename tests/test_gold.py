"""Gold jobs against their SQL statements, on the sf0.01 tables and the odd-rows copy."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, rows_of

from registry_lake.plans import gold

CASES = [
    (gold.service_distribution, gold.SERVICE_DISTRIBUTION_SQL),
    (gold.geo_rollup, gold.GEO_ROLLUP_SQL),
    (gold.summary_stats, gold.SUMMARY_STATS_SQL),
    (gold.type_distribution, gold.TYPE_DISTRIBUTION_SQL),
    (gold.services_per_type, gold.SERVICES_PER_TYPE_SQL),
    (gold.geo_grid_density, gold.GEO_GRID_DENSITY_SQL),
    (gold.region_concentration, gold.REGION_CONCENTRATION_SQL),
    (gold.service_category_mix, gold.SERVICE_CATEGORY_MIX_SQL),
    (gold.coverage_gaps, gold.COVERAGE_GAPS_SQL),
    (gold.expansion_candidates, gold.EXPANSION_CANDIDATES_SQL),
    (gold.installed_capacity, gold.INSTALLED_CAPACITY_SQL),
    (gold.public_bed_share, gold.PUBLIC_BED_SHARE_SQL),
    (gold.establishment_directory, gold.ESTABLISHMENT_DIRECTORY_SQL),
    (gold.snapshot_change, gold.SNAPSHOT_CHANGE_SQL),
    (gold.agreement_mix, gold.AGREEMENT_MIX_SQL),
    (gold.coordinate_validity_audit, gold.COORDINATE_VALIDITY_AUDIT_SQL),
    (gold.date_format_profile, gold.DATE_FORMAT_PROFILE_SQL),
    (gold.establishment_profile, gold.ESTABLISHMENT_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_gold_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


def test_rollup_levels_sum_to_total(spark, sf001):
    rows = rows_of(gold.geo_rollup(spark, sf001))
    total = [r[4] for r in rows if r[0] == 3]
    assert len(total) == 1
    for level in range(3):
        assert sum(r[4] for r in rows if r[0] == level) == total[0]


def test_shares_sum_to_one(spark, sf001):
    shares = [r["share"] for r in gold.type_distribution(spark, sf001).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9
    mix = gold.service_category_mix(spark, sf001).collect()
    for region in {r[0] for r in mix}:
        assert abs(sum(r[3] for r in mix if r[0] == region) - 1.0) < 1e-9


def test_availability_matrix_agrees_with_distribution(spark, sf001):
    matrix = gold.availability_matrix(spark, sf001)
    dist = {(r.region, r.service_code): r.n_establishments
            for r in gold.service_distribution(spark, sf001).collect()}
    regions = matrix.columns[1:]
    assert regions == sorted(regions) and "UNKNOWN" in regions
    cells = {}
    for row in matrix.collect():
        for region in regions:
            cells[(region, row.service_code)] = row[region]
    assert {k: v for k, v in cells.items() if v} == dist
    services = {r[0] for r in spark.read.parquet(
        f"{sf001}/tb_servico_especializado.parquet").select("CO_SERVICO").collect()}
    assert services <= {r.service_code for r in matrix.collect()}


def test_availability_matrix_matches_sql(spark, sf001):
    matrix = gold.availability_matrix(spark, sf001)
    assert matrix.columns == ["service_code", *sorted(gold.MACRO_REGIONS + ("UNKNOWN",))]
    assert_same_rows(matrix, sf001, gold.AVAILABILITY_MATRIX_SQL)
